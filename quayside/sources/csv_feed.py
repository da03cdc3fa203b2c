"""Scanning CSV deliveries stored as text lines.

Each file's header is its first line that is neither empty nor a '#' comment;
every later such line is a record. Records are parsed JVM-side into an array
of field values and read by header name, so files whose headers are reordered
line up by name, never by position.

The scan is two passes over the lines: a partial aggregation that finds each
file's header (one row per file), then a join of the records to that small
per-file table. Only lines of the selected files are looked at.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.csv import field_at, is_content_line, parse_fields

# Header names known per feed, in the order a union of layouts presents them.
# Customer files come in an 8-column layout (also reordered) and a 5-column one.
CUSTOMER_FEED_FIELDS = [
    "customer_unique_id", "customer_zip_code_prefix", "address", "customer_city",
    "customer_country", "customer_id", "first_name", "last_name", "customer_state",
]
ORDER_FEED_FIELDS = ["order_id", "customer_unique_id", "order_total", "order_date", "order_status"]


def content_lines(lines: DataFrame) -> DataFrame:
    return lines.where(is_content_line(F.col("line")))


def header_places(lines: DataFrame) -> DataFrame:
    """Per file with a content line: ``header_line_no``."""
    return content_lines(lines).groupBy("file_id").agg(F.min("line_no").alias("header_line_no"))


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: ``header_line_no``, the raw ``header_line`` and parsed ``header``.

    The header position is a hash aggregation of fixed-width values (one row
    per file, combined map-side); the header text is then picked by joining
    that small table back to the lines, so no task sorts the lines.
    """
    content = content_lines(lines)
    first = header_places(lines)
    picked = content.select("file_id", F.col("line_no").alias("header_line_no"),
                                       F.col("line").alias("header_line")).join(first, ["file_id", "header_line_no"])
    # Rows equal in (file_id, line_no) are copies; keep one.
    picked = picked.dropDuplicates(["file_id"])
    return picked.withColumn("header", parse_fields(F.col("header_line")))


def file_info(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Selected files with their headers; files without any content line are dropped."""
    own = lines.join(files.select("file_id"), "file_id", "left_semi")
    return files.join(file_headers(own), "file_id", "inner")


def scan_records(info: DataFrame, lines: DataFrame) -> DataFrame:
    """Records of the files in ``info`` with their parsed ``fields``.

    ``info`` is the per-file table (one row per file, with ``header_line_no``);
    all its columns are carried onto every record.
    """
    recs = content_lines(lines).join(info, "file_id")
    return (recs.where(F.col("line_no") > F.col("header_line_no"))
            .withColumn("fields", parse_fields(F.col("line"))))


def named_fields(records: DataFrame, names: Iterable[str], header_col: str = "header") -> list:
    """Columns picking each of ``names`` from ``fields`` by header position."""
    return [field_at(F.col("fields"), F.col(header_col), n).alias(n) for n in names]


def record_counts(info: DataFrame, lines: DataFrame) -> DataFrame:
    """Data records per file: content lines after the header (header-less files have none)."""
    counted = (content_lines(lines).select("file_id", "line_no").join(info.select("file_id", "header_line_no"), "file_id")
               .where(F.col("line_no") > F.col("header_line_no"))
               .groupBy("file_id").agg(F.count("*").alias("n_records")))
    return counted
