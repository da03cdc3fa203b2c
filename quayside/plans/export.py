"""Exporting a keyed table to a configured folder and format.

An export is written one folder per partition value under a new numbered
version, and replaces the previous export only when complete: readers take
the newest version whose ``_SUCCESS`` marker exists.

Partition folders are named by a copy of the partition column, so the data
files keep the column itself exactly as stored: NULL apart from '', spaces,
leading zeros and Unicode forms round-trip in both formats, where Hive-style
folder names alone would fold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quayside.plans.feeds import zone
from quayside.session import new_work_dir
from quayside.sinks.snapshots import SnapshotTable

PART_PREFIX = "part_"

# CSV settings that keep values verbatim: '' is written quoted and NULL as an
# unquoted empty field, white space is not trimmed, and fields may span lines.
# On reading, a quoted empty field comes back as EMPTY_MARK and is mapped to ''.
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "nullValue": "",
               "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "quoteAll": "false"}
EMPTY_MARK = "\u0001"


def write_export(df: DataFrame, root: str, fmt: str, partition_col: str | None = None,
                 options: dict[str, str] | None = None) -> str:
    """Write ``df`` as the next complete export version; returns its path.

    ``fmt`` is any format in which Spark can write these columns. Spark refuses an unknown
    one before it writes, so earlier versions stay as they are.
    """
    fmt = fmt.strip().lower()
    table = SnapshotTable(df.sparkSession, root)
    path = table.path(table.next_version())
    if partition_col:
        part = PART_PREFIX + partition_col
        # NULL goes to Hive's default folder; '' gets a folder of its own.
        folder = F.when(F.col(partition_col) == "", F.lit('""')).otherwise(F.col(partition_col))
        df = df.withColumn(part, folder).hint("rebalance", part)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_col:
        writer = writer.partitionBy(part)
    writer.options(**_options(fmt, options)).save(path)
    return path


def _options(fmt: str, options: dict[str, str] | None) -> dict[str, str]:
    return {**(CSV_OPTIONS if fmt == "csv" else {}), **(options or {})}


def read_export(spark: SparkSession, path: str, fmt: str, schema: StructType,
                options: dict[str, str] | None = None) -> DataFrame:
    """Read an export back with the columns and types of ``schema``, without the folder column."""
    fmt = fmt.strip().lower()
    options = _options(fmt, options)
    if fmt == "csv":
        options["emptyValue"] = EMPTY_MARK
    df = spark.read.format(fmt).options(**options).schema(schema).load(path)
    if fmt != "csv":
        return df.select(*schema.names)
    return df.select(*[F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema])


def export_table(spark: SparkSession, df: DataFrame, root: str, fmt: str = "parquet",
                 partition_col: str | None = "country", options: dict[str, str] | None = None) -> DataFrame:
    """Export ``df`` and return the rows read back from the new export."""
    path = write_export(df, root, fmt, partition_col, options)
    return read_export(spark, path, fmt, df.schema, options)


def order_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order table exported as CSV, JSON, ORC and Parquet, each read back."""
    orders = zone(spark, base_dir).order_store.select("order_id", "customer_uid", "total", "order_date", "status")
    work = new_work_dir(spark, "order_export")
    parts = [export_table(spark, orders, f"{work}/{fmt}", fmt, None).select(F.lit(fmt).alias("fmt"), "*")
             for fmt in ("csv", "json", "orc", "parquet")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def output_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer table exported as CSV and as Parquet, read back from the CSV export.

    Both exports are written; the result is the CSV round trip, the stricter of
    the two. Tests compare both with the stored table.
    """
    store = zone(spark, base_dir).customer_store.select(
        "customer_uid", "zipcode_prefix", "customer_id", "fname", "lname", "address", "city", "country")
    work = new_work_dir(spark, "output_sink")
    export_table(spark, store, f"{work}/parquet", "parquet")
    return export_table(spark, store, f"{work}/csv", "csv")
