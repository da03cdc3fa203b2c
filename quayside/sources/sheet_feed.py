"""Scanning workbooks from their non-empty cells.

Row 1 of each workbook names the columns. Data cells are joined to their
file's header cell by column letters and pivoted back into rows, one per
(file, row number); every group is one sheet row, so no group can be skewed.
Values stay the stored text: a number keeps its digits, no zeros are restored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


CUSTOMER_SHEET_FIELDS = [
    "customer_unique_id", "customer_zip_code_prefix", "address", "customer_city",
    "customer_country", "customer_id", "first_name", "last_name",
]


def cell_positions(cells: DataFrame) -> DataFrame:
    """Adds ``col_letters`` and ``row_no`` parsed from the A1-style ``cell_ref``."""
    return (cells
            .withColumn("col_letters", F.regexp_extract("cell_ref", r"^([A-Za-z]+)", 1))
            .withColumn("row_no", F.regexp_extract("cell_ref", r"([0-9]+)$", 1).cast("int")))


def sheet_headers(files: DataFrame, cells: DataFrame) -> DataFrame:
    """(file_id, col_letters, name): the row-1 cells of the selected files."""
    header = (cell_positions(cells).where(F.col("row_no") == 1)
              .select("file_id", "col_letters", F.col("value").alias("name"))
              .dropDuplicates(["file_id", "col_letters"]))
    return header.join(files.select("file_id"), "file_id", "left_semi")


def scan_sheets(files: DataFrame, cells: DataFrame, fields=CUSTOMER_SHEET_FIELDS) -> DataFrame:
    """One row per file and sheet row above 1 with a cell; one column per header name.

    Carries every column of ``files`` plus ``row_no``; a column with no cell
    in that row is NULL.
    """
    header = sheet_headers(files, cells)
    data = cell_positions(cells).where(F.col("row_no") > 1).join(files.select("file_id"), "file_id", "left_semi")
    # A left join keeps rows whose cells all sit under unnamed columns.
    named = data.join(header, ["file_id", "col_letters"], "left")
    pivoted = (named.groupBy("file_id", "row_no")
               .agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in fields]))
    return pivoted.join(files, "file_id")
