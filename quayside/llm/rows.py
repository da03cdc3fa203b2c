"""Taking single rows out of a table, whatever its ids and column names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import new_work_dir, numbered_rows, passing_work


def rows_in_files(docs: DataFrame, name: str) -> DataFrame:
    """``docs``, read from Parquet files row by row, with a different number for each row in the new column ``name``.

    The number is made of the file's and the row's in it. So it is the same in every read, and nothing is written.
    """
    place, file = docs.metadataColumn("_metadata"), f"{name}_file"
    rows = docs.select("*", place.getField("file_path").alias(file), place.getField("row_index").alias(name))
    paths = sorted(r[0] for r in rows.select(file).distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(paths)), f"{name}_of bigint, {file} string")
    return rows.join(F.broadcast(files), file).withColumn(name, F.expr(f"shiftleft({name}_of, 40) + {name}")).drop(file, f"{name}_of")


def without_rows(docs: DataFrame, find: Callable[[DataFrame, str], DataFrame], in_files: bool = False) -> DataFrame:
    """``docs`` without the rows whose numbers ``find`` returns.

    ``find`` gets the rows with their numbers, and the name of that column, which no column of ``docs`` has.
    Its result is written at once, so that what it keeps on disk to get there can go. The numbered rows are
    written too, unless ``in_files`` says that ``docs`` are the rows of Parquet files, as read.
    """
    number = "row_number"
    while any(name.lower().startswith(number) for name in docs.columns):
        number += "_"
    spark, rows = docs.sparkSession, (rows_in_files if in_files else numbered_rows)(docs, number)
    found = new_work_dir(spark, "found-rows")
    with passing_work(spark):
        find(rows, number).toDF(number).write.parquet(found)
    return rows.join(spark.read.parquet(found), number, "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])
