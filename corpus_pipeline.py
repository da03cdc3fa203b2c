"""From raw documents to token files: each stage reads what the one before it wrote.

Stages take ``(spark, docs, sf_dir)``, where ``docs`` are read from Parquet files. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.mixing import mix_sources
from quayside.llm.near_duplicates import keep_one_of_each
from quayside.llm.phrase_index import drop_overlapping
from quayside.llm.quality import keep_good
from quayside.llm.queries import read, tokenizer_file
from quayside.llm.token_files import token_file_digest
from quayside.session import new_work_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the hard limits and the learned quality rules keep."""
    return keep_good(docs, read(spark, sf_dir, "labels"))


def deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs, in_files=True)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return drop_overlapping(docs, read(spark, sf_dir, "benchmark"), in_files=True)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once; those of small sources more often, so that these weigh more.

    Rows are in the order of their blocks, so that every stretch of the output has the sources' weights.
    """
    columns = [F.col(f"`{name}`") for name in docs.columns]
    order = ["block", "turn", "copy"]
    return (mix_sources(docs, columns, repetition_limit=1.5)
            .repartitionByRange(*order).sortWithinPartitions(*order).select("row.*"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the corpus, in the order of its Parquet files and their rows; returns each
    document's place, length and checksum in them."""
    place = docs.metadataColumn("_metadata")  # of the file, also if a column has that name
    return token_file_digest(docs, tokenizer_file(), [place.getField("file_name"), place.getField("row_index")])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality),
    ("near duplicates", deduplication),
    ("decontamination", decontamination),
    ("source mixing", mixing),
    ("token files", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, work = read(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
