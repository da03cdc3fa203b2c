"""Selecting delivered files from the landing listing and the load ledger.

A file's identity is ``(path, size_bytes, modified_at)``: a path rewritten
later has a new identity and is a new delivery. A file is *pending* unless the
ledger records its identity as loaded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.paths import FORMATS, feed_of, has_exact_extension

IDENTITY = ["path", "size_bytes", "modified_at"]


def select_files(files: DataFrame, feed: str | None = None,
                 formats: Iterable[str] = FORMATS, non_empty: bool = False) -> DataFrame:
    """Listing rows under ``landing/<feed>/`` whose name ends exactly in one of ``formats``."""
    path = F.col("path")
    cond: Column = path.startswith("landing/")
    if feed is not None:
        cond = cond & (feed_of(path) == feed)
    ext_ok = F.lit(False)
    for fmt in formats:
        ext_ok = ext_ok | has_exact_extension(path, fmt)
    cond = cond & ext_ok
    if non_empty:
        cond = cond & (F.col("size_bytes") > 0)
    return files.where(cond)


def ledger_by_identity(ledger: DataFrame) -> DataFrame:
    """One row per file identity with how often the ledger saw it loaded or failed."""
    return ledger.groupBy(*IDENTITY).agg(
        F.count_if(F.col("status") == "loaded").alias("n_loaded"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count("*").alias("n_entries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidates not recorded as loaded, with ``reason`` 'new' or 'retry'.

    'retry' means the ledger knows the identity but never as loaded. The ledger
    is reduced to one row per identity first, so repeated entries change nothing.
    """
    seen = ledger_by_identity(ledger).select(*IDENTITY, "n_loaded")
    joined = files.join(seen, IDENTITY, "left")
    return (joined.where(F.coalesce(F.col("n_loaded"), F.lit(0)) == 0)
            .withColumn("reason", F.when(F.col("n_loaded").isNull(), "new").otherwise("retry"))
            .drop("n_loaded"))


def without_loaded(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """The same files as :func:`pending_files`, without a reason, and without grouping the ledger."""
    return files.join(ledger.where(F.col("status") == "loaded").select(*IDENTITY), IDENTITY, "left_anti")


def pending_deliveries(files: DataFrame, ledger: DataFrame, feed: str | None = None,
                       formats: Iterable[str] = FORMATS) -> DataFrame:
    """Non-empty files of ``feed`` and ``formats`` that still need loading."""
    return pending_files(select_files(files, feed, formats, non_empty=True), ledger)
