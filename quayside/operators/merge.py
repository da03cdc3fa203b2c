"""Collapsing rows by key and upserting them into a keyed table.

"Last write wins" is decided by an explicit total order — a delivery's
modification time, then file id, then the row's position in the file — never
by read or write timing. The winner per key is a ``max_by`` aggregate, which
Spark combines map-side before the shuffle, so a hot key (a placeholder
customer with millions of rows) costs one partial row per task, not a skewed
partition.

An upsert is a full outer join of the stored table with one winner row per
key: untouched keys pass through, matched keys take the batch's values, new
keys are inserted, nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = ("modified_at", "file_id", "line_no")


def write_order(*cols: str) -> Column:
    """The struct that orders rows from oldest to newest write."""
    return F.struct(*[F.col(c) for c in (cols or ORDER_COLUMNS)])


def latest_per_key(df: DataFrame, keys: Sequence[str], payload: Sequence[str],
                   order: Column | None = None) -> DataFrame:
    """One row per key: ``payload`` columns of the row with the greatest ``order``.

    A NULL in the winning row stays NULL even if an older row had a value.
    """
    order = order if order is not None else write_order()
    winner = F.max_by(F.struct(*[F.col(c) for c in payload]), order).alias("_w")
    return (df.groupBy(*keys).agg(winner)
            .select(*keys, *[F.col("_w").getField(c).alias(c) for c in payload]))


def latest_supplied_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                            supplied: Mapping[str, str], order: Column | None = None) -> DataFrame:
    """Per key and column, the value of the newest row whose file supplied it.

    ``supplied[c]`` names a boolean column telling whether the row's file had
    column ``c``. Adds ``_has_<c>`` flags: False when no row supplied ``c``.
    """
    order = order if order is not None else write_order()
    aggs = []
    for c in columns:
        flag = F.col(supplied[c])
        aggs.append(F.max_by(F.col(c), F.when(flag, order)).alias(c))
        aggs.append(F.coalesce(F.max(flag), F.lit(False)).alias(f"_has_{c}"))
    return df.groupBy(*keys).agg(*aggs)


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str], columns: Sequence[str],
           supplied: Mapping[str, str] | None = None) -> DataFrame:
    """The table after applying ``batch`` (one row per key) to ``stored``.

    With ``supplied``, column ``c`` of a matched key takes the batch value only
    where the batch row's ``supplied[c]`` flag is true, and keeps the stored
    value (NULL for a new key) otherwise. A supplied NULL erases.
    """
    new = batch.select(
        *keys,
        *[F.col(c).alias(f"_new_{c}") for c in columns],
        *[F.col(supplied[c]).alias(f"_sup_{c}") for c in columns] if supplied else [],
        F.lit(True).alias("_hit"))
    old = stored.select(*keys, *columns)
    joined = old.join(new, list(keys), "full_outer")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = []
    for c in columns:
        take = hit & F.coalesce(F.col(f"_sup_{c}"), F.lit(False)) if supplied else hit
        out.append(F.when(take, F.col(f"_new_{c}")).otherwise(old[c]).alias(c))
    return joined.select(*keys, *out)
