"""Mixing sources to target weights, as blocks of a fixed token budget."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import new_work_dir

BUCKET_TOKENS = 1_000_000  # a source is ordered in buckets of about so many tokens


def bisect(value: Callable[[float], float], target: float, steps: int = 40) -> float:
    """Where in [0, 1] the falling function ``value`` first reaches ``target``, or 1 if it never does."""
    if value(1.0) > target:
        return 1.0
    if value(0.0) <= target:
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if value(middle) <= target else (middle, high)
    return high


def source_weights(totals: DataFrame, repetition_limit: float | None = None, entropy: float | None = None,
                   budget: int | None = None) -> tuple[DataFrame, int]:
    """Add ``weight`` and ``wanted`` tokens to each source's ``tokens``; also returns the budget.

    Weights are the sources' token shares to a power from 0 (all equal) to 1 (as they are).
    The power is the smallest that repeats no source more than ``repetition_limit`` times, or
    the largest that gives the weights at least ``entropy`` (in nats). Without a ``budget``,
    it is the smallest that takes every document at least once.
    """
    size = totals.agg(F.sum("tokens").alias("all"), F.min("tokens").alias("least"), F.max("tokens").alias("most")).first()
    if size["all"] is None:
        return totals.select("*", F.lit(1.0).alias("weight"), F.lit(0).cast("bigint").alias("wanted")), 0
    whole, least, most = int(size["all"]), int(size["least"]), int(size["most"])
    share = F.col("tokens") / whole

    def sums(power: float) -> tuple[float, float]:
        row = totals.agg(F.sum(F.pow(share, F.lit(power))), F.sum(F.pow(share, F.lit(power)) * F.log(share))).first()
        return row[0], row[1]

    def tokens(power: float, total: float) -> float:
        return budget if budget else total * (most / whole) ** -power * most

    def repetition(power: float) -> float:
        if not budget:  # the largest source is taken once
            return (most / least) ** (1 - power)
        return budget * (least / whole) ** power / sums(power)[0] / least

    def missing_entropy(flatness: float) -> float:
        total, logs = sums(1 - flatness)
        return entropy - math.log(total) + (1 - flatness) * logs / total

    if entropy is not None:
        power = 1 - bisect(missing_entropy, 0.0)
    else:
        power = bisect(repetition, repetition_limit or 1.0)
    total, _ = sums(power)
    goal = tokens(power, total)
    weight = F.pow(share, F.lit(power)) / total
    return totals.select("*", weight.alias("weight"), F.round(weight * goal).cast("bigint").alias("wanted")), round(goal)


def mix_sources(docs: DataFrame, keep: list[str | Column], id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", block_tokens: int = 1_000_000, seed: int = 0, **target) -> DataFrame:
    """Deal the documents out to blocks in which every source has its weight.

    Returns one row per copy of a document: ``row`` (a struct of ``keep``), ``source``, ``tokens``,
    ``copy`` (from 0), ``block``, and ``turn``, by which the rows of a block are ordered. Each source's
    documents are put in random order and repeated until its share of the budget is reached; this stream
    is spread evenly over the blocks. ``target`` goes to ``source_weights``. Tokens are
    estimated: one per document, one per space, tab or line feed, and one per two extra bytes of characters
    beyond ASCII, which vocabularies split further. So scripts without spaces, empty and null texts count
    too. A null source is a source.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blanks = sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c)))) for c in (" ", "\t", "\n"))
    found = blanks + F.floor((F.octet_length(text) - F.char_length(text)) / 2)
    rows = docs.select(F.struct(*keep).alias("row"), F.col(source_col).cast("string").alias("source"),
                       (found + 1).cast("bigint").alias("tokens"), F.xxhash64(F.lit(seed), id_col, text_col).alias("draw"))
    path = new_work_dir(docs.sparkSession, "mixing")
    rows.groupBy("source").agg(F.sum("tokens").alias("tokens")).write.parquet(path)
    weighted, budget = source_weights(docs.sparkSession.read.parquet(path), **target)
    blocks = max(1, -(-budget // block_tokens))

    # Running totals in two steps, so a large source is ordered by many tasks.
    plan = weighted.select(F.col("source").alias("of"), F.col("tokens").alias("total"), "wanted",
                           F.ceil(F.col("tokens") / BUCKET_TOKENS).alias("buckets"))
    placed = (rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("named", F.col("source").isNotNull()).withColumn("name", F.coalesce("source", F.lit("")))
              .withColumn("bucket", F.expr("pmod(draw, buckets)")))
    # The window and the join share these columns, none of them null, so the texts are shuffled once for both.
    spot = ["named", "name", "bucket"]
    filled = placed.groupBy(*spot).agg(F.sum("tokens").alias("filled"))
    earlier = F.sum("filled").over(Window.partitionBy("named", "name").orderBy("bucket"))
    before = filled.select(*spot, (earlier - F.col("filled")).alias("before"))
    inside = Window.partitionBy(*spot).orderBy("draw", "tokens").rowsBetween(Window.unboundedPreceding, -1)
    ordered = placed.withColumn("within", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).join(before, spot)
    start = "(before + within)"
    return (ordered.where(f"{start} < wanted")
            .withColumn("copy", F.explode(F.expr(f"sequence(0L, (wanted - 1 - {start}) div total)")))
            .select("row", "source", "tokens", "copy",
                    F.expr(f"cast((copy * total + {start}) * {blocks} / wanted as bigint)").alias("block"),
                    F.xxhash64("draw", "copy").alias("turn")))


def with_places(mixed: DataFrame) -> DataFrame:
    """Add ``place``, the row's number in its block, from 0."""
    return mixed.withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy("turn", "copy")).cast("bigint") - 1)
