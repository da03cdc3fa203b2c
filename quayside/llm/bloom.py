"""Blocked Bloom filters as SQL expressions: one array of bounded size, tested inside a scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 256          # one block is four 64-bit words; an entry sets one bit in each
BITS_PER_KEY = 16
MAX_BLOCKS = 65_536       # 2 MiB at most, whatever the number of keys


def blocks_for(keys: int) -> int:
    """Blocks for so many keys. Beyond ``MAX_BLOCKS`` only the share of false hits grows."""
    return min(MAX_BLOCKS, max(1, -(-keys * BITS_PER_KEY // BLOCK_BITS)))


def _bit(key: str, word: str) -> str:
    """The bit that ``key`` sets in word ``word`` (0 to 3) of its block."""
    return f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({key}), 6 * ({word})) & 63 as int))"


def _block(key: str, blocks: int) -> str:
    return f"cast(shiftrightunsigned(xxhash64({key}), 24) % {blocks} as int)"


def bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """One row, one array: the filter's ``4 * blocks`` words. Use it with ``.scalar()``."""
    ones = (keys.select(F.col(key).alias("key"), F.explode(F.expr("sequence(0, 3)")).alias("word"))
            .groupBy(F.expr(f"{_block('key', blocks)} * 4 + word").alias("at"))
            .agg(F.expr(f"bit_or({_bit('key', 'word')})").alias("bits")))
    return (keys.sparkSession.range(4 * blocks).select(F.col("id").cast("int").alias("at")).join(ones, "at", "left")
            .agg(F.expr("transform(array_sort(collect_list(struct(at, coalesce(bits, 0L) as bits))), x -> x.bits)")
                 .alias("words")))


def may_contain(words: str, key: str, blocks: int) -> str:
    """SQL condition: false only if ``key`` is not in the filter held by the array ``words``."""
    return " and ".join(f"({words}[{_block(key, blocks)} * 4 + {w}] & {_bit(key, str(w))}) != 0" for w in range(4))
