"""Renaming source columns to target names.

Renames are simultaneous and exact: ``a->b, b->a`` swaps, ``a->b, b->c`` does
not chain, lookup is case-sensitive, unmapped names pass through and unused
entries are ignored.

For deliveries the rename is applied to each file's *header* — a small
per-file table — rather than to every record: records then read their values
by the renamed header, so the whole feed is renamed in one projection.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mapping_literal(mapping: dict[str, str]) -> Column:
    """The mapping as a literal ``map<string,string>`` column."""
    if not mapping:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def rename_name(name: Column, mapping: dict[str, str]) -> Column:
    """The target name of one source name."""
    return F.coalesce(F.try_element_at(mapping_literal(mapping), name), name)


def rename_header(header: Column, mapping: dict[str, str]) -> Column:
    """Rename every name of a header array, all at once."""
    lit = mapping_literal(mapping)
    return F.transform(header, lambda h: F.coalesce(F.try_element_at(lit, h), h))


def has_duplicate_names(header: Column) -> Column:
    return F.size(F.array_distinct(header)) != F.size(header)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename a DataFrame's columns in one projection.

    Raises ``ValueError`` when two columns would get the same name.
    """
    names = [mapping.get(c, c) for c in df.columns]
    if len(set(names)) != len(names):
        dup = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"mapping gives duplicate column names: {dup}")
    return df.toDF(*names)
