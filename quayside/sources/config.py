"""Job configuration: column mappings, target schemas and row checks.

Configuration decides the *shape* of a plan (which columns a target has, which
expressions check a row), so it is read once on the driver, like a job's
properties file. Only the rows of the feed or target at hand are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def load_mapping(field_mappings: DataFrame, feed: str) -> dict[str, str]:
    """Source-to-target names of one feed; a repeated source takes its highest entry."""
    rows = field_mappings.where(F.col("feed") == feed).select("entry_no", "src", "dst").collect()
    mapping: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: r["entry_no"]):
        mapping[row["src"]] = row["dst"]
    return mapping


@dataclass(frozen=True)
class TargetColumn:
    name: str
    data_type: str
    nullable: bool
    key_pos: int | None


@dataclass(frozen=True)
class TargetSchema:
    """Columns of a keyed target table, in table order."""

    name: str
    columns: tuple[TargetColumn, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def keys(self) -> list[str]:
        keyed = [c for c in self.columns if c.key_pos is not None]
        return [c.name for c in sorted(keyed, key=lambda c: c.key_pos)]

    @property
    def non_keys(self) -> list[str]:
        keys = set(self.keys)
        return [c.name for c in self.columns if c.name not in keys]

    def type_of(self, name: str) -> str:
        return next(c.data_type for c in self.columns if c.name == name)

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.data_type}" for c in self.columns)


def load_target(column_specs: DataFrame, target: str) -> TargetSchema:
    rows = column_specs.where(F.col("target") == target).collect()
    if not rows:
        raise ValueError(f"no column specs for target {target!r}")
    by_pos: dict[int, TargetColumn] = {}
    for r in rows:
        by_pos[r["col_pos"]] = TargetColumn(r["column_name"], r["data_type"].strip().lower(),
                                            bool(r["nullable"]), r["key_pos"])
    return TargetSchema(target, tuple(by_pos[p] for p in sorted(by_pos)))


@dataclass(frozen=True)
class Rule:
    """A configured row check on one column.

    ``kind`` is one of required, pattern, max_length, min, allowed. As in a SQL
    CHECK constraint, a check on a NULL value passes, except ``required``.
    """

    rule_id: str
    rule_no: int
    column: str
    kind: str
    arg: str | None


RULE_KINDS = ("required", "pattern", "max_length", "min", "allowed")


def load_rules(check_rules: DataFrame, target: str) -> list[Rule]:
    rows = check_rules.where(F.col("target") == target).collect()
    rules = [Rule(r["rule_id"], r["rule_no"], r["column_name"], r["kind"], r["arg"])
             for r in rows]
    for rule in rules:
        if rule.kind not in RULE_KINDS:
            raise ValueError(f"unknown rule kind {rule.kind!r} in {rule.rule_id}")
    return sorted({r.rule_id: r for r in rules}.values(), key=lambda r: (r.rule_no, r.rule_id))


@dataclass(frozen=True)
class FeedConfig:
    """Everything a load needs to know about one feed."""

    feed: str
    mapping: dict[str, str]
    target: TargetSchema
    rules: tuple[Rule, ...]


def load_feed_config(field_mappings: DataFrame, column_specs: DataFrame,
                     check_rules: DataFrame, feed: str, target: str) -> FeedConfig:
    return FeedConfig(feed, load_mapping(field_mappings, feed),
                      load_target(column_specs, target),
                      tuple(load_rules(check_rules, target)))
