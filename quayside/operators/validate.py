"""Row checks: target types, configured rules and primary keys.

Every check is a Spark boolean expression, so validation is a projection with
no shuffle. A row reports every check it fails, in declaration order, as one
comma-joined string (empty when it passes).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.types import fits
from quayside.sources.config import Rule, TargetSchema


def _num(value: Column) -> Column:
    return F.trim(value.cast("string")).try_cast("decimal(38,10)")


def rule_fails(rule: Rule, value: Column) -> Column:
    """True when ``value`` fails ``rule``; NULL values pass all but ``required``."""
    if rule.kind == "required":
        return value.isNull()
    if rule.kind == "pattern":
        # The whole value must match; \z also rules out a trailing line break.
        fails = ~value.cast("string").rlike(f"^(?:{rule.arg})\\z")
    elif rule.kind == "max_length":
        fails = F.length(value.cast("string")) > F.lit(int(rule.arg))
    elif rule.kind == "min":
        fails = _num(value) < F.lit(rule.arg).try_cast("decimal(38,10)")
    elif rule.kind == "allowed":
        fails = ~value.cast("string").isin((rule.arg or "").split("|"))
    else:
        raise ValueError(f"unknown rule kind {rule.kind!r}")
    return value.isNotNull() & F.coalesce(fails, F.lit(False))


def failed_rules(rules, columns: Mapping[str, Column]) -> Column:
    """Comma-joined ids of the rules each row fails, in rule order.

    ``columns`` maps a rule's column name to the value it checks; a rule on any
    other column is an error.
    """
    if unknown := {r.column for r in rules}.difference(columns):
        raise ValueError(f"rules check unknown columns: {sorted(unknown)}")
    parts = [F.when(rule_fails(r, columns[r.column]), F.lit(r.rule_id)) for r in rules]
    if not parts:
        return F.lit("")
    return F.concat_ws(",", *parts)


def unfit_columns(target: TargetSchema, columns: Mapping[str, Column]) -> Column:
    """Comma-joined target columns whose raw text does not fit the column type."""
    parts = [F.when(~fits(columns[c.name], c.data_type), F.lit(c.name))
             for c in target.columns if c.name in columns]
    return F.concat_ws(",", *parts) if parts else F.lit("")


def type_reasons(target: TargetSchema, columns: Mapping[str, Column]) -> Column:
    """Like :func:`unfit_columns`, each name prefixed with ``type:``."""
    parts = [F.when(~fits(columns[c.name], c.data_type), F.lit("type:" + c.name))
             for c in target.columns if c.name in columns]
    return F.concat_ws(",", *parts) if parts else F.lit("")


def null_keys(target: TargetSchema, columns: Mapping[str, Column]) -> Column:
    """Comma-joined key columns that are NULL, in key order."""
    return F.concat_ws(",", *[F.when(columns[k].isNull(), F.lit(k)) for k in target.keys])


def join_reasons(*reasons: Column) -> Column:
    """Join several comma-joined reason lists, skipping empty ones."""
    return F.concat_ws(",", *[F.nullif(r, F.lit("")) for r in reasons])
