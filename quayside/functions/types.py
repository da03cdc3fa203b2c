"""Column expressions that check raw text against a target type and cast it.

A value *fits* its type when it can be stored without guessing:

* integral types: after trimming spaces, an optional sign and digits within range
* ``decimal(p,s)``: after trimming, an optional '-', 1 to p-s digits, then
  optionally '.' and 1 to s digits (no grouping commas, exponents or text)
* ``date``: exactly ``YYYY-MM-DD`` and a real calendar date
* ``string``: always

NULL always fits. Casting uses the same trimming and gives NULL for values that
do not fit, so a fitting value never changes meaning.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = re.compile(r"^decimal\((\d+),\s*(\d+)\)$")
_INTEGRAL = {"tinyint", "smallint", "int", "integer", "bigint", "long", "short", "byte"}


def _trim_spaces(value: Column) -> Column:
    return F.trim(value)


def _date_fits(value: Column) -> Column:
    shaped = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return shaped & F.try_to_date(value, "yyyy-MM-dd").isNotNull()


def fits(value: Column, data_type: str) -> Column:
    """Boolean column: ``value`` is NULL or fits ``data_type``."""
    t = data_type.strip().lower()
    if t == "string":
        return F.lit(True)
    m = _DECIMAL.match(t)
    if m:
        precision, scale = int(m.group(1)), int(m.group(2))
        int_digits = precision - scale
        frac = rf"(\.[0-9]{{1,{scale}}})?" if scale > 0 else ""
        ok = _trim_spaces(value).rlike(rf"^-?[0-9]{{1,{int_digits}}}{frac}\z")
    elif t in _INTEGRAL:
        trimmed = _trim_spaces(value)
        ok = trimmed.rlike(r"^[+-]?[0-9]+\z") & trimmed.try_cast(t).isNotNull()
    elif t == "date":
        ok = _date_fits(value)
    else:
        ok = value.try_cast(t).isNotNull()
    return value.isNull() | ok


def cast_fitting(value: Column, data_type: str) -> Column:
    """``value`` cast to ``data_type`` when it fits, else NULL."""
    t = data_type.strip().lower()
    if t == "string":
        return value
    if t == "date":
        return F.when(_date_fits(value), F.try_to_date(value, "yyyy-MM-dd"))
    return F.when(fits(value, t), _trim_spaces(value).try_cast(t))
