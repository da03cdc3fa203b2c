"""Column expressions over delivery paths and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LANDING_PREFIX = "landing/"
FORMATS = ("csv", "xml", "xlsx")


def feed_of(path: Column) -> Column:
    """The folder directly under ``landing/`` (``customers`` or ``orders``)."""
    return F.nullif(F.regexp_extract(path, r"^landing/([^/]+)/", 1), F.lit(""))


def extension_of(path: Column) -> Column:
    """Text after the last '.' of the file name, lower-cased."""
    return F.lower(F.regexp_extract(path, r"\.([^./]*)$", 1))


def has_exact_extension(path: Column, ext: str) -> Column:
    """True when the name ends exactly in ``.ext`` (so ``.CSV`` is not ``.csv``)."""
    return path.endswith("." + ext)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def normalize_format(name: str) -> str:
    """A format name trimmed and matched without case; unknown names raise."""
    fmt = (name or "").strip().lower()
    if fmt not in FORMATS:
        raise ValueError(f"unknown input format {name!r}; expected one of {FORMATS}")
    return fmt
