"""Canonical forms used to group spelling variants."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's UDF code to executors by value, so they need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def canonical_key(value: Column) -> Column:
    """A key compared without surrounding spaces or case (JVM-side)."""
    return F.lower(F.trim(value))


def _canonical_name(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().lower()


@F.pandas_udf(StringType())
def canonical_name(values: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, then full Unicode lower-casing.

    Spark has no Unicode normalization function, so this small vectorized
    helper runs in Python; callers apply it to distinct spellings only.
    """
    return values.map(_canonical_name, na_action="ignore")
