"""What changed between two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_diff(before: DataFrame, after: DataFrame, keys, columns) -> DataFrame:
    """Compare two versions of a keyed table; NULLs compare equal to NULLs."""
    b = before.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in columns], F.lit(True).alias("_in_b"))
    a = after.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in columns], F.lit(True).alias("_in_a"))
    j = a.join(b, list(keys), "full_outer")
    differs = {c: ~F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}")) for c in columns}
    any_diff = F.lit(False)
    for c in columns:
        any_diff = any_diff | differs[c]
    inserted = F.col("_in_b").isNull()
    deleted = F.col("_in_a").isNull()
    change = (F.when(inserted, "inserted").when(deleted, "deleted")
              .when(any_diff, "updated").otherwise("unchanged"))
    changed = F.when(inserted, F.concat_ws(",", *[F.when(F.col(f"_a_{c}").isNotNull(), F.lit(c))
                                                  for c in columns]))
    changed = changed.otherwise(F.concat_ws(",", *[F.when(differs[c], F.lit(c)) for c in columns]))
    return j.select(*keys, change.alias("change"), changed.alias("changed_columns"))
