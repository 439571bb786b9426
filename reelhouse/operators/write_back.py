"""Which catalog rows changed between two versions of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or holds with other values.

    Adds ``op`` (``insert`` or ``update``) and ``changed``, the names of the
    columns whose values differ (in alphabetical order, empty for an insert).
    Texts compare exactly and two NULLs are equal.
    """
    old = before.select(F.struct(*before.columns).alias("_old"))
    pairs = after.join(old, F.col(key) == F.col(f"_old.{key}"), "left")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in sorted(after.columns)]))
    known = F.col(f"_old.{key}").isNotNull()
    marked = pairs.withColumn("changed", F.when(known, differing).otherwise(F.array().cast("array<string>")))
    return marked.where(~known | (F.size("changed") > 0)).select(
        *after.columns, F.when(known, "update").otherwise("insert").alias("op"), "changed")
