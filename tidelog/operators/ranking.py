"""Top-k per group without sending a hot group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    salt_by: str,
    buckets: int = 64,
) -> DataFrame:
    """Rows ranked 1..k within each group under ``order`` (which must be a
    total order), with a ``rank`` column.

    First each group is split into ``buckets`` sub-groups by a hash of
    ``salt_by`` and only each sub-group's top k survive; the final ranking
    then sorts at most ``k * buckets`` rows per group. Any row of the global
    top k is in the top k of its sub-group, so the result is exact.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_by)), F.lit(buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    out = pre.drop("_salt", "_r").withColumn("rank", F.row_number().over(w2))
    return out.where(F.col("rank") <= k)
