"""Scalars used by other operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total_as_scalar(df: DataFrame, column: str | None = None) -> Column:
    """A scalar subquery: the sum of ``column`` (or the row count) of ``df``.
    Spark runs it once and inlines the value; no join is planned."""
    agg = F.count(F.lit(1)) if column is None else F.sum(column)
    return df.agg(agg.cast("bigint")).scalar()
