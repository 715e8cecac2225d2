"""Row filters on columns that a projection computes.

Catalyst pushes a filter below the projection that computes its columns,
copying the expressions into the filter. For cheap expressions that is a
win; for a JSON parse it means parsing twice, and below a repartition it
moves the work back into the few tasks the repartition was meant to spread.
``keep_rows`` filters through a one-element generator instead, which reads
the computed columns and is not pushed down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` (over ``df``'s columns) holds,
    evaluated after ``df``'s own projection."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.explode(F.when(condition, F.array(row))).alias("_row")).select("_row.*")


def good_records(decoded: DataFrame) -> DataFrame:
    """Decodable records of a decoded topic."""
    return keep_rows(decoded, ~F.col("is_bad"))
