"""Insert-only merge of collected lines into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.lines import LINE_IDENTITY


def merge_new_lines(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates whose line identity (host, file, position) the existing
    rows do not hold yet; candidates with an incomplete identity are always
    new. Existing rows are never changed. The result is what one append
    commit adds, and merging again after it adds nothing."""
    complete = F.col("source_host").isNotNull() & F.col("file_path").isNotNull() & F.col("position").isNotNull()
    held = existing.where(complete).select(*LINE_IDENTITY)
    keyed = candidates.where(complete).join(held, LINE_IDENTITY, "left_anti")
    return keyed.unionByName(candidates.where(~complete))
