"""Starting, finishing and guarding streaming writes.

Every continuous job commits on a processing-time trigger (5 s by default)
with a checkpoint, so a stopped or failed query resumes from its last
committed micro-batch and the file sink's own commit log keeps each row
once. For bounded runs the same query runs with ``availableNow``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidelog.session import list_names, path_exists

DEFAULT_TRIGGER = "5 seconds"


class CheckpointMismatch(RuntimeError):
    """A table and its checkpoint disagree about history."""


def table_has_history(spark: SparkSession, location: str) -> bool:
    meta = f"{location.rstrip('/')}/_spark_metadata"
    if path_exists(spark, meta):
        return any(not n.startswith(".") for n in list_names(spark, meta))
    return any(not n.startswith(("_", ".")) for n in list_names(spark, location))


def checkpoint_started(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a micro-batch was ever planned. Spark notes it before it runs."""
    return any(not n.startswith(".") for n in list_names(spark, f"{checkpoint.rstrip('/')}/offsets"))


def checkpoint_has_history(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a micro-batch was ever finished."""
    return any(not n.startswith(".") for n in list_names(spark, f"{checkpoint.rstrip('/')}/commits"))


def guard_pair(spark: SparkSession, location: str, checkpoint: str) -> None:
    """Refuse to start when only one of a sink table and its checkpoint has
    history: a fresh checkpoint on an old table would skip or repeat rows,
    and an old checkpoint on a new table would skip the rows it lost. After a
    crash inside the first micro-batch, the checkpoint has a planned batch and
    the table may or may not have its rows; both may go on."""
    has_rows = table_has_history(spark, location)
    if has_rows and not checkpoint_started(spark, checkpoint):
        raise CheckpointMismatch(
            f"{location} has rows but checkpoint {checkpoint} is new; reset both together"
        )
    if checkpoint_has_history(spark, checkpoint) and not has_rows:
        raise CheckpointMismatch(
            f"checkpoint {checkpoint} has commits but {location} is empty; reset both together"
        )


def start_file_sink(
    df: DataFrame,
    location: str,
    checkpoint: str,
    *,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    partition_by: Sequence[str] | None = None,
    query_name: str | None = None,
    table_name: str | None = None,
    guard: bool = True,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Append a stream to a table of files (by location, or by catalog name
    when ``table_name`` is given, a table that lies at ``location``) with
    exactly-once commits."""
    if guard:
        guard_pair(df.sparkSession, location, checkpoint)
    w = df.writeStream.format(file_format).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    if table_name:
        return w.toTable(table_name)
    return w.option("path", location).start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for bounded queries to end; raise the first failure."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err
