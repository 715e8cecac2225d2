"""Ordered-sequence operators that stay balanced when one key is huge.

``with_previous`` gives each row the columns of the row before it in a
per-key order. A plain window partitioned by the key would sort all rows of
a hot key in one task. Instead each key's sequence is cut into ranges by a
monotone ``bucket`` expression: the window runs per (key, bucket), and the
first row of every bucket takes its predecessor from the last row of the
previous non-empty bucket, found by aggregating one row per bucket and
ranking those few rows per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column: its value on the
    previous row of the same key under ``order`` (ascending, non-null, and a
    total order together with ``carry``). ``bucket`` must not decrease along
    ``order``. The first row of each key gets NULLs."""
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order, *carry)
    row = F.struct(*[F.col(c) for c in order + carry])
    prev_struct = F.struct(*[F.col(c).alias(c) for c in carry])
    b = b.withColumn("_prev", F.lag(prev_struct).over(inner))

    last = b.groupBy(*keys, "_bucket").agg(F.max(row).alias("_last"))
    outer = Window.partitionBy(*keys).orderBy("_bucket")
    last = last.select(
        *keys,
        "_bucket",
        F.lag(F.struct(*[F.col("_last").getField(c).alias(c) for c in carry])).over(outer).alias("_prev_bucket"),
    )
    joined = b.join(last, [*keys, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket"))
    out = joined.select(
        *df.columns, *[prev.getField(c).alias(prefix + c) for c in carry]
    )
    return out


def _digits_to_long(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("long"))


def collector_index_gaps(raw: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Holes in each host's collector counter: consecutive distinct values
    a < b with b - a > 1."""
    idx = raw.select("source_host", _digits_to_long(F.col("index")).alias("idx")).where(
        F.col("source_host").isNotNull() & F.col("idx").isNotNull()
    ).distinct()
    seq = with_previous(
        idx.withColumn("v", F.col("idx")), ["source_host"], ["idx"], ["v"],
        F.floor(F.col("idx") / bucket_width),
    )
    gaps = seq.where(F.col("idx") - F.col("prev_v") > 1)
    return gaps.select(
        "source_host",
        F.col("prev_v").alias("after_index"),
        F.col("idx").alias("next_index"),
        (F.col("idx") - F.col("prev_v") - 1).alias("missing"),
    )


def file_position_gaps(raw: DataFrame, bucket_width: int = 1 << 26) -> DataFrame:
    """Breaks in each log file's byte positions: consecutive distinct lines
    where the next position is not this position plus the line's UTF-8
    byte length."""
    lines = raw.select(
        "source_host", "file_path",
        _digits_to_long(F.col("position")).alias("pos"), "log",
    ).where(
        F.col("source_host").isNotNull() & F.col("file_path").isNotNull()
        & F.col("pos").isNotNull() & F.col("log").isNotNull()
    ).distinct()
    lines = lines.withColumn("expected", F.col("pos") + F.octet_length("log"))
    seq = with_previous(
        lines.withColumn("p", F.col("pos")).withColumn("e", F.col("expected")),
        ["source_host", "file_path"], ["pos", "log"], ["p", "e"],
        F.floor(F.col("pos") / bucket_width),
    )
    breaks = seq.where(F.col("prev_p").isNotNull() & (F.col("pos") != F.col("prev_e")))
    return breaks.select(
        "source_host", "file_path",
        F.col("prev_p").alias("position"),
        F.col("prev_e").alias("expected_next"),
        F.col("pos").alias("next_position"),
    )


def offset_rewinds(offsets: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Commits whose offset is below that of the group's previous commit on
    the same partition (commits ordered by time, then offset)."""
    keys = ["group_id", "topic", "kafka_partition"]
    o = offsets.select(*keys, "committed_at", "committed_offset").withColumn(
        "o", F.col("committed_offset")
    )
    bucket = F.floor(F.unix_seconds("committed_at") / bucket_seconds)
    seq = with_previous(o, keys, ["committed_at", "committed_offset"], ["o"], bucket)
    rew = seq.where(F.col("committed_offset") < F.col("prev_o"))
    return rew.select(
        *keys, "committed_at", F.col("prev_o").alias("previous_offset"), "committed_offset"
    )


def _runs(times: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """``(keys, s, e, n)`` joined into runs: a row more than ``gap_ms`` after
    the end of the one before it begins another."""
    order = Window.partitionBy(*keys).orderBy("s", "e")
    # A difference too large for a long is a gap as well.
    quiet = F.coalesce(F.try_subtract("s", F.lag("e").over(order)) > gap_ms, F.lag("e").over(order).isNotNull())
    numbered = times.withColumn("_new", quiet.cast("int"))
    numbered = numbered.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(F.min("s").alias("s"), F.max("e").alias("e"), F.sum("n").alias("n")).drop("_run")


def activity_sessions(raw: DataFrame, gap_ms: int = 300_000, bucket_ms: int = 3_600_000) -> DataFrame:
    """Per host, runs of lines whose collection times are at most ``gap_ms``
    apart (an exact gap of ``gap_ms`` continues the session).

    Built in two levels so that one busy host does not land in one task: first
    runs are found inside each (host, hour), spreading a host over as many tasks
    as it has hours; then those runs, far fewer than lines, are joined across the
    hours. Times stay integers, so one far outside the calendar is a session like
    any other.
    """
    ms = F.when(F.col("agent_timestamp").rlike(r"^[+-]?[0-9]+\z"), F.col("agent_timestamp").try_cast("long"))
    d = raw.select("source_host", ms.alias("s")).where(F.col("source_host").isNotNull() & F.col("s").isNotNull())
    d = d.groupBy("source_host", "s").agg(F.count(F.lit(1)).alias("n"))
    hours = d.withColumn("e", F.col("s")).withColumn("bucket", F.floor(F.col("s") / bucket_ms))
    runs = _runs(_runs(hours, ["source_host", "bucket"], gap_ms).drop("bucket"), ["source_host"], gap_ms)
    return runs.select("source_host", F.col("s").alias("session_start"), F.col("e").alias("session_end"), F.col("n").cast("bigint").alias("lines"))
