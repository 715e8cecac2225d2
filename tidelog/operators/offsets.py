"""Consumer-group positions on the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Each (group, topic, partition)'s latest commit: the largest commit
    time, ties broken by the larger offset."""
    keys = ["group_id", "topic", "kafka_partition"]
    latest = offsets.groupBy(*keys).agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("c")
    )
    return latest.select(
        *keys,
        F.col("c.committed_offset").alias("committed_offset"),
        F.col("c.committed_at").alias("last_commit_at"),
    )


def consumer_lag(offsets: DataFrame, topic: DataFrame) -> DataFrame:
    """Per group and partition of the topic: the committed position, the
    partition's end offset and how many records lie at or after the
    position (offsets may skip numbers, so records are counted)."""
    topics = topic.select("topic").distinct()
    latest = latest_commits(offsets.join(topics, "topic", "left_semi"))
    ends = topic.groupBy("topic", "kafka_partition").agg(
        (F.max("kafka_offset") + 1).alias("end_offset")
    )
    # Each record is counted once, by how many of its partition's positions it
    # has reached. A position's records are those that reached it or a later one.
    partition = ["topic", "kafka_partition"]
    positions = latest.groupBy(*partition).agg(F.sort_array(F.collect_set("committed_offset")).alias("positions"))
    reached = F.size(F.filter("positions", lambda p: p <= F.col("kafka_offset")))
    counts = (
        topic.select(*partition, "kafka_offset")
        .join(positions, partition)
        .groupBy(*partition, reached.alias("reached"))
        .agg(F.count(F.lit(1)).alias("records"))
        .groupBy(*partition)
        .agg(F.collect_list(F.struct("reached", "records")).alias("counts"))
    )
    out = latest.join(ends, partition, "left").join(positions, partition).join(counts, partition, "left")
    nth = F.array_position("positions", F.col("committed_offset"))
    out = out.withColumn("records_behind", F.aggregate(
        F.filter("counts", lambda c: c["reached"] >= nth), F.lit(0).cast("bigint"), lambda n, c: n + c["records"]))
    return out.select(
        "group_id",
        "kafka_partition",
        "committed_offset",
        "end_offset",
        F.coalesce("records_behind", F.lit(0)).cast("bigint").alias("records_behind"),
        "last_commit_at",
    )


def start_offsets(offsets: DataFrame, group_id: str) -> DataFrame:
    """Where ``group_id`` resumes on each partition: the offset of its
    latest commit."""
    latest = latest_commits(offsets.where(F.col("group_id") == group_id))
    return latest.select("topic", "kafka_partition", F.col("committed_offset").alias("start_offset"))
