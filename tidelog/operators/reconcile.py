"""Comparing the topic with the raw table, to find lines a load lost or changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.loglines import local_day
from tidelog.operators.lines import LINE_IDENTITY


def line_states(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Each topic line (``dedup_messages`` rows with ``kafka_ts``) as ``loaded``,
    ``changed`` (in the raw table, but never with this text) or ``missing``, with
    its UTC+8 day and its place in the topic. Lines without a complete identity
    (host, file, position) are left out.

    The raw table is reduced to one narrow row for each text of a line before the
    joins, so repeated rows neither add lines nor make a key hot.
    """
    complete = F.col("source_host").isNotNull() & F.col("file_path").isNotNull() & F.col("position").isNotNull()
    digest = F.coalesce(F.sha2("log", 256), F.lit("null")).alias("digest")
    texts = raw.where(complete).select(*LINE_IDENTITY, digest).distinct()
    held = texts.select(*LINE_IDENTITY).distinct().withColumn("held", F.lit(True))
    day = local_day(F.unix_millis("kafka_ts")).alias("day")
    found = (
        lines.where(complete).select(*LINE_IDENTITY, day, "kafka_partition", "kafka_offset", digest)
        .join(held, LINE_IDENTITY, "left")
        .join(texts.withColumn("same", F.lit(True)), [*LINE_IDENTITY, "digest"], "left")
    )
    state = F.when(F.col("same"), "loaded").when(F.col("held"), "changed").otherwise("missing")
    return found.select(*LINE_IDENTITY, "day", "kafka_partition", "kafka_offset", state.alias("state"))


def reconciliation(states: DataFrame) -> DataFrame:
    """Per host and day: topic lines, those loaded (changed ones included),
    missing and changed."""
    count = lambda state: F.count(F.when(F.col("state") == state, 1))
    return states.groupBy("source_host", "day").agg(
        F.count(F.lit(1)).alias("topic_lines"),
        F.count(F.when(F.col("state") != "missing", 1)).alias("loaded_lines"),
        count("missing").alias("missing_lines"),
        count("changed").alias("changed_lines"),
    )
