"""The message topic as an unbounded table of records.

Two sources give the same record layout (topic, kafka_partition,
kafka_offset, kafka_ts, msg_key, value):

* a Kafka topic, through Spark's Kafka source (needs the
  spark-sql-kafka package on the classpath);
* a table of records already landed from the topic, read as a stream of
  appended files. Start positions are applied as offset filters.

Start positions are ``"earliest"``, ``"latest"`` (only records that arrive
after the query starts) or a mapping of partition to first offset
(inclusive); partitions not in the mapping start at their earliest record.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.schemas import TOPIC_RECORD
from tidelog.session import make_folder, read_note, write_note
from tidelog.sources.tables import read_stream, read_table

Start = str | Mapping[int, int]


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    start: Start = "earliest",
    group_id_prefix: str | None = None,
    options: Mapping[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Records of a Kafka topic, in the record layout."""
    if isinstance(start, str):
        starting = start
    else:
        starting = json.dumps({topic: {str(p): int(o) for p, o in start.items()}})
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "true")
    )
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def _latest_starts(spark: SparkSession, location: str) -> dict[int, int]:
    """One past the last offset of every partition, at query start. One row
    per partition reaches the driver."""
    rows = (
        read_table(spark, location)
        .groupBy("kafka_partition")
        .agg(F.max("kafka_offset").alias("m"))
        .collect()
    )
    return {int(r["kafka_partition"]): int(r["m"]) + 1 for r in rows}


def start_filter(starts: Mapping[int, int]) -> Column:
    """Records at or after each partition's start offset."""
    if not starts:
        return F.lit(True)
    pairs = []
    for p, o in sorted(starts.items()):
        pairs += [F.lit(int(p)), F.lit(int(o)).cast("long")]
    first = F.element_at(F.create_map(*pairs), F.col("kafka_partition"))
    return first.isNull() | (F.col("kafka_offset") >= first)


def resolve_start(spark: SparkSession, location: str, start: Start) -> dict[int, int] | None:
    if isinstance(start, str):
        if start == "earliest":
            return None
        if start == "latest":
            return _latest_starts(spark, location)
        raise ValueError(f"unknown start position {start!r}")
    return {int(p): int(o) for p, o in start.items()}


def records_stream(
    spark: SparkSession, location: str, start: Start = "earliest", partitions: int | None = None, remember: str | None = None
) -> DataFrame:
    """A table of topic records read as a stream, from ``start``.
    ``partitions`` spreads every micro-batch over that many partitions.

    ``remember`` names a small file beside the query's checkpoint that keeps the
    start position. A restart goes by it, whatever ``start`` would mean by then:
    records that arrived while the query was down are not skipped."""
    noted = read_note(spark, remember) if remember else None
    if noted is not None:
        starts = None if noted == "earliest" else {int(p): o for p, o in json.loads(noted).items()}
    else:
        starts = resolve_start(spark, location, start)
        if remember:
            make_folder(spark, remember.rpartition("/")[0])
            write_note(spark, remember, "earliest" if starts is None else json.dumps(starts))
    df = read_stream(spark, location, TOPIC_RECORD, partitions=partitions)
    if starts is not None:
        df = df.where(start_filter(starts))
    return df


def records_batch(
    spark: SparkSession, location: str, start: Start = "earliest", partitions: int | None = None
) -> DataFrame:
    """The same records as a bounded table."""
    starts = resolve_start(spark, location, start)
    df = read_table(spark, location, partitions)
    if starts is not None:
        df = df.where(start_filter(starts))
    return df
