"""Stateful streaming over the decoded topic: keyed running state,
event-time windows and watermarks.

Aggregations run in update mode. Each micro-batch's updated rows are
appended to a changelog table together with the batch id; the current
state of a key is its row from the highest batch. A replayed batch writes
the same rows again, so reading the changelog this way is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions.envelope import strict_long
from tidelog.functions.times import epoch_ms
from tidelog.session import list_names
from tidelog.sources.tables import read_table
from tidelog.streaming.runner import DEFAULT_TRIGGER, guard_pair
from tidelog.operators.rows import good_records

WATERMARK_DELAY = "5 seconds"


def with_event_time(decoded: DataFrame, name: str = "event_time") -> DataFrame:
    """Collection time (integer AGENT_TIMESTAMP, epoch ms) as the event time;
    NULL where there is no such number."""
    return decoded.withColumn(name, F.timestamp_millis(epoch_ms(F.col("AGENT_TIMESTAMP"))))


def start_changelog(
    updates: DataFrame,
    location: str,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Run an aggregation in update mode, appending each batch's changed
    rows with ``_batch_id`` to the changelog at ``location``. A changelog whose
    checkpoint was lost is refused, since its counts would start from zero."""
    guard_pair(updates.sparkSession, location, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(location)

    w = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def current_state(spark: SparkSession, location: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key in a changelog."""
    log = read_table(spark, location)
    values = [c for c in log.columns if c not in keys and c != "_batch_id"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("_batch_id", *values)).alias("_s"))
    return latest.select(*keys, *[F.col("_s").getField(c).alias(c) for c in values])


def host_counts(decoded: DataFrame) -> DataFrame:
    """Running count of decodable records and latest collection time per
    source host (NULL hosts form one key)."""
    good = good_records(decoded)
    return good.groupBy(F.col("SOURCE_HOST").alias("source_host")).agg(
        F.count(F.lit(1)).alias("records"),
        F.max(strict_long(F.col("AGENT_TIMESTAMP"))).alias("last_seen_ms"),
    )


def ack_times(events: DataFrame) -> DataFrame:
    """Running state of order requests, from order events with their place in
    the topic: per message id the earliest request and the earliest
    acknowledgement, and the latest time seen. Other log types only move the
    clock, under a null id. Ids are never dropped, since an acknowledgement may
    reach the topic at any time and still withdraws its alert."""
    seen = events.where(F.col("time").isNotNull() & F.col("qd_number").isNotNull())
    kind, time = F.col("log_type"), F.col("time")
    request = F.struct("time", "kafka_partition", "kafka_offset", "source_host", "cap_acc")
    return seen.groupBy(F.when(kind.isin("recv", "send"), F.col("qd_number")).alias("message_id")).agg(
        F.min(F.when(kind == "recv", request)).alias("request"),
        F.min(F.when(kind == "send", time)).alias("ack_ms"),
        F.max("time").alias("seen_ms"),
    )


def overdue_requests(state: DataFrame, timeout_ms: int = 5000) -> DataFrame:
    """Alerts as ``ack_times`` stands: requests that were not acknowledged in
    time. A request is due once the topic's latest time is past its timeout."""
    now = state.agg(F.max("seen_ms")).scalar()
    due = F.col("request.time") + F.lit(timeout_ms).cast("long")
    late = F.col("ack_ms").isNull() | (F.col("ack_ms") > due)
    open_ = state.where(F.col("message_id").isNotNull() & F.col("request").isNotNull() & (due <= now) & late)
    return open_.select("message_id", "request.source_host", "request.cap_acc", F.col("request.time").alias("request_ms"), "ack_ms")


class NoSuchState(LookupError):
    """The checkpoint doesn't hold the state that was asked for."""


def counts_from_checkpoint(spark: SparkSession, checkpoint: str, batch: int | None = None) -> DataFrame:
    """The state of ``host_counts`` after a finished micro-batch (by default the
    last), read from the checkpoint of a stopped job alone and left unchanged."""
    done = [int(n) for n in list_names(spark, f"{checkpoint}/commits") if n.isdigit()]
    if not done or (batch is not None and batch not in done):
        raise NoSuchState(f"{checkpoint} has no finished micro-batch {'' if batch is None else batch}")
    reader = spark.read.format("statestore").option("batchId", max(done) if batch is None else batch)
    try:
        held = reader.load(checkpoint)
        host, *others = held.schema["key"].dataType.names
        value = held.schema["value"].dataType.names
    except (AnalysisException, Py4JJavaError, KeyError) as missing:
        raise NoSuchState(f"{checkpoint} holds no such state") from missing
    if host.lower() != "source_host" or others or value != ["count", "max"]:
        raise NoSuchState(f"{checkpoint} holds the state of another job")
    return held.select(F.col("key")[host].alias("source_host"), F.col("value.count").alias("records"), F.col("value.max").alias("last_seen_ms"))


def host_minute_counts(decoded: DataFrame, watermark: str | None = None) -> DataFrame:
    """Records per host per one-minute event-time window. With no
    watermark, late records still update their window and nothing is
    dropped; the state then keeps one row per host and minute."""
    d = with_event_time(good_records(decoded).where(F.col("SOURCE_HOST").isNotNull()))
    d = d.where(F.col("event_time").isNotNull())
    if watermark:
        d = d.withWatermark("event_time", watermark)
    agg = d.groupBy(F.col("SOURCE_HOST").alias("source_host"), F.window("event_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("records")
    )
    return agg.select(
        "source_host",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "records",
    )


def on_time_records(decoded: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Decodable records with collection time as event time and ``delay``
    of tolerated disorder. The stateful step (a deduplication on the
    record's partition and offset, which are unique) drops rows older than
    the watermark; everything else passes through. A record without a
    collection time cannot be late, so it passes as well."""
    d = with_event_time(good_records(decoded))
    d = d.withWatermark("event_time", delay)
    return d.dropDuplicatesWithinWatermark(["kafka_partition", "kafka_offset"])


def line_key() -> F.Column:
    """A line's identity as one value; records with an incomplete identity
    get a key of their own (their topic coordinates), so they never merge."""
    ident = [F.col("SOURCE_HOST"), F.col("FILE_PATH"), F.col("POSITION")]
    complete = ident[0].isNotNull() & ident[1].isNotNull() & ident[2].isNotNull()
    own = F.array(F.lit("record"), F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string"))
    return F.to_json(F.when(complete, F.array(F.lit("line"), *ident)).otherwise(own))


def dedup_lines_within_watermark(decoded: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Drop repeated lines (same host, file and position) that arrive within
    the watermark of the first copy. Records without a collection time are
    never late; their copies are dropped within one micro-batch."""
    d = with_event_time(good_records(decoded)).withColumn("_line", line_key())
    d = d.withWatermark("event_time", delay)
    return d.dropDuplicatesWithinWatermark(["_line"]).drop("_line")
