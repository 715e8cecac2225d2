"""Profiles of the message topic: partition skew, hot keys, schema drift,
late and silent collectors, deduplication of retries and re-sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions import envelope
from tidelog.functions.times import epoch_ms, format_ms
from tidelog.operators.sizing import total_as_scalar
from tidelog.schemas import ENVELOPE_KEYS
from tidelog.operators.rows import good_records, keep_rows


def partition_skew(topic: DataFrame) -> DataFrame:
    """Per topic partition: volume, offset range, broker-time range, key
    spread, and share of all records."""
    total = total_as_scalar(topic)
    agg = topic.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.min("kafka_ts").alias("first_ts"),
        F.max("kafka_ts").alias("last_ts"),
        F.count_distinct("msg_key").alias("distinct_keys"),
        F.count(F.when(F.col("msg_key").isNull(), 1)).alias("null_keys"),
    )
    return agg.withColumn("share", F.col("records") / total)


def key_share(topic: DataFrame) -> DataFrame:
    """Records per message key (null keys together), share and rank."""
    total = total_as_scalar(topic)
    per = topic.groupBy("msg_key").agg(F.count(F.lit(1)).alias("records"))
    # One row per distinct key (a sending host), ranked in one window: the
    # fleet of hosts bounds this table, not the record volume.
    w = Window.orderBy(F.col("records").desc(), F.col("msg_key").asc_nulls_last())
    return per.select(
        "msg_key",
        "records",
        (F.col("records") / total).alias("share"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def unknown_envelope_keys(topic: DataFrame) -> DataFrame:
    """Top-level envelope keys outside the nine declared ones, with the
    number of records carrying each and when they were first and last seen."""
    value = F.col("value")
    as_map = envelope.sole_object(value, "map<string,string>", envelope.JSON_OPTIONS)
    parsed = topic.select("kafka_ts", value, as_map.alias("_m"))
    is_object = envelope.is_json_object(value, F.col("_m"))
    keys = parsed.select(
        F.explode(F.when(is_object, F.array_distinct(F.map_keys("_m")))).alias("envelope_key"), "kafka_ts"
    )
    unknown = keys.where(~F.col("envelope_key").isin(ENVELOPE_KEYS))
    return unknown.groupBy("envelope_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("kafka_ts").alias("first_seen"),
        F.max("kafka_ts").alias("last_seen"),
    )


def late_records(decoded: DataFrame, threshold_ms: int = 5000) -> DataFrame:
    """Decodable records that reached the broker more than ``threshold_ms``
    after collection."""
    agent = envelope.strict_long(F.col("AGENT_TIMESTAMP"))
    kafka_ms = F.unix_millis(F.col("kafka_ts"))
    d = good_records(decoded).select(
        "kafka_partition", "kafka_offset",
        F.col("SOURCE_HOST").alias("source_host"),
        agent.alias("agent_ms"), kafka_ms.alias("kafka_ms"),
    )
    d = d.where(F.col("agent_ms").isNotNull())
    d = d.withColumn("lag_ms", F.col("kafka_ms") - F.col("agent_ms"))
    return d.where(F.col("lag_ms") > threshold_ms)


def silent_hosts(decoded: DataFrame, quiet_ms: int = 1_800_000) -> DataFrame:
    """Hosts whose last collection time lies more than ``quiet_ms`` before
    the latest collection time of any host."""
    d = good_records(decoded).select(
        F.col("SOURCE_HOST").alias("source_host"),
        envelope.strict_long(F.col("AGENT_TIMESTAMP")).alias("ms"),
        F.col("LOG").alias("log"),
    ).where(F.col("source_host").isNotNull() & F.col("ms").isNotNull())
    per = d.groupBy("source_host").agg(
        F.max("ms").alias("last_seen_ms"),
        F.max(F.when(F.col("log") == "heartbeat", F.col("ms"))).alias("last_heartbeat_ms"),
    )
    end_ms = per.agg(F.max("last_seen_ms")).scalar()
    out = per.withColumn("silent_ms", end_ms - F.col("last_seen_ms"))
    return out.where(F.col("silent_ms") > quiet_ms).select(
        "source_host", "last_seen_ms", "silent_ms", "last_heartbeat_ms"
    )


def sliding_rates(decoded: DataFrame, length: str = "5 minutes", slide: str = "1 minute",
                  seconds: int = 300) -> DataFrame:
    """Records per host in sliding event-time windows aligned to UTC minutes."""
    d = good_records(decoded).select(
        F.col("SOURCE_HOST").alias("source_host"),
        F.timestamp_millis(epoch_ms(F.col("AGENT_TIMESTAMP"))).alias("event_time"),
    ).where(F.col("source_host").isNotNull() & F.col("event_time").isNotNull())
    agg = d.groupBy("source_host", F.window("event_time", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("records")
    )
    return agg.select(
        "source_host",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "records",
        (F.col("records") / F.lit(float(seconds))).alias("per_second"),
    )


def dedup_messages(decoded: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Decodable records once per collected line (host, file, position):
    the earliest by broker time, then partition, then offset. Records with
    an incomplete identity are all kept. ``keep`` names the topic columns in
    front of the nine.

    Implemented as a min over a struct per identity, which Spark combines
    map-side, so a host re-sending a line many times sends one partial row
    per map task through the shuffle.
    """
    good = good_records(decoded)
    ident = [F.col("SOURCE_HOST"), F.col("FILE_PATH"), F.col("POSITION")]
    complete = ident[0].isNotNull() & ident[1].isNotNull() & ident[2].isNotNull()
    # A record with an incomplete identity is a group of its own.
    own = F.array(F.lit("record"), F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string"))
    key = F.when(complete, F.array(F.lit("line"), *ident)).otherwise(own)
    order_key = F.struct("kafka_ts", "kafka_partition", "kafka_offset", *ENVELOPE_KEYS)
    kept = good.groupBy(key.alias("_line")).agg(F.min(order_key).alias("k")).select("k.*")
    return kept.select(*keep, *envelope.raw_columns())


def quarantine_hourly(topic: DataFrame) -> DataFrame:
    """Undecodable records per broker hour (UTC, ``yyyy-MM-dd HH``) and
    reason, to watch the load's quarantine."""
    reason = envelope.quarantine_reason(F.col("value"))
    hour = format_ms(F.unix_millis(F.col("kafka_ts")), "yyyy-MM-dd HH", "UTC")
    flagged = topic.select(hour.alias("hour"), reason.alias("reason"))
    bad = keep_rows(flagged, F.col("reason").isNotNull())
    return bad.groupBy("hour", "reason").agg(F.count(F.lit(1)).alias("records"))
