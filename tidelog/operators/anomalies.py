"""Message-rate anomalies per host.

Each host's per-minute record counts (by collection time) form its
baseline: the median and the median absolute deviation, estimated with
Spark's quantile sketch per host. A minute is flagged when its robust
z-score |count - median| / (1.4826 * MAD) exceeds a threshold, or, for
hosts whose MAD is zero, when the count differs from the median by more
than half of it. Only minutes with activity form the baseline, so idle
nights and weekends do not drag it to zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.times import epoch_ms
from tidelog.operators.rows import good_records

MINUTE_MS = 60_000


def host_minutes(decoded: DataFrame) -> DataFrame:
    """Records per host and collection minute."""
    d = good_records(decoded).select(
        F.col("SOURCE_HOST").alias("source_host"), epoch_ms(F.col("AGENT_TIMESTAMP")).alias("ms")
    ).where(F.col("source_host").isNotNull() & F.col("ms").isNotNull())
    return d.groupBy("source_host", F.floor(F.col("ms") / MINUTE_MS).alias("minute")).agg(
        F.count(F.lit(1)).alias("records")
    )


def silent_minutes(minutes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Minutes without records of ``hosts``, inside their day's span, in which
    the fleet was active. A host's day has at most 1,440 of them."""
    day = F.floor(F.col("minute") / 1440).alias("day")
    spans = minutes.join(hosts.select("source_host"), "source_host", "left_semi").groupBy("source_host", day).agg(
        F.min("minute").alias("first"), F.max("minute").alias("last"))
    fleet = minutes.select(day, "minute").distinct()
    inside = spans.join(fleet, "day").where("minute > first AND minute < last").select("source_host", "minute")
    return inside.join(minutes, ["source_host", "minute"], "left_anti").withColumn("records", F.lit(0).cast("long"))


def rate_anomalies(decoded: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Host-minutes whose record count departs from the host's baseline."""
    minutes = host_minutes(decoded)
    med = minutes.groupBy("source_host").agg(
        F.percentile_approx("records", 0.5, 10_000).alias("median")
    )
    dev = minutes.join(med, "source_host").withColumn("absdev", F.abs(F.col("records") - F.col("median")))
    baseline = dev.groupBy("source_host").agg(
        F.first("median").alias("median"), F.percentile_approx("absdev", 0.5, 10_000).alias("mad"))

    absdev = F.abs(F.col("records") - F.col("median"))
    score = F.when(F.col("mad") > 0, absdev / (F.lit(1.4826) * F.col("mad")))
    unusual = (score > threshold) | ((F.col("mad") == 0) & (absdev > F.greatest(F.lit(1.0), F.col("median") / 2)))
    # Only hosts for which silence would be unusual need their silent minutes.
    talkative = baseline.withColumn("records", F.lit(0)).where(unusual)
    judged = minutes.unionByName(silent_minutes(minutes, talkative)).join(baseline, "source_host")
    return judged.where(unusual).select(
        "source_host",
        F.timestamp_millis(F.col("minute") * MINUTE_MS).alias("minute_start"),
        F.col("records").cast("bigint").alias("records"),
        F.col("median").cast("double").alias("baseline_median"),
        F.col("mad").cast("double").alias("baseline_mad"),
        score.alias("score"),
        F.when(F.col("records") > F.col("median"), F.lit("high")).otherwise(F.lit("low")).alias("direction"),
    )
