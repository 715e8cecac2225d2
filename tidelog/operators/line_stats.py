"""Statistics over parsed log lines: payload key coverage, hourly volumes,
clock skew, unreadable times and line-shape templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions import loglines
from tidelog.functions.envelope import strict_long
from tidelog.operators.sizing import total_as_scalar
from tidelog.operators.rows import keep_rows


def payload_key_profile(lines: DataFrame) -> DataFrame:
    """Per log type and payload key: lines carrying the key (once per line)
    and the share of that type's lines with a parsable payload. Keys of an
    acknowledgement's t0/t1 rows count as ``t0.KEY`` and ``t1.KEY``.

    Each line also yields one NULL key, which counts the type's lines in
    the same aggregation; a window over the small aggregated table turns it
    into the denominator, so the lines are parsed once.
    """
    parsed = lines.where(F.col("fields").isNotNull())
    top = F.map_keys("fields")

    def nested(rows: str):
        inner = F.flatten(F.transform(F.coalesce(F.col(rows), F.array()), lambda m: F.map_keys(m)))
        return F.transform(inner, lambda k: F.concat(F.lit(rows + "."), k))

    keys = F.when(
        F.col("log_type") == "send", F.concat(top, nested("t0"), nested("t1"))
    ).otherwise(top)
    with_total = F.concat(F.array_distinct(keys), F.array(F.lit(None).cast("string")))
    per_line = parsed.select("log_type", F.explode(with_total).alias("payload_key"))
    counts = per_line.groupBy("log_type", "payload_key").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("log_type")
    total = F.max(F.when(F.col("payload_key").isNull(), F.col("lines"))).over(w)
    out = counts.withColumn("_type_lines", total)
    return out.where(F.col("payload_key").isNotNull()).select(
        "log_type", "payload_key", "lines", (F.col("lines") / F.col("_type_lines")).alias("coverage")
    )


def hourly_type_counts(lines: DataFrame) -> DataFrame:
    """Lines per local (UTC+8) hour and log type, plus an all-types row per
    hour with a NULL log type. Lines without a header or time are left out."""
    timed = lines.where(F.col("time_ms").isNotNull() & F.col("time_text").isNotNull())
    wall = loglines.local_wall_clock(F.col("time_ms"))
    hour = F.format_string(
        "%04d-%02d-%02d %02d", F.year(wall), F.month(wall), F.dayofmonth(wall), F.hour(wall)
    )
    h = timed.select(hour.alias("hour"), "log_type")
    agg = h.rollup("hour", "log_type").agg(
        F.count(F.lit(1)).alias("lines"), F.grouping_id().alias("_g")
    )
    return agg.where(F.col("_g") < 3).select("hour", "log_type", "lines")


def clock_skew(lines: DataFrame, late_ms: int = 5000) -> DataFrame:
    """Per host: how far collection time trails the line's own time."""
    d = lines.select(
        "source_host",
        (strict_long(F.col("agent_timestamp")) - F.col("time_ms")).alias("skew"),
    ).where(F.col("source_host").isNotNull() & F.col("skew").isNotNull())
    return d.groupBy("source_host").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("skew").alias("min_skew_ms"),
        F.max("skew").alias("max_skew_ms"),
        F.avg("skew").alias("avg_skew_ms"),
        F.count(F.when(F.col("skew") > late_ms, 1)).alias("late_lines"),
    )


def time_parse_failures(lines: DataFrame) -> DataFrame:
    """Header times that cannot be read strictly: more than nine digits
    after the space, or not a real date and time."""
    h = lines.where(F.col("time_text").isNotNull())
    strict = loglines.parse_local_ms(
        F.col("time_text"), "yyyyMMdd HHmmssSSS", loglines.LINE_TIME_OFFSET
    )
    reason = F.when(F.length("time_text") > 18, F.lit("extra_digits")).when(
        strict.isNull(), F.lit("invalid_date")
    )
    out = h.select("source_host", "file_path", "position", "time_text", reason.alias("reason"))
    return keep_rows(out, F.col("reason").isNotNull())


# Masks that reduce the text before a payload to its shape, most specific first.
# No placeholder holds a digit, so no later mask changes it. Short numbers that
# end a word, as in a log type, are part of its name.
_SHAPE_MASKS = [
    (r"\b\d{1,3}(\.\d{1,3}){3}\b", "<ip>"),
    (r"\b[0-9a-f]{32}\b", "<id>"),
    (r"\u0000+", "<nul>"),
    (r"\b(?=[A-Z0-9]*[0-9])(?=[A-Z0-9]*[A-Z])[A-Z0-9]{16,}\b", "<token>"),
    (r"\d{10,}", "<long>"),
    (r"(?<![A-Za-z0-9])\d+|\d{3,}", "<number>"),
    (r" {2,}", " "),
]


def line_shape(log: F.Column, header: F.Column, fields: F.Column) -> F.Column:
    """The structural template of a line: header and frame with numbers,
    addresses and ids masked, then the sorted keys of the JSON payload as they
    are (``{<unparsed>`` for text after a brace that is no payload)."""
    first = F.instr(log, "{")
    before = F.when(first > 0, F.substring(log, F.lit(1), first - 1)).otherwise(log)
    before = F.regexp_replace(before, r"[\r\n]+$", "")
    for pattern, mask in _SHAPE_MASKS:
        before = F.regexp_replace(before, pattern, mask)
    keys = F.array_join(F.array_sort(F.map_keys(fields)), ",")
    payload = F.when(fields.isNotNull(), F.concat(F.lit("{"), keys, F.lit("}"))).when(first > 0, F.lit("{<unparsed>"))
    shape = F.concat(before, F.coalesce(payload, F.lit("")))
    return F.when(header.isNull(), F.concat(F.lit("<no-header> "), shape)).otherwise(shape)


def template_clusters(raw: DataFrame, rare_share: float = 0.001) -> DataFrame:
    """Group lines by structural template: volume, share, hosts, an example
    and a flag for rare shapes (share below ``rare_share``)."""
    parsed = loglines.with_header(raw.where(F.col("log").isNotNull()).select("index", "source_host", "log"), keep_header=True)
    parsed = loglines.with_payload(parsed, "log", "_header", rows=False)
    shaped = parsed.select(
        "index", "source_host", "log_type",
        line_shape(F.col("log"), F.col("_header"), F.col("fields")).alias("template"),
    )
    agg = shaped.groupBy("template").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("source_host").alias("hosts"),
        F.min("log_type").alias("log_type"),
        F.min("index").alias("example_index"),
    )
    # The total comes from the aggregated templates, not a second pass over
    # the masked lines.
    total = total_as_scalar(agg, "lines")
    return agg.select(
        F.xxhash64("template").alias("template_id"),
        "template",
        "log_type",
        "lines",
        "hosts",
        (F.col("lines") / total).alias("share"),
        "example_index",
        ((F.col("lines") / total) < rare_share).alias("rare"),
    )
