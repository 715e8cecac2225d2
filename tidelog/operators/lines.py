"""Line-level extraction over raw rows: header fields, payload, line times.

These keep one output row per input row (or per distinct line), so they
are narrow transformations except where a distinct-line step is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions import loglines

# A collected line's identity; the same line re-sent keeps it.
LINE_IDENTITY = ["source_host", "file_path", "position"]


def log_time(df: DataFrame, log: str = "log", name: str = "log_time") -> DataFrame:
    """Add the text of the first ``[yyyyMMdd HHmmss...`` time anywhere in the
    line, all digits kept; NULL when there is none."""
    return df.withColumn(
        name, F.nullif(F.regexp_extract(F.col(log), loglines.LINE_TIME_PATTERN, 1), F.lit(""))
    )


def header_columns(raw: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the five header fields of each line."""
    parsed = loglines.with_header(raw.select(*keep, "log"))
    return parsed.select(*keep, *loglines.HEADER_FIELDS)


def payload_columns(raw: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the payload as a string map and its t0/t1 rows."""
    parsed = loglines.with_header(raw.select(*keep, "log"), keep_header=True)
    parsed = loglines.with_payload(parsed, "log", "_header", rows=True)
    return parsed.select(*keep, "fields", "t0", "t1")


def unique_lines(
    raw: DataFrame,
    columns: list[str],
    non_null_log: bool = True,
    payload_keys: list[str] | None = None,
) -> DataFrame:
    """Parsed lines taken once per distinct (source_host, file_path,
    position, log).

    Lines are parsed before the shuffle and deduplicated on the identity plus
    a SHA-256 digest of the text, so the exchange carries the parsed columns
    instead of whole log lines. ``columns`` are the parsed or raw columns the
    caller needs (identity columns are always kept). With ``payload_keys``
    the payload map keeps only those keys before the shuffle (a fill line
    carries 77); a line whose payload did not parse still has no map.
    """
    df = raw.where(F.col("log").isNotNull()) if non_null_log else raw
    df = loglines.parse_lines(df)
    if payload_keys is not None:
        wanted = F.array(*[F.lit(k) for k in payload_keys])
        df = df.withColumn("fields", F.map_filter("fields", lambda k, v: F.array_contains(wanted, k)))
    df = df.withColumn("_line_digest", F.sha2(F.col("log"), 256))
    keep = list(dict.fromkeys(LINE_IDENTITY + columns))
    df = df.select(*keep, "_line_digest")
    return df.dropDuplicates(LINE_IDENTITY + ["_line_digest"]).drop("_line_digest")
