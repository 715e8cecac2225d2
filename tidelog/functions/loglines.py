"""Parsing of order-gateway log lines.

A line looks like::

    [yyyyMMdd HHmmssSSS] [<peer, left-padded>] [<type>] [<function no>] [<message id>]  <frame>{json}\\r\\r\\n

The header is matched once per line with one anchored regular expression;
its five fields are then cut out of the matched text with ``split``, which
is exact because no field can contain ``]``. The payload is the text from
the first ``{`` after the header to the last ``}``, parsed with Spark's JSON
reader. Everything is a built-in expression evaluated in the JVM, and
parsing needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.envelope import JSON_OPTIONS, sole_object, trimmed

# The header of a gateway log line: time, peer address (left padding
# dropped), log type, function number and message id (left padding dropped).
HEADER_PATTERN = (
    r"^\[(\d{8} \d{9,})\] \[ *([^\]]*)\] \[([^\]]*)\] \[([^\]]*)\] \[ *([^\]]*)\]"
)
HEADER_FIELDS = ["time_text", "peer", "log_type", "function_no", "message_id"]

# The line time as the refine job extracts it: unanchored, first match.
LINE_TIME_PATTERN = r"\[(\d{8} \d{9,})"

# Line times are written in exchange-local time, UTC+8.
LINE_TIME_OFFSET = "+08:00"
LINE_TIME_OFFSET_MS = 8 * 3600 * 1000

PAYLOAD_MAP = T.MapType(T.StringType(), T.StringType())
PAYLOAD_ROWS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))


def header_text(log: Column) -> Column:
    """The matched header, or NULL when the line does not start with one."""
    return F.nullif(F.regexp_extract(log, HEADER_PATTERN, 0), F.lit(""))


def header_parts(header: Column) -> list[Column]:
    """The five header fields cut from the matched header text."""
    stripped = F.regexp_replace(header, r"^\[|\]$", "")
    parts = F.split(stripped, r"\] \[", 5)
    out = []
    for i, name in enumerate(HEADER_FIELDS):
        part = F.get(parts, i)
        if name in ("peer", "message_id"):
            part = F.ltrim(part)
        out.append(part.alias(name))
    return out


def with_header(df, log: str = "log", keep_header: bool = False):
    """Add the five header columns (and the header text if asked)."""
    df = df.withColumn("_header", header_text(F.col(log)))
    df = df.select("*", *header_parts(F.col("_header")))
    return df if keep_header else df.drop("_header")


def line_time_ms(time_text: Column) -> Column:
    """Epoch ms of the first 18 characters of a header time, read strictly as
    yyyyMMdd HHmmssSSS in UTC+8; impossible dates give NULL."""
    return parse_local_ms(F.substring(time_text, 1, 18), "yyyyMMdd HHmmssSSS", LINE_TIME_OFFSET)


def parse_local_ms(text: Column, pattern: str, offset_or_zone: str) -> Column:
    """Strictly parse ``text`` with ``pattern`` as a local time in a zone
    (an offset like +08:00 or a region id) and return epoch milliseconds.
    The whole text must fit the pattern; anything else gives NULL."""
    regex = _pattern_regex(pattern)
    if offset_or_zone.startswith(("+", "-")):
        fmt = F.lit(pattern + " XXX")
    else:
        fmt = F.lit(pattern + " VV")
    ts = F.try_to_timestamp(F.concat(text, F.lit(" " + offset_or_zone)), fmt)
    return F.when(text.rlike(regex), F.unix_millis(ts))


def _pattern_regex(pattern: str) -> str:
    """A regex admitting exactly the digits and separators of a date
    pattern, so that short or long fields are rejected before parsing."""
    out = []
    for ch in pattern:
        if ch.isalpha():
            out.append(r"\d")
        elif ch in ".-:":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "^" + "".join(out) + "$"


def payload_text(log: Column, header: Column) -> Column:
    """The text from the first '{' after the header to the last '}'."""

    def between(rest: Column) -> Column:
        first, last = F.instr(rest, "{"), F.length(rest) - F.length(F.substring_index(rest, "}", -1))
        return F.when((first > 0) & (last > first), F.substring(rest, first, last - first + 1))

    # Its parts ask for the rest of the line several times; a lambda cuts it out once.
    return F.get(F.transform(F.array(F.substr(log, F.length(header) + 1)), between), 0)


def payload_fields(payload: Column) -> Column:
    """Top-level keys of the payload object as a string map; nested arrays
    and objects are kept as their compact JSON text."""
    return sole_object(payload, PAYLOAD_MAP.simpleString(), JSON_OPTIONS)


def payload_rows(fields: Column, key: str) -> Column:
    """The array of objects under ``key`` as a list of string maps."""
    return F.from_json(fields.getItem(key), PAYLOAD_ROWS, JSON_OPTIONS)


def with_payload(df, log: str = "log", header: str = "_header", rows: bool = True):
    """Add ``fields`` (and ``t0``/``t1`` when ``rows``) from the line's payload."""
    df = df.withColumn("fields", payload_fields(payload_text(F.col(log), F.col(header))))
    if rows:
        df = df.withColumn("t0", payload_rows(F.col("fields"), "t0"))
        df = df.withColumn("t1", payload_rows(F.col("fields"), "t1"))
    return df


def parse_lines(df, log: str = "log", rows: bool = True, time: bool = True):
    """Header fields, line time and payload of every line in one projection."""
    df = with_header(df, log, keep_header=True)
    if time:
        df = df.withColumn("time_ms", line_time_ms(F.col("time_text")))
    return with_payload(df, log, "_header", rows).drop("_header")


def local_day(ms: Column, offset_ms: int = LINE_TIME_OFFSET_MS) -> Column:
    """The UTC+8 calendar date of an epoch-ms instant, independent of the
    session time zone."""
    return F.date_from_unix_date(F.floor((ms + F.lit(offset_ms)) / F.lit(86_400_000)).cast("int"))


def local_wall_clock(ms: Column, offset_ms: int = LINE_TIME_OFFSET_MS) -> Column:
    """The UTC+8 wall clock of an epoch-ms instant as TIMESTAMP_NTZ."""
    return F.timestamp_add(
        "MILLISECOND", ms + F.lit(offset_ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def decimal_text(text: Column, precision: int = 18, scale: int = 3) -> Column:
    """Trimmed numeric text as a decimal; blank or non-numeric gives NULL."""
    t = trimmed(text)
    return F.when(
        t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"),
        t.try_cast(T.DecimalType(precision, scale)),
    )
