"""Epoch-millisecond conversions with an explicit zone.

Results never depend on the session time zone: instants are built from
epoch numbers, wall clocks are TIMESTAMP_NTZ values moved between zones
with ``convert_timezone``, and text is assembled from their fields.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidelog.functions.envelope import strict_long
from tidelog.functions.loglines import parse_local_ms

DEFAULT_ZONE = "Asia/Shanghai"

# The project's five date patterns (collector and gateway formats).
PATTERN_SPACED = "yyyyMMdd HHmmssSSS"
PATTERN_COMPACT = "yyyyMMddHHmmssSSS"
PATTERN_DASH = "yyyyMMdd-HHmmssSSS"
PATTERN_ISO = "yyyy-MM-dd HH:mm:ss.SSS"
PATTERN_SECONDS = "yyyyMMddHHmmss"
PATTERNS = [PATTERN_SPACED, PATTERN_COMPACT, PATTERN_DASH, PATTERN_ISO, PATTERN_SECONDS]

# Instants a timestamp column can hold: 0001-01-01 to 9999-12-31 UTC.
MIN_MS = -62_135_596_800_000
MAX_MS = 253_402_300_799_999

_EPOCH_NTZ = "1970-01-01 00:00:00"


def epoch_ms(text: Column) -> Column:
    """Integer epoch-ms text as a BIGINT inside the timestamp range, else NULL."""
    v = strict_long(text)
    return F.when(v.between(MIN_MS, MAX_MS), v)


def epoch_to_timestamp(text: Column) -> Column:
    """The instant ``text`` milliseconds after 1970-01-01 UTC, else NULL."""
    return F.timestamp_millis(epoch_ms(text))


def utc_wall_clock(ms: Column) -> Column:
    """The UTC wall clock of an epoch-ms instant as TIMESTAMP_NTZ."""
    return F.timestamp_add("MILLISECOND", ms, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def zone_wall_clock(ms: Column, zone: str) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ms))


def _fields(ms: Column, zone: str) -> dict[str, Column]:
    wall = zone_wall_clock(ms, zone)
    return {
        "yyyy": F.year(wall),
        "MM": F.month(wall),
        "dd": F.dayofmonth(wall),
        "HH": F.hour(wall),
        "mm": F.minute(wall),
        "ss": F.floor(F.second(wall)).cast("int"),
        "SSS": F.pmod(ms, F.lit(1000)).cast("int"),
    }


def format_ms(ms: Column, pattern: str, zone: str = DEFAULT_ZONE) -> Column:
    """Format an epoch-ms instant with one of the date patterns in ``zone``.
    Fields are zero-padded and milliseconds are truncated, never rounded."""
    f = _fields(ms, zone)
    widths = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2, "SSS": 3}
    fmt, args, i = "", [], 0
    while i < len(pattern):
        for tok in ("yyyy", "SSS", "MM", "dd", "HH", "mm", "ss"):
            if pattern.startswith(tok, i):
                fmt += f"%0{widths[tok]}d"
                args.append(f[tok])
                i += len(tok)
                break
        else:
            fmt += pattern[i].replace("%", "%%")
            i += 1
    return F.when(ms.isNotNull(), F.format_string(fmt, *args))


def parse_to_ms(text: Column, pattern: str, zone: str = DEFAULT_ZONE) -> Column:
    """Strictly parse patterned local-time text in ``zone`` to epoch ms.
    The compact pattern is read through the spaced one, since the parser
    cannot split adjacent digit fields of a year-first compact pattern."""
    if pattern == PATTERN_COMPACT:
        spaced = F.when(
            text.rlike(r"^\d{17}$"), F.overlay(text, F.lit(" "), F.lit(9), F.lit(0))
        )
        return parse_local_ms(spaced, PATTERN_SPACED, zone)
    if pattern == PATTERN_SECONDS:
        spaced = F.when(
            text.rlike(r"^\d{14}$"), F.overlay(text, F.lit(" "), F.lit(9), F.lit(0))
        )
        return parse_local_ms(spaced, "yyyyMMdd HHmmss", zone)
    return parse_local_ms(text, pattern, zone)


def clock_literal(clock: _dt.datetime | str | None) -> Column:
    """A timestamp literal for an injectable clock; the real current time of
    the query when ``clock`` is None."""
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, str):
        clock = _dt.datetime.fromisoformat(clock.replace("Z", "+00:00"))
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=_dt.timezone.utc)
    micros = int(clock.timestamp()) * 1_000_000 + clock.microsecond
    return F.timestamp_micros(F.lit(micros))


def stamp_text(clock: _dt.datetime | str | None = None, zone: str = DEFAULT_ZONE) -> Column:
    """The clock's time as yyyy-MM-dd HH:mm:ss.SSS in ``zone``."""
    return format_ms(F.unix_millis(clock_literal(clock)), PATTERN_ISO, zone)
