"""Decoding of the JSON envelopes collectors publish to the message topic.

All functions return Columns built from Spark's own JSON reader, so the same
expressions run in batch and streaming plans and stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.schemas import ENVELOPE_KEYS, ENVELOPE_WIRE, RAW_COLUMNS


# Strict JSON: the reader's lenient extensions would accept text that is
# not JSON at all.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}

WHITE_SPACE = " \t\n\r\f\v"


def trimmed(text: Column | str) -> Column:
    """The text without white space at either end."""
    return F.btrim(text, F.lit(WHITE_SPACE))


END_KEY = "end of text"


def sole_object(text: Column, kind: str, options: dict[str, str]) -> Column:
    """The JSON object that is all of ``text``, as ``kind``; NULL if it isn't
    valid or more follows. The reader stops after the first value, so the text is
    parsed once, as a list's first element. A second one carries a checksum of
    the text: it is read only if the text didn't close the list early."""
    kind = kind.replace("struct<", f"struct<`{END_KEY}`:string,", 1)
    mark = lambda t: F.xxhash64(t).cast("string")
    closed = lambda t: F.concat(F.lit("["), t, F.lit(f',{{"{END_KEY}":"'), mark(t), F.lit('"}]'))
    parse = lambda t: F.struct(F.from_json(closed(t), f"array<{kind}>", options).alias("found"), mark(t).alias("mark"))
    whole = lambda p: (F.size(p["found"]) == 2) & (F.get(p["found"], 1)[END_KEY] == p["mark"])
    # Lambdas work out the text, and what is parsed from it, once each.
    parsed = F.transform(F.array(text), parse)
    return F.get(F.transform(parsed, lambda p: F.when(whole(p), F.get(p["found"], 0))), 0)


def strict_int(text: Column) -> Column:
    """An optionally signed decimal integer with no other characters, else NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def strict_long(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long"))


def is_blank(value: Column) -> Column:
    return value.isNull() | value.rlike(r"^\s*$")


def parse_envelope(value: Column) -> Column:
    """Parse once into a struct holding the nine keys as text; NULL for
    malformed or non-object JSON."""
    return sole_object(value, ENVELOPE_WIRE.simpleString(), JSON_OPTIONS)


def is_json_object(value: Column, parsed: Column) -> Column:
    """True when the text parses as one JSON object and nothing follows it."""
    return parsed.isNotNull() & F.endswith(F.rtrim(value, F.lit(WHITE_SPACE)), F.lit("}"))


def envelope_columns(value: Column) -> tuple[list[Column], Column, Column]:
    """Columns for the nine envelope keys (NULL for bad records), is_bad and
    the corrupt text. NUM becomes an int from an integer or quoted integer."""
    parsed = parse_envelope(value)
    good = is_json_object(value, parsed)
    cols = []
    for key in ENVELOPE_KEYS:
        field = parsed.getField(key)
        if key == "NUM":
            field = strict_int(field)
        cols.append(F.when(good, field).alias(key))
    is_bad = (~good).alias("is_bad")
    corrupt = F.when(~good, value).alias("corrupt")
    return cols, is_bad, corrupt


def decode(df, value: str = "value", keep: list[str] | None = None):
    """Decode each message of ``df`` into the nine typed envelope columns.

    Bad records (null, blank, not JSON, or JSON that is not an object) keep
    their row with nine NULLs, ``is_bad`` true and ``corrupt`` holding the
    text. ``keep`` names input columns carried in front of the envelope.
    """
    cols, is_bad, corrupt = envelope_columns(F.col(value))
    return df.select(*[F.col(c) for c in (keep or [])], *cols, is_bad, corrupt)


def raw_columns(prefix_cols: list[str] | None = None) -> list[Column]:
    """Envelope columns renamed and ordered as the raw table."""
    front = [F.col(c) for c in (prefix_cols or [])]
    return front + [F.col(key).alias(name) for name, key in RAW_COLUMNS]


def decode_raw(df, value: str = "value", keep: list[str] | None = None):
    """Decodable records only, as raw-table rows (plus ``keep`` columns).

    The envelope is parsed in a projection and bad records are dropped by a
    generator over that parsed column. A plain filter would be pushed below
    the projection and parse every message twice.
    """
    keep = list(keep or [])
    parsed = df.select(*keep, F.col(value).alias("_value"), parse_envelope(F.col(value)).alias("_p"))
    good = is_json_object(F.col("_value"), F.col("_p"))
    one = parsed.select(*keep, F.explode(F.when(good, F.array(F.col("_p")))).alias("_e"))
    cols = []
    for name, key in RAW_COLUMNS:
        field = F.col("_e").getField(key)
        cols.append((strict_int(field) if key == "NUM" else field).alias(name))
    return one.select(*keep, *cols)


def quarantine_reason(value: Column, parsed: Column | None = None) -> Column:
    """Why a record cannot be decoded: null, empty, not_json or not_object;
    NULL for decodable records. ``parsed`` is the envelope, if already parsed."""
    parsed = parse_envelope(value) if parsed is None else parsed
    # Only bad records reach the patterns and the second parse: CASE evaluates lazily.
    as_variant = F.try_parse_json(value)
    return (
        F.when(is_json_object(value, parsed), F.lit(None).cast("string"))
        .when(value.isNull(), F.lit("null"))
        .when(is_blank(value), F.lit("empty"))
        .when(as_variant.isNull(), F.lit("not_json"))
        # An object followed by more text is not JSON either.
        .when(F.schema_of_variant(as_variant).startswith("OBJECT"), F.lit("not_json"))
        .otherwise(F.lit("not_object"))
    )


def decode_or_reason(df, value: str = "value", keep: list[Column] | None = None):
    """Every record in the raw table's columns, from one parse. Records that
    cannot be decoded have a ``reason`` and keep their text as ``bad_value``;
    both are NULL for the others. ``keep`` adds columns of ``df`` in front."""
    parsed = df.select(*(keep or []), F.col(value).alias("_value"), parse_envelope(F.col(value)).alias("_p"))
    front = parsed.columns[:-2]
    reason = quarantine_reason(F.col("_value"), F.col("_p")).alias("reason")
    judged = parsed.select(*front, "_value", "_p", reason)
    cols = []
    for name, key in RAW_COLUMNS:
        field = F.col("_p").getField(key)
        cols.append((strict_int(field) if key == "NUM" else field).alias(name))
    text = F.when(F.col("reason").isNotNull(), F.col("_value")).alias("bad_value")
    return judged.select(*front, "reason", text, *cols)
