"""Properties over generated input: formatting then parsing a time is the
identity at the pattern's precision, and line parsing keeps one order event
per row whatever the text."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidelog.functions import times
from tidelog.operators import order_events as oe
from tidelog.schemas import RAW, RAW_NAMES

MS = st.integers(min_value=-2_208_988_800_000, max_value=4_102_444_800_000)


@settings(max_examples=5, deadline=None)
@given(st.lists(MS, min_size=1, max_size=40))
def test_format_then_parse_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    for zone in ("Asia/Shanghai", "UTC"):
        for pattern in times.PATTERNS:
            text = times.format_ms(F.col("ms"), pattern, zone)
            back = times.parse_to_ms(text, pattern, zone)
            rows = df.select("ms", back.alias("back")).collect()
            for r in rows:
                want = r.ms - (r.ms % 1000) if pattern == times.PATTERN_SECONDS else r.ms
                assert r.back == want, (pattern, zone, r)


# Text made up for the test: header-like pieces, braces, NULs, CR/LF and CJK.
PIECES = st.sampled_from(["[", "]", "{", "}", '"', ":", ",", " ", "\x00", "\r\n", "中",
                          "[20240304 090007179] [ 1.2.3.4] [recv] [10470101] [m] ", '{"625":"00"}', "t1"])
TEXT = st.lists(st.one_of(PIECES, st.text(alphabet=string.printable, max_size=5)), max_size=12).map("".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=30))
def test_order_events_keep_rows(spark, logs):
    rows = [("s", str(i), "0", "h", "t", None, "f", "0", log) for i, log in enumerate(logs)]
    df = spark.createDataFrame(rows, RAW)
    out = oe.order_events(df)
    assert out.count() == len(logs)
    assert out.columns[:8] == [c for c in RAW_NAMES if c != "log"]


import json as _json

from tidelog.operators import records
from tidelog.schemas import ENVELOPE_KEYS, TOPIC_RECORD

ENV_KEYS = ENVELOPE_KEYS + [k.lower() for k in ENVELOPE_KEYS] + ["EXTRA"]
STRING = st.one_of(st.none(), st.text(max_size=12))
NUM = st.one_of(st.none(), st.integers(-2**40, 2**40), st.integers(-99, 99).map(str),
                st.floats(allow_nan=False, allow_infinity=False, width=32), st.booleans(), st.text(max_size=3))


@st.composite
def envelope_text(draw):
    obj = {}
    for k in draw(st.lists(st.sampled_from(ENV_KEYS), unique=True, max_size=8)):
        obj[k] = draw(NUM) if k == "NUM" else draw(STRING)
    text = _json.dumps(obj, ensure_ascii=draw(st.booleans()))
    change = draw(st.sampled_from(["none", "none", "cut", "array", "tail", "space", "scalar"]))
    if change == "cut" and len(text) > 2:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif change == "array":
        text = "[" + text + "]"
    elif change == "tail":
        text = text + " x"
    elif change == "space":
        text = " \n" + text + "\t "
    elif change == "scalar":
        text = _json.dumps(draw(STRING))
    return text


def strict_reading(text):
    """Expected decoding by a strict JSON reader (made-up inputs only)."""
    def no_constants(name):
        raise ValueError(name)
    try:
        obj = _json.loads(text, parse_constant=no_constants)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for k in ENVELOPE_KEYS:
        v = obj.get(k)
        if k == "NUM":
            if isinstance(v, bool) or v is None:
                v = None
            elif isinstance(v, int):
                v = v if -2**31 <= v < 2**31 else None
            elif isinstance(v, str) and v.strip() == v and v.lstrip("+-").isdigit() and v.count("-") + v.count("+") <= 1 and v[0] in "+-0123456789" and v.isascii():
                v = int(v) if -2**31 <= int(v) < 2**31 else None
            else:
                v = None
        out.append(v)
    return tuple(out)


@settings(max_examples=8, deadline=None)
@given(st.lists(envelope_text(), min_size=1, max_size=60))
def test_decoding_matches_a_strict_reader(spark, texts):
    import datetime as dt

    rows = [("t", 0, i, dt.datetime(2024, 3, 4), None, v) for i, v in enumerate(texts)]
    got = records.decode_topic(spark.createDataFrame(rows, TOPIC_RECORD)).orderBy("kafka_offset").collect()
    for text, r in zip(texts, got):
        want = strict_reading(text)
        if want is None:
            assert r.is_bad and r.corrupt == text, text
        else:
            assert not r.is_bad, text
            assert tuple(r[k] for k in ENVELOPE_KEYS) == want, text


import re as _re

from tidelog.functions import loglines

_HEADER = _re.compile(r"^\[(\d{8} \d{9,})\] \[ *([^\]]*)\] \[([^\]]*)\] \[([^\]]*)\] \[ *([^\]]*)\]", _re.ASCII)
FIELD = st.text(alphabet=st.sampled_from(list("ab1 |[{}.:") + ["中"]), max_size=6)


@st.composite
def gateway_line(draw):
    # Made-up gateway lines: real-looking headers with odd field contents.
    day = draw(st.sampled_from(["20240304", "20240230", "00000000", "2024030"]))
    ms = draw(st.sampled_from(["090007179", "090007179575", "0900071", "235959999"]))
    head = f"[{day} {ms}] [{' ' * draw(st.integers(0, 3))}{draw(FIELD)}] [{draw(FIELD)}] [{draw(FIELD)}] [{' ' * draw(st.integers(0, 3))}{draw(FIELD)}]"
    text = st.text(max_size=4)
    payload = _json.dumps(draw(st.dictionaries(st.sampled_from(["625", "8920", "t1", "x"]),
                                               st.one_of(text, st.lists(st.dictionaries(st.sampled_from(["9107", "66"]), text), max_size=2)),
                                               max_size=3)), ensure_ascii=False)
    if draw(st.booleans()):
        payload = payload[: draw(st.integers(0, len(payload)))]
    prefix = draw(st.sampled_from(["", "", "﻿", "x"]))
    return prefix + head + "  FR\x00AME" + payload + "\r\r\n"


def python_reading(line):
    m = _HEADER.match(line)
    if not m:
        return (None,) * 5 + (None,)
    rest = line[m.end():]
    first, last = rest.find("{"), rest.rfind("}")
    obj = None
    if first >= 0 and last > first:
        try:
            obj = _json.loads(rest[first:last + 1])
        except ValueError:
            obj = None
    flat = None if not isinstance(obj, dict) else tuple(sorted(obj.items(), key=lambda kv: kv[0]))
    return m.groups() + (flat,)


def as_values(fields, nested_keys):
    """Spark's string map with nested values read back as JSON values:
    their text may escape characters differently, their value may not."""
    if fields is None:
        return None
    return tuple(sorted(((k, _json.loads(v) if k in nested_keys else v) for k, v in fields.items()),
                        key=lambda kv: kv[0]))


@settings(max_examples=8, deadline=None)
@given(st.lists(gateway_line(), min_size=1, max_size=60))
def test_line_parsing_agrees_with_python(spark, logs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(logs)], "i int, log string")
    got = loglines.parse_lines(df).orderBy("i").collect()
    for line, r in zip(logs, got):
        want = python_reading(line)
        nested = {k for k, v in (want[5] or ()) if not isinstance(v, str)}
        flat = as_values(r.fields, nested)
        assert (r.time_text, r.peer, r.log_type, r.function_no, r.message_id, flat) == want, line
