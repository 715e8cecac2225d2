"""Edge cases of decoding, extraction and time handling, on rows built here.

The log lines, accounts and hosts below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidelog.operators import sequence, topic_profiles
from tidelog.functions import envelope, loglines, times
from tidelog.functions.regex import RegexRule, count_groups, regex_columns
from tidelog.operators import lines, order_events as oe, records
from tidelog.schemas import RAW, RAW_NAMES, TOPIC_RECORD


def topic(spark, values):
    rows = [("t", 0, i, dt.datetime(2024, 3, 4, 1, 0, i % 60), "h", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def raw(spark, logs, **cols):
    base = dict(source_type="gwlog", index="1", agent_timestamp="1709514007179", source_host="h-1",
                topic="ordgw", num=None, file_path="D:\\logs\\a.log", position="0")
    rows = []
    for i, log in enumerate(logs):
        r = dict(base, index=str(i), log=log)
        r.update(cols)
        rows.append(tuple(r[n] for n in RAW_NAMES))
    return spark.createDataFrame(rows, RAW)


def test_num_variants_and_key_case(spark):
    values = [
        '{"NUM":7}', '{"NUM":"7"}', '{"INDEX":"1"}', '{"NUM":"7x"}', '{"NUM":7.5}',
        '{"index":"1","source_host":"x"}', '{"SOURCE_HOST":"h","EXTRA":1}', '{"NUM":null}',
    ]
    out = records.decode_topic(topic(spark, values)).orderBy("kafka_offset").collect()
    assert [r.NUM for r in out] == [7, 7, None, None, None, None, None, None]
    assert all(not r.is_bad for r in out)
    assert out[5].INDEX is None and out[5].SOURCE_HOST is None
    assert out[6].SOURCE_HOST == "h"


def test_bad_records_are_flagged_with_their_text(spark):
    values = ["{bad", "", "   ", None, "[1,2]", '"s"', "5", "null", '{"A":1} tail', '{"LOG":"x"']
    out = records.decode_topic(topic(spark, values)).orderBy("kafka_offset").collect()
    assert all(r.is_bad for r in out)
    assert [r.corrupt for r in out] == values
    assert all(r.LOG is None and r.INDEX is None for r in out)


def test_quarantine_reasons(spark):
    values = [None, "", " \t", "ping", '{"LOG":"cut', "[1]", '"s"', "7", "null", '{"A":1}']
    df = topic(spark, values).select(envelope.quarantine_reason(F.col("value")).alias("r"), "kafka_offset")
    got = [r.r for r in df.orderBy("kafka_offset").collect()]
    assert got == ["null", "empty", "empty", "not_json", "not_json", "not_object", "not_object",
                   "not_object", "not_object", None]


def test_text_is_kept_exactly(spark):
    # A made-up line with a NUL, CR/LF, a backslash and Chinese text.
    line = '[20240304 090007179] [ 192.0.2.1] [recv] [10470101] [ab]  F\\u0000R{\\"625\\":\\"中\\"}\\r\\r\\n'
    value = '{"LOG":"' + line + '","FILE_PATH":"D:\\\\x\\\\y.log"}'
    out = records.decode_topic(topic(spark, [value])).first()
    assert out.LOG == '[20240304 090007179] [ 192.0.2.1] [recv] [10470101] [ab]  F\x00R{"625":"中"}\r\r\n'
    assert out.FILE_PATH == "D:\\x\\y.log"


def test_regex_rules_follow_first_match_and_null_rules(spark):
    df = spark.createDataFrame([("abc",), ("ac",), (None,), ("zzz",)], "log string")
    rules = [
        RegexRule("g0", "a(b)", 0), RegexRule("g1", "a(b)", 1), RegexRule("g2", "a(b)", 2),
        RegexRule("opt", "a(b*)c", 1), RegexRule("opt_null", "a(b)?c", 1, empty_as_null=True),
        RegexRule("miss", "x(y)", 1),
    ]
    out = regex_columns(df, rules).collect()
    assert (out[0].g0, out[0].g1, out[0].g2, out[0].miss) == ("ab", "b", None, None)
    assert (out[1].opt, out[1].opt_null) == ("", None)
    assert all(v is None for v in out[2][1:]) and out[3].g0 is None


def test_negative_group_is_rejected_before_running(spark):
    df = spark.createDataFrame([("a",)], "log string")
    with pytest.raises(ValueError):
        regex_columns(df, [RegexRule("neg", "(a)", -1)])


def test_group_count_of_java_patterns():
    assert count_groups(r"(a)(?:b)(?<n>c)(?=d)(?<=e)\(x\)[(]") == 2
    assert count_groups(r"\Q(a)\E(b)") == 1


def test_log_time_keeps_all_digits(spark):
    df = raw(spark, ["x [20240101 080007179575] y", "no time", None, "[20240101 08000717]"])
    got = [r.log_time for r in lines.log_time(df).orderBy(F.col("index").cast("int")).collect()]
    assert got == ["20240101 080007179575", None, None, None]


def test_header_parse_and_bom(spark):
    good = "[20240304 090007179] [     192.0.2.8] [pub1] [00203030] [       0|12|3 4]  FRAME{}"
    df = raw(spark, [good, "\ufeff" + good, "heartbeat", None])
    out = lines.header_columns(df, ["index"]).orderBy(F.col("index").cast("int")).collect()
    assert (out[0].time_text, out[0].peer, out[0].log_type, out[0].function_no, out[0].message_id) == (
        "20240304 090007179", "192.0.2.8", "pub1", "00203030", "0|12|3 4")
    assert all(r.time_text is None and r.message_id is None for r in out[1:])


def test_payload_lies_between_the_outer_braces(spark):
    rests = {"": None, "{": None, "}": None, "}{": None, "F{}": "{}", "é{ü}}😀": "{ü}}", "}{a{b}c}\r\n": "{a{b}c}", None: None}
    lines = [(None if rest is None else "[{x}]" + rest, "[{x}]", text) for rest, text in rests.items()] + [("{}", None, None)]
    df = spark.createDataFrame(lines, "log string, header string, text string")
    assert [r.got for r in df.select(loglines.payload_text(F.col("log"), F.col("header")).alias("got")).collect()] == [x[2] for x in lines]


def test_order_event_with_cut_off_payload(spark):
    head = "[20240304 090007179] [ 192.0.2.8] [recv] [10470101] [m1]  FR"
    df = raw(spark, [head + '{"625":"00","8920":"70000001"', head + '{"625":"00","8920":"70000001"}\r\r\n'])
    out = oe.order_events(df).orderBy(F.col("index").cast("int")).collect()
    assert out[0].time == 1709514007179 and out[0].log_type == "recv" and out[0].qd_number == "m1"
    assert out[0].market is None and out[0].cap_acc is None
    assert (out[1].market, out[1].cap_acc, out[1].seat) == ("00", "70000001", None)


def test_send_with_empty_and_two_result_rows(spark):
    head = "[20240304 090007179] [ 192.0.2.8] [send] [10470101] [m1]  FR"
    empty = head + '{"t0":[{"8817":"-1","8819":"拒绝"}],"t1":[]}\r\r\n'
    two = head + '{"t0":[{"8817":"0"}],"t1":[{"9107":"s1","66":"b1"},{"9107":"s2","66":"b2"}]}\r\r\n'
    df = raw(spark, [empty, two]).withColumn("position", F.col("index"))
    parsed = lines.unique_lines(df, ["log_type", "message_id", "fields", "t0", "t1"])
    rows = oe.send_result_rows(parsed).orderBy("row_no").collect()
    assert [(r.row_no, r.suborderno, r.wt_pnum) for r in rows] == [(0, "s1", "b1"), (1, "s2", "b2")]
    ev = oe.order_events(df).orderBy(F.col("index").cast("int")).collect()
    assert ev[0].cap_acc is None and ev[1].suborderno == "s1"


@pytest.mark.parametrize("text,pattern,expected", [
    ("20240101 080007179", times.PATTERN_SPACED, 1704067207179),
    ("20240101080007179", times.PATTERN_COMPACT, 1704067207179),
    ("20240101-080007179", times.PATTERN_DASH, 1704067207179),
    ("2024-01-01 08:00:07.179", times.PATTERN_ISO, 1704067207179),
    ("20240101080007", times.PATTERN_SECONDS, 1704067207000),
    ("20240230 080007179", times.PATTERN_SPACED, None),
    ("00000000000000000", times.PATTERN_COMPACT, None),
    ("20240101 080007179575", times.PATTERN_SPACED, None),
    ("20240101 0800071", times.PATTERN_SPACED, None),
    ("20240101 080007179 x", times.PATTERN_SPACED, None),
])
def test_strict_parse(spark, text, pattern, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(times.parse_to_ms(F.col("t"), pattern)).first()[0] == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_formats_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("1704067207179",), ("-1",), ("1e3",), (None,), ("99999999999999999999",)], "a string")
        ms = times.epoch_ms(F.col("a"))
        out = df.select(*[times.format_ms(ms, p) for p in times.PATTERNS], times.epoch_to_timestamp(F.col("a"))).collect()
        assert tuple(out[0])[:5] == ("20240101 080007179", "20240101080007179", "20240101-080007179",
                                     "2024-01-01 08:00:07.179", "20240101080007")
        assert tuple(out[1])[:5] == ("19700101 075959999", "19700101075959999", "19700101-075959999",
                                     "1970-01-01 07:59:59.999", "19700101075959")
        assert all(v is None for r in out[2:] for v in r)
        ts = df.select(F.unix_millis(times.epoch_to_timestamp(F.col("a")))).first()[0]
        assert ts == 1704067207179
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_clock_is_injectable(spark):
    df = spark.range(3).select(times.stamp_text("2024-03-15T07:00:00.123Z").alias("s"))
    assert {r.s for r in df.collect()} == {"2024-03-15 15:00:00.123"}
    before = dt.datetime.now(dt.timezone.utc)
    real = spark.range(2).select(times.stamp_text(None, "UTC").alias("s")).collect()
    assert len({r.s for r in real}) == 1
    stamped = dt.datetime.strptime(real[0].s, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=dt.timezone.utc)
    assert before - dt.timedelta(seconds=1) <= stamped <= dt.datetime.now(dt.timezone.utc)


def test_conform_checks_names_and_types_before_running(spark):
    df = raw(spark, ["x"])
    out = records.conform(df)
    assert out.columns == ["source_type", "index", "agent_timestamp", "topic", "file_path",
                           "position", "source_host", "log", "num"]
    with pytest.raises(records.SchemaMismatch):
        records.conform(df.drop("log"))
    with pytest.raises(records.SchemaMismatch):
        records.conform(df.withColumn("num", F.col("num").cast("string")))


def test_decimal_text(spark):
    df = spark.createDataFrame([("700",), ("700.000",), (" 1.5 ",), (" ",), ("7x",), (None,), ("1e3",)], "t string")
    got = [r[0] for r in df.select(loglines.decimal_text(F.col("t"))).collect()]
    assert [None if v is None else str(v) for v in got] == ["700.000", "700.000", "1.500", None, None, None, None]


def test_sessions_of_times_outside_the_calendar(spark):
    times = ["0", "300000", "600001", "99999999999999999", str(2**63 - 1), str(-(2**63)), "x", None]
    raw = spark.createDataFrame([("h", t) for t in [*times, "0"]], "source_host string, agent_timestamp string")
    got = sorted((r.session_start, r.session_end, r.lines) for r in sequence.activity_sessions(raw).collect())
    far = [(t, t, 1) for t in (99999999999999999, 2**63 - 1)]
    assert got == [(-(2**63), -(2**63), 1), (0, 300000, 3), (600001, 600001, 1), *far]


def test_text_around_an_envelope_has_no_keys(spark):
    rows = [("{\"x\":\"1\"} junk }",), ("{\"y\":\"1\"}",)]
    topic = spark.createDataFrame(rows, "value string").withColumn("kafka_ts", F.lit(None).cast("timestamp"))
    assert [r.envelope_key for r in topic_profiles.unknown_envelope_keys(topic).collect()] == ["y"]
