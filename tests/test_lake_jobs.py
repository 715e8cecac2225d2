"""Loads that stop midway, merged files, saved start positions, alerts, masked
exports and rebuilds. All log lines, accounts and crashes here are made up."""

import json

import pytest
from pyspark.sql import functions as F

from tidelog.functions import envelope
from tidelog.operators import masking, topic_profiles
from tidelog.operators.lines import payload_columns
from tidelog.plans import jobs
from tidelog.schemas import QUARANTINE, RAW_WITH_COMMIT, TOPIC_RECORD
from tidelog.session import list_files
from tidelog.sources.topic import records_stream
from tidelog.streaming import lake, lateness, sites, state
from tidelog.streaming.lake import RawStore, publish
from tidelog.streaming.runner import CheckpointMismatch, finish

EMPTY = {c: None for c in RAW_WITH_COMMIT.names}


def raw_rows(spark, ids, commit=1, **values):
    return spark.createDataFrame([tuple((EMPTY | values | {"index": str(i), "commit_id": commit}).values()) for i in ids], RAW_WITH_COMMIT)


def indexes(rows):
    return sorted(int(r["index"]) for r in rows.select("index").collect())


def line(kind, ms, ident, payload="{}"):
    return f"[20240305 {93000000 + ms:09d}] [         10.0.0.1] [{kind}] [10388101] [{ident}]  x{payload}\r\r\n"


def topic(spark, path, offset, values):
    rows = [("t", 0, offset + i, None, None, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(path)


def envelopes(logs, **keys):
    return [json.dumps({"LOG": log, "SOURCE_HOST": "h", "INDEX": str(i)} | keys) for i, log in enumerate(logs)]


@pytest.fixture()
def table(spark, scratch):
    return RawStore(f"{scratch}/lake").current(spark)


def test_a_load_counts_only_once_its_commit_file_is_there(spark, table, monkeypatch):
    publish(raw_rows(spark, [0]), table.table, "1")
    move, moved = lake.move_folder, []

    def stop_after_one(spark_, source, target):
        if moved:
            raise OSError("made-up crash")
        moved.append(target)
        move(spark_, source, target)

    rows = raw_rows(spark, range(1, 9)).repartition(4)
    with monkeypatch.context() as m:
        m.setattr(lake, "move_folder", stop_after_one)
        with pytest.raises(OSError):
            publish(rows, table.table, "2")
    assert len(list_files(spark, f"{table.table}/load=2")) == 1 and indexes(table.rows(spark)) == [0]
    publish(rows, table.table, "2")
    publish(rows, table.table, "2")
    assert indexes(table.rows(spark)) == list(range(9))


@pytest.mark.parametrize("text", ['{"LOG":"a"}] junk }', '{"LOG":"a"},{"LOG":"b"}', '{"LOG":"a"} {}', '{"LOG":"a"},{"end of text":"1"}] }', '[{"LOG":"a"}]'])
def test_text_around_an_object_is_not_json(spark, text):
    row = spark.createDataFrame([(text,)], "value string")
    got = envelope.decode(row, "value").first()
    assert got.is_bad and got.LOG is None and got.corrupt == text


def test_alerts_are_withdrawn_by_late_acknowledgements(spark, scratch):
    source, log = f"{scratch}/gateway_messages.parquet", f"{scratch}/changes"

    def alerts():
        place = ["kafka_partition", "kafka_offset"]
        events = jobs.oe.order_events(jobs.records.decode_to_raw(records_stream(spark, source), keep=place), keep=place)
        finish(state.start_changelog(state.ack_times(events), log, f"{scratch}/checkpoint", available_now=True))
        return {r.message_id: (r.cap_acc, r.ack_ms and r.ack_ms - r.request_ms) for r in state.overdue_requests(state.current_state(spark, log, ["message_id"])).collect()}

    account = '{"8920":"A1"}'
    topic(spark, source, 0, envelopes([line("recv", 0, "a", account), line("recv", 0, "b"), line("send", 900, "b"), line("recv", 4000, "c"), "heartbeat"]))
    assert alerts() == {}  # nothing is due yet
    topic(spark, source, 5, envelopes([line("pub1", 8999, "1|2|3")]))
    assert alerts() == {"a": ("A1", None)}
    topic(spark, source, 6, envelopes([line("send", 5001, "a"), line("recv", 9000, "d"), line("recv", 4000, "c")]))
    assert alerts() == {"a": ("A1", 5001), "c": (None, None)}
    topic(spark, source, 9, envelopes([line("send", 5000, "a"), line("send", 4100, "c")]))
    assert alerts() == {}


def test_lost_state_is_not_counted_anew(spark, scratch):
    source = f"{scratch}/topic"
    topic(spark, source, 0, envelopes("ab"))
    count = lambda checkpoint: finish(state.start_changelog(
        state.host_counts(envelope.decode(records_stream(spark, source), "value")), f"{scratch}/log", checkpoint, available_now=True))
    count(f"{scratch}/one")
    with pytest.raises(CheckpointMismatch):
        count(f"{scratch}/two")
    topic(spark, source, 2, envelopes("cde"))
    count(f"{scratch}/one")
    batches = [state.counts_from_checkpoint(spark, f"{scratch}/one", b).collect() for b in (0, None)]
    assert [[tuple(r) for r in b] for b in batches] == [[("h", 2, None)], [("h", 5, None)]]
    for checkpoint, batch in ((f"{scratch}/one", 99), (f"{scratch}/none", None)):
        with pytest.raises(state.NoSuchState):
            state.counts_from_checkpoint(spark, checkpoint, batch)


def test_masked_lines_keep_all_else(spark):
    accounts = '{"8920" : "A1","x":[{"CUST_CODE":"A1","note":"\\"8920\\":\\"A1\\""},{"TRDACCT":" "}],"8920x":"A1","CUACCT_CODE":7,"TRDACCT":"A\\u0031","CUST_CODE":"B"}'
    cut = line("recv", 0, "a", '{"8920":"A1"')
    logs = [line("recv", 0, "a", accounts), cut, "heartbeat", None, '{"8920":"A1"}', ""]
    rows = spark.createDataFrame([(log, "own") for log in logs], "log string, fields string")
    one, other = ([r.log for r in masking.mask_accounts(rows, secret).collect()] for secret in ("one", "two"))
    a, b = masking.token_maker("one")("A1"), masking.token_maker("one")("B")
    want = logs[0].replace('"8920" : "A1"', f'"8920" : "{a}"').replace('"CUST_CODE":"A1"', f'"CUST_CODE":"{a}"')
    want = want.replace('"TRDACCT":"A\\u0031"', f'"TRDACCT":"{a}"').replace('"CUST_CODE":"B"', f'"CUST_CODE":"{b}"')
    assert one == [want, None, "heartbeat", None, None, ""]
    assert a != b and a not in other[0] and len(a) == 32


def test_masked_export_changes_only_accounts(spark, data_root):
    """Payloads read the same but for the tokens, on the tables with odd rows."""
    raw = spark.read.parquet(f"{data_root}/odd/ods_lines.parquet")
    masked = jobs.masked_raw_export(spark, f"{data_root}/odd")
    others = [c for c in raw.columns if c != "log"]
    assert masked.columns == raw.columns and masked.select(others).exceptAll(raw.select(others)).isEmpty()
    token = masking.token_maker("example secret")

    def change(value):
        if isinstance(value, dict):
            return {k: token(v) if k in masking.ACCOUNT_KEYS and isinstance(v, str) and v.strip() else change(v) for k, v in value.items()}
        return [change(v) for v in value] if isinstance(value, list) else value

    want = sorted(json.dumps(change(payload_of(r.log))) for r in readable(raw).collect())
    assert want == sorted(json.dumps(payload_of(r.log)) for r in readable(masked).collect()) and len(want) > 100


def payload_of(log):
    return json.loads(log[log.index("{") : log.rindex("}") + 1])


def readable(rows):
    return payload_columns(rows, ["log"]).where("fields IS NOT NULL")


def test_each_batch_of_a_load_is_measured(spark, data_root):
    got = jobs.load_metrics(spark, f"{data_root}/odd").agg(F.sum("records"), F.sum("bad_records"), F.max("newest_kafka_ts"), F.max("max_lag_ms")).first()
    decoded = jobs._decoded(spark, f"{data_root}/odd")
    lag = F.when(~F.col("is_bad"), F.unix_millis("kafka_ts") - envelope.strict_long(F.col("AGENT_TIMESTAMP")))
    assert tuple(got) == tuple(decoded.agg(F.count("*"), F.count_if("is_bad"), F.max("kafka_ts"), F.max(lag)).first())


def test_late_records_are_set_aside_once(spark, scratch):
    source, split = f"{scratch}/topic", lateness.LateSplit(f"{scratch}/split")

    def arrive(offset, *times):
        topic(spark, source, offset, [json.dumps({"AGENT_TIMESTAMP": str(t), "SOURCE_HOST": "h"}) for t in times] + ["bad", "{}"])
        finish(split.start(envelope.decode(records_stream(spark, source), "value", keep=["kafka_partition", "kafka_offset"]), available_now=True))

    arrive(0, 100_000, 1)
    arrive(10, 95_000, 94_999, 200_000, 94_999)
    arrive(20, 100_000, 195_000)
    late = sorted((r.kafka_offset, r.late_ms, int(r.watermark.timestamp())) for r in split.late_records(spark).collect())
    assert late == [(11, 1, 95), (13, 1, 95), (20, 95_000, 195)]
    assert sorted(r.kafka_offset for r in split.on_time_records(spark).collect()) == [0, 1, 10, 12, 21]


def test_each_line_of_two_sites_is_loaded_once(spark, scratch):
    stores = {name: RawStore(f"{scratch}/{name}") for name in ("near", "far")}
    merged = RawStore(f"{scratch}/merged").current(spark)
    said = lambda *places, **keys: [json.dumps({"LOG": f"made up {p}", "SOURCE_HOST": "h", "FILE_PATH": "f", "POSITION": p} | keys) for p in places]

    def load(*names):
        for name in names:
            sites.start_site_load(records_stream(spark, f"{scratch}/{name}-topic"), stores[name], available_now=True).await_termination()
        sites.start_merged_load(spark, stores, merged, available_now=True).await_termination()
        return sorted((r.position or "", r.log) for r in merged.rows(spark).collect())

    unnamed = said(None)  # without a position it is no line, so both sites' records stay
    topic(spark, f"{scratch}/near-topic", 0, said("1", "2", "2") + unnamed + ["{broken"])
    first = load("near")  # the other site is down
    assert first == [("", "made up None"), ("1", "made up 1"), ("2", "made up 2")]
    topic(spark, f"{scratch}/far-topic", 0, said("2", "3") + unnamed)
    both = load("near", "far")
    assert both == sorted(first + [("", "made up None"), ("3", "made up 3")])
    assert load("near", "far") == both
    stores["near"].reset(spark)  # read from its start again, with one new line
    topic(spark, f"{scratch}/near-topic", 5, said("4"))
    assert load("near") == sorted(both + [("4", "made up 4")])
    assert lake.loaded_rows(spark, stores["near"].current(spark).quarantine, QUARANTINE).count() == 1


def test_two_site_load_has_the_lines_of_both_tables(spark, data_root):
    tables = f"{data_root}/sf0.001"
    got = jobs.two_site_load(spark, tables)
    decoded = [envelope.decode(spark.read.parquet(f"{tables}/{name}*"), "value", keep=["kafka_offset"])
               for name in ("gateway_messages", "mirror_messages")]
    rows = decoded[0].unionByName(decoded[1])
    rows = topic_profiles.good_records(rows).select(*envelope.raw_columns())
    ident = ["source_host", "file_path", "position"]
    unnamed = " or ".join(f"{c} is null" for c in ident)
    assert got.count() == rows.where(f"not ({unnamed})").select(*ident).distinct().count() + rows.where(unnamed).count()
    assert got.exceptAll(rows).count() == 0
