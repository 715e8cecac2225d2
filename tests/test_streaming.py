"""Streaming loads: exactly-once across stops and failures, resets, tails,
keyed state and watermarks. Topic records are written here in several
files so that loads can stop part-way; their values are made up."""

import datetime as dt
import json
import pathlib

import pytest
from pyspark.sql import functions as F

from tidelog.operators import records
from tidelog.schemas import RAW_NAMES, TOPIC_RECORD
from tidelog.sources.topic import records_stream
from tidelog.streaming import  state
from tidelog.streaming.lake import RawStore
from tidelog.streaming.runner import finish, start_file_sink


def envelope(i, host="h-1", agent_ms=1709514007000, log=None):
    return json.dumps({
        "SOURCE_TYPE": "gwlog", "INDEX": str(i), "SOURCE_HOST": host, "TOPIC": "ordgw",
        "FILE_PATH": "D:\\logs\\a.log", "POSITION": str(i * 100), "AGENT_TIMESTAMP": str(agent_ms),
        "LOG": log or f"[20240304 090007179] [ 192.0.2.8] [recv] [10470101] [m{i}]  F{{\"8920\":\"7000{i}\"}}\r\r\n",
    })


def write_records(spark, folder, start, values, partition=0):
    rows = [("topic", partition, start + k, dt.datetime(2024, 3, 4, 1, 0, 0) + dt.timedelta(seconds=start + k), "h", v)
            for k, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(folder)


def raw_of(spark, gen):
    return spark.read.parquet(gen.table).select(*RAW_NAMES)


def test_keyed_state_survives_restart(spark, scratch):
    src = f"{scratch}/topic"
    write_records(spark, src, 0, [envelope(i, host="a", agent_ms=1000 + i) for i in range(3)] + [envelope(9, host=None)])
    log, ck = f"{scratch}/changelog", f"{scratch}/ck"

    def run():
        decoded = records.decode_topic(records_stream(spark, src))
        q = state.start_changelog(state.host_counts(decoded), log, ck, available_now=True)
        finish(q)
        return {r.source_host: (r.records, r.last_seen_ms) for r in state.current_state(spark, log, ["source_host"]).collect()}

    assert run() == {"a": (3, 1002), None: (1, 1709514007000)}
    write_records(spark, src, 10, [envelope(i, host="a", agent_ms=5000) for i in range(10, 12)])
    assert run() == {"a": (5, 5000), None: (1, 1709514007000)}


def test_watermark_drops_only_rows_too_late(spark, scratch):
    src = f"{scratch}/topic"
    out, ck = f"{scratch}/out", f"{scratch}/ck"

    def batch(offset, seconds):
        write_records(spark, src, offset, [envelope(offset + k, agent_ms=s * 1000) for k, s in enumerate(seconds)])
        decoded = records.decode_topic(records_stream(spark, src))
        decoded = decoded.withColumn("is_bad", F.lit(False))
        q = start_file_sink(state.on_time_records(decoded).select("INDEX", "AGENT_TIMESTAMP"), out, ck,
                            available_now=True)
        finish(q)

    batch(0, [100])
    batch(1, [101])
    batch(2, [1, 99, 100])
    got = sorted(int(r.AGENT_TIMESTAMP) // 1000 for r in spark.read.parquet(out).collect())
    assert got == [99, 100, 100, 101]


def test_named_source_insert_resumes(spark, scratch):
    from tidelog.streaming import loads

    src = f"{scratch}/topic"
    write_records(spark, src, 0, [envelope(i) for i in range(3)])
    suffix = scratch.rsplit("-", 1)[-1].replace("-", "_")
    target = f"ods_{suffix}.ods_lines"

    def run():
        q = loads.named_source_insert(spark, records_stream(spark, src), f"topic_{suffix}", target,
                                      f"{scratch}/ods", f"{scratch}/ck", available_now=True)
        finish(q)
        return sorted(int(r["index"]) for r in spark.read.table(target).collect())

    assert run() == [0, 1, 2]
    write_records(spark, src, 3, [envelope(3), "not json"])
    assert run() == [0, 1, 2, 3]


def data_files(table):
    """Path and time of every file that readers of the table see."""
    return {(str(p), p.stat().st_mtime_ns) for p in pathlib.Path(table).glob("load=*/*.parquet")}


def test_late_records_still_update_their_minute(spark, scratch):
    src = f"{scratch}/topic"
    log, ck = f"{scratch}/changelog", f"{scratch}/ck"
    minute = 60_000

    def run(offset, times_ms):
        write_records(spark, src, offset, [envelope(offset + k, agent_ms=t) for k, t in enumerate(times_ms)])
        decoded = records.decode_topic(records_stream(spark, src))
        finish(state.start_changelog(state.host_minute_counts(decoded), log, ck, available_now=True))
        rows = state.current_state(spark, log, ["source_host", "window_start"]).collect()
        return {r.window_start.minute: r.records for r in rows}

    base = 1709514000000  # 2024-03-04 01:00:00 UTC
    assert run(0, [base + 10 * minute + 1]) == {10: 1}
    assert run(1, [base + 20 * minute]) == {10: 1, 20: 1}
    # A record collected long before the latest one still counts in its minute.
    assert run(2, [base + 10 * minute + 2]) == {10: 2, 20: 1}


def test_topic_start_positions(spark, scratch):
    from tidelog.sources.topic import records_batch

    src = f"{scratch}/topic"
    write_records(spark, src, 0, ["a", "b", "c"], partition=0)
    write_records(spark, src, 0, ["d", "e"], partition=1)
    got = lambda df: sorted((r.kafka_partition, r.kafka_offset) for r in df.collect())
    assert got(records_batch(spark, src, {0: 1})) == [(0, 1), (0, 2), (1, 0), (1, 1)]
    latest = records_stream(spark, src, "latest")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    write_records(spark, src, 3, ["f"], partition=0)
    finish(start_file_sink(latest, out, ck, available_now=True))
    assert got(spark.read.parquet(out)) == [(0, 3)]


def test_kafka_source_layout_or_clear_error(spark):
    from pyspark.errors import AnalysisException

    from tidelog.sources.topic import kafka_stream

    try:
        df = kafka_stream(spark, "localhost:9092", "ods_gateway_log", start={0: 5}, min_partitions=8)
    except AnalysisException as e:
        assert "kafka" in str(e).lower()
        return
    assert df.columns == [f.name for f in TOPIC_RECORD.fields]


def test_landing_folder_reads_each_file_once(spark, scratch):
    from tidelog.streaming.loads import ingest_landing_folder

    folder = f"{scratch}/incoming"
    store = RawStore(f"{scratch}/lake")

    def drop_file(name, lines):
        import os
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")

    def load():
        q = ingest_landing_folder(spark, folder, store.current(spark), available_now=True)
        q.await_termination()
        return sorted(int(r["index"]) for r in spark.read.parquet(q.generation.table).collect())

    drop_file("a.json", [envelope(0), envelope(1), "", "not json"])
    assert load() == [0, 1]
    assert load() == [0, 1]
    drop_file("b.json", [envelope(2)])
    assert load() == [0, 1, 2]
    reasons = sorted(r.reason for r in spark.read.parquet(store.current(spark).quarantine).collect())
    assert reasons == ["empty", "not_json"]
