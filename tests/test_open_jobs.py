"""Jobs whose result SQL cannot state exactly: checked against brute-force
Python versions over the same tables, against error bounds, or by laws."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tidelog.functions import envelope
from tidelog.operators.anomalies import rate_anomalies
from tidelog.operators.line_stats import template_clusters
from tidelog.plans import jobs
from tidelog.schemas import TOPIC_RECORD

HEADER = re.compile(r"^\[(\d{8} \d{9,})\] \[ *([^\]]*)\] \[([^\]]*)\] \[([^\]]*)\] \[ *([^\]]*)\]", re.ASCII)
SCALES = ["sf0.001", "odd"]


def ods(tables):
    return duckdb.sql(f"SELECT * FROM read_parquet('{tables}/ods_lines.parquet')").fetchall()


def ods_cols(tables):
    return [d[0] for d in duckdb.sql(f"SELECT * FROM read_parquet('{tables}/ods_lines.parquet') LIMIT 0").description]


def parse(log):
    """Header groups and payload object of a line, in plain Python."""
    if log is None:
        return None, None
    m = HEADER.match(log)
    if not m:
        return None, None
    rest = log[m.end():]
    first, last = rest.find("{"), rest.rfind("}")
    obj = None
    if first >= 0 and last > first:
        try:
            obj = json.loads(rest[first:last + 1])
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            obj = None
    return m.groups(), obj


def unique_lines(tables):
    cols = ods_cols(tables)
    seen = set()
    out = []
    for row in ods(tables):
        r = dict(zip(cols, row))
        key = (r["source_host"], r["file_path"], r["position"], r["log"])
        if key in seen or r["log"] is None:
            continue
        seen.add(key)
        out.append(r)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_payload_fields_match_python_json(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = Counter()
    for r in jobs.log_payload_fields(spark, tables).collect():
        flat = None if r.fields is None else tuple(sorted((k, v) for k, v in r.fields.items()
                                                         if k not in ("t0", "t1")))
        rows = lambda a: None if a is None else tuple(tuple(sorted(m.items())) for m in a)
        got[(r["index"], flat, rows(r.t0), rows(r.t1))] += 1
    want = Counter()
    cols = ods_cols(tables)
    for row in ods(tables):
        r = dict(zip(cols, row))
        _, obj = parse(r["log"])
        if obj is None:
            want[(r["index"], None, None, None)] += 1
            continue
        flat = tuple(sorted((k, v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"), ensure_ascii=False))
                            for k, v in obj.items() if k not in ("t0", "t1")))

        def rows(key):
            v = obj.get(key)
            if not isinstance(v, list):
                return None
            return tuple(tuple(sorted(m.items())) for m in v)

        want[(r["index"], flat, rows("t0"), rows("t1"))] += 1
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_payload_key_profile_matches_python(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    lines_per_type, keys = Counter(), Counter()
    for r in unique_lines(tables):
        groups, obj = parse(r["log"])
        if obj is None:
            continue
        t = groups[2]
        lines_per_type[t] += 1
        ks = set(obj)
        if t == "send":
            for nested in ("t0", "t1"):
                if isinstance(obj.get(nested), list):
                    ks |= {f"{nested}.{k}" for m in obj[nested] for k in m}
        for k in ks:
            keys[(t, k)] += 1
    want = {k: (n, n / lines_per_type[k[0]]) for k, n in keys.items()}
    got = {(r.log_type, r.payload_key): (r.lines, r.coverage) for r in jobs.payload_key_profile(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-12 for k in want)


@pytest.mark.parametrize("scale", SCALES)
def test_order_threads_match_union_find(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(nodes):
        nodes = [n for n in nodes if n]
        for n in nodes:
            find(n)
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)

    def node(kind, v):
        if v is None or not isinstance(v, str) or v.strip() == "":
            return None
        return f"{kind}:{v.strip()}"

    for r in unique_lines(tables):
        groups, obj = parse(r["log"])
        if groups is None:
            continue
        t, msg = groups[2], node("msg", groups[4])
        if t == "recv":
            union([msg])
        elif t == "send":
            union([msg])
            for row in (obj or {}).get("t1") or [] if isinstance((obj or {}).get("t1"), list) else []:
                union([msg, node("sub", row.get("9107")), node("bsn", row.get("66"))])
        elif t == "pub1" and obj is not None:
            union([node("sub", obj.get("SUB_ORDER_SN")), node("bsn", obj.get("ORDER_BSN")), node("contract", obj.get("ORDER_ID"))])
    comps = defaultdict(list)
    for n in list(parent):
        comps[find(n)].append(n)
    want = {(n.split(":", 1)[0], n.split(":", 1)[1]): (min(c), len(c)) for c in comps.values() for n in c}
    got = {(r.kind, r.value): (r.component, r.size) for r in jobs.order_thread_components(spark, tables).collect()}
    assert got == want


def test_approximate_jobs_within_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    # Distinct accounts per host and day: exact answer from the order events.
    events = jobs.refine_order_events(spark, tables).where("source_host IS NOT NULL AND time IS NOT NULL AND cap_acc IS NOT NULL")
    day = F.date_from_unix_date(F.floor((F.col("time") + 8 * 3600 * 1000) / 86_400_000).cast("int"))
    exact = {(r[0], r[1]): (r[2], r[3]) for r in events.groupBy("source_host", day.alias("day")).agg(
        F.count("*"), F.countDistinct("cap_acc")).collect()}
    got = {(r.source_host, r.day): (r.lines, r.accounts) for r in jobs.distinct_accounts_per_host_approx(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for k, (lines, n) in exact.items():
        assert got[k][0] == lines and abs(got[k][1] - n) <= max(2, 0.05 * n)
    # Latency quantiles: each estimate is a latency of that host within the rank bound.
    lat = defaultdict(list)
    for r in jobs.ack_latency(spark, tables).where("source_host IS NOT NULL").collect():
        lat[r.source_host].append(r.latency_ms)
    for r in jobs.ack_latency_quantiles_approx(spark, tables).collect():
        vals = sorted(lat[r.source_host])
        n = len(vals)
        assert r.orders == n
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_hot_accounts_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    counts = Counter()
    for r in unique_lines(tables):
        groups, obj = parse(r["log"])
        if groups and groups[2] == "recv" and obj is not None and obj.get("8920") is not None:
            counts[obj["8920"]] += 1
    total = sum(counts.values())
    got = {r.cap_acc: r.requests for r in jobs.hot_accounts_approx(spark, tables).collect()}
    for acc, n in counts.items():
        if n >= 0.01 * total:
            assert acc in got
        if n < 0.009 * total:
            assert acc not in got
    assert all(abs(got[a] - counts[a]) <= 0.001 * total for a in got)


def test_processing_time_laws(spark, data_root):
    import datetime as dt

    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    df = jobs.processing_time(spark, f"{data_root}/sf0.001")
    rows = df.collect()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamps = {r.proctime for r in rows}
    assert len(rows) == jobs.raw_project(spark, f"{data_root}/sf0.001").count()
    assert len(stamps) == 1
    spark_now = spark.sql("SELECT current_timestamp() AS t").first().t
    skew = spark_now - dt.datetime.now()
    for s in stamps:
        assert start - dt.timedelta(seconds=5) <= s - skew <= end + dt.timedelta(seconds=5)


def test_table_append_keeps_rows_and_adds_new_commits(spark, data_root):
    tables = f"{data_root}/odd"
    out = jobs.table_append(spark, tables)
    existing = jobs.raw_lines(spark, tables)
    old_ids = {r[0] for r in existing.select("commit_id").distinct().collect()}
    old = out.where(F.col("commit_id").isin(list(old_ids)))
    assert sorted(map(tuple, old.collect()), key=repr) == sorted(map(tuple, existing.collect()), key=repr)
    new = out.where(~F.col("commit_id").isin(list(old_ids)))
    assert sorted(map(tuple, new.drop("commit_id").collect()), key=repr) == \
        sorted(map(tuple, jobs.raw_project(spark, tables).collect()), key=repr)


# Made-up envelopes: a host, a collection time and a position each.
def records_of(spark, rows):
    values = [json.dumps({"SOURCE_HOST": h, "AGENT_TIMESTAMP": t, "FILE_PATH": "f", "POSITION": p}) for h, t, p in rows]
    return spark.createDataFrame(
        [("t", 0, i, dt.datetime(2024, 3, 4), h, v) for i, (v, (h, _, _)) in enumerate(zip(values, rows))], TOPIC_RECORD)


def test_watermark_jobs_keep_records_without_a_time(spark, scratch):
    rows = [("a", "1709514007000", "0"), ("a", "1709514007001", "0"), ("a", "", "1"), ("a", None, "2"), ("a", "x", "2")]
    records_of(spark, rows).write.parquet(f"{scratch}/gateway_messages.parquet")
    passed = jobs.event_time_watermark(spark, scratch).collect()
    assert sorted(r.kafka_offset for r in passed) == [0, 1, 2, 3, 4]
    assert [r.event_time is None for r in sorted(passed, key=lambda r: r.kafka_offset)] == [False, False, True, True, True]
    lines = jobs.watermark_dedup_stream(spark, scratch).collect()
    assert sorted(r.position for r in lines) == ["0", "1", "2"]


def test_templates_keep_payload_keys(spark):
    # Made-up lines: two requests of one shape, one with another key, a fill, a beat.
    def line(kind, message, payload):
        return f"[20240304 090007179] [ 192.0.2.8] [{kind}] [10470101] [{message}]  F{payload}\r\r\n"
    logs = [line("recv", "a" * 32, '{"8920":"1","625":"0"}'), line("recv", "b" * 32, '{"625":"1","8920":"7"}'),
            line("recv", "c" * 32, '{"48":"1"}'), line("pub1", " 1| 22|333", '{"STKBD":"0"}'), "heartbeat", '{"a":1', ""]
    raw = spark.createDataFrame([(str(i), "h", text) for i, text in enumerate(logs)],
                                "index string, source_host string, log string")
    got = {r.template: r.lines for r in template_clusters(raw).collect()}
    head = "[<number> <number>] [ <ip>] [{}] [<number>] [{}] F{}"
    assert got == {
        head.format("recv", "<id>", "{625,8920}"): 2, head.format("recv", "<id>", "{48}"): 1,
        head.format("pub1", " <number>| <number>|<number>", "{STKBD}"): 1,
        "<no-header> heartbeat": 1, "<no-header> {<unparsed>": 1, "<no-header> ": 1,
    }


def test_templates_cover_every_line(spark, data_root):
    tables = f"{data_root}/odd"
    rows = jobs.log_template_clusters(spark, tables).collect()
    assert sum(r.lines for r in rows) == jobs.raw_lines(spark, tables).where("log IS NOT NULL").count()
    assert len({r.template_id for r in rows}) == len(rows)


def test_rate_anomalies_flag_bursts_and_outages(spark):
    start, rows = 1709514000000, []
    for minute in range(30):
        # Host a sends 10 or 11 records a minute, 40 in minute 20, none in minute 12.
        n = {12: 0, 20: 40}.get(minute, 10 + minute % 2)
        rows += [("a", str(start + minute * 60_000 + i), str(len(rows) + i)) for i in range(n)]
        rows += [("b", str(start + minute * 60_000), str(minute))]
    decoded = envelope.decode(records_of(spark, rows), "value")
    got = {(r.source_host, (r.minute_start.minute), r.records, r.direction) for r in rate_anomalies(decoded).collect()}
    assert got == {("a", 12, 0, "low"), ("a", 20, 40, "high")}
