"""Operators checked against brute-force Python versions on rows built
here, including a hot key that holds most rows and odd rows (NULLs,
repeats)."""

import datetime as dt
import gc
import random

import pandas as pd
from pyspark.sql import functions as F

from tidelog.operators import components, orders, sequence
from tidelog.operators.ranking import top_k_per_group


def test_with_previous_matches_sorted_scan(spark):
    rnd = random.Random(7)
    rows = []
    for key in ["hot"] * 400 + ["a"] * 30 + ["b"] * 3:
        rows.append((key, rnd.randint(0, 5000)))
    rows = list({r for r in rows})
    df = spark.createDataFrame(rows, "k string, v long").withColumn("c", F.col("v"))
    out = sequence.with_previous(df, ["k"], ["v"], ["c"], F.floor(F.col("v") / 97)).collect()
    got = {(r.k, r.v): r.prev_c for r in out}
    want = {}
    for key in {k for k, _ in rows}:
        vals = sorted(v for k, v in rows if k == key)
        for i, v in enumerate(vals):
            want[(key, v)] = vals[i - 1] if i else None
    assert got == want


def test_index_gaps_brute_force(spark):
    rows = [("h", str(i)) for i in [1, 2, 3, 7, 7, 8, 20]] + [("h", "x1"), ("h", None), (None, "5"), ("g", "010"), ("g", "12")]
    raw = spark.createDataFrame(rows, "source_host string, index string")
    got = sorted(tuple(r) for r in sequence.collector_index_gaps(raw, bucket_width=4).collect())
    assert got == [("g", 10, 12, 1), ("h", 3, 7, 3), ("h", 8, 20, 11)]


def test_file_position_gaps_brute_force(spark):
    rows = [("h", "f", "0", "abc"), ("h", "f", "3", "中"), ("h", "f", "6", "x"), ("h", "f", "6", "x"),
            ("h", "f", "9", "y"), ("h", "f", "9", "z"), ("h", None, "1", "q")]
    raw = spark.createDataFrame(rows, "source_host string, file_path string, position string, log string")
    got = sorted(tuple(r) for r in sequence.file_position_gaps(raw, bucket_width=4).collect())
    # 0+3=3 ok; 3+3 bytes=6 ok; 6+1=7 but next is 9; 9+1=10 but next (9,z) is 9.
    assert got == [("h", "f", 6, 7, 9), ("h", "f", 9, 10, 9)]


def test_sessions_gap_boundary(spark):
    times = [0, 300_000, 600_001, 600_002, 2_000_000]
    raw = spark.createDataFrame([("h", str(t)) for t in times] + [("h", "bad"), (None, "1")],
                                "source_host string, agent_timestamp string")
    want = [("h", 0, 300_000, 2), ("h", 600_001, 600_002, 2), ("h", 2_000_000, 2_000_000, 1)]
    for bucket_ms in (3_600_000, 250_000, 1):
        got = sorted(tuple(r) for r in sequence.activity_sessions(raw, bucket_ms=bucket_ms).collect())
        assert got == want, bucket_ms


def test_offset_rewinds_with_repeated_commits(spark):
    import datetime as dt
    t = dt.datetime(2024, 3, 1)
    rows = [("g", "t", 0, 10, t), ("g", "t", 0, 10, t), ("g", "t", 0, 5, t + dt.timedelta(days=2)),
            ("g", "t", 0, 5, t + dt.timedelta(days=2)), ("g", "t", 0, 7, t + dt.timedelta(days=3))]
    df = spark.createDataFrame(rows, "group_id string, topic string, kafka_partition int, committed_offset long, committed_at timestamp")
    got = [(r.previous_offset, r.committed_offset) for r in sequence.offset_rewinds(df).collect()]
    assert got == [(10, 5)]


def test_connected_components_brute_force(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    edges += chain
    all_nodes = sorted(set(nodes) | {x for e in chain for x in e})
    parent = {n: n for n in all_nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in all_nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(members[find(n)]) for n in all_nodes}
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(n,) for n in all_nodes], "node string")
    got = {r.node: r.component for r in components.connected_components(e, v).collect()}
    assert got == want


def test_top_k_per_group_is_exact(spark):
    rnd = random.Random(11)
    rows = [("d1" if i % 10 else "d2", f"acc{i:04d}", rnd.randint(1, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "day string, cap_acc string, requests long")
    got = top_k_per_group(df, ["day"], [F.col("requests").desc(), F.col("cap_acc").asc()], 10,
                          salt_by="cap_acc", buckets=16)
    got = sorted((r.day, r.rank, r.cap_acc) for r in got.collect())
    want = []
    for day in ("d1", "d2"):
        ranked = sorted([r for r in rows if r[0] == day], key=lambda r: (-r[2], r[1]))[:10]
        want += [(day, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_quantiles_within_rank_error(spark):
    rnd = random.Random(5)
    vals = [rnd.randint(-50, 5000) for _ in range(3000)]
    df = spark.createDataFrame([("h", v) for v in vals], "source_host string, latency_ms long")
    r = orders.latency_quantiles(df).first()
    s = sorted(vals)
    n = len(s)
    for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
        ranks = [i + 1 for i, v in enumerate(s) if v == est]
        assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)
    assert r.orders == n


def test_hot_accounts_threshold(spark):
    rows = [("recv", {"8920": "hot"})] * 50 + [("recv", {"8920": f"a{i}"}) for i in range(950)] + [("send", {"8920": "x"})] * 40
    df = spark.createDataFrame(rows, "log_type string, fields map<string,string>")
    got = {r.cap_acc: (r.requests, r.share) for r in orders.hot_accounts(df).collect()}
    assert got == {"hot": (50, 0.05)}


def test_rejection_rates_rules(spark):
    # Made-up parsed lines: (host, file, position, type, message id, time, t0 rows).
    day_ms = 1709514007000  # 2024-03-04 09:00:07 in UTC+8
    rows = [
        ("h1", "f", "1", "recv", "m1", day_ms, None), ("h1", "f", "2", "recv", "m1", None, None),
        ("h1", "f", "3", "send", "m1", day_ms + 5, [{"8817": "0"}]),
        ("h1", "f", "4", "recv", "m2", day_ms, None), ("h1", "f", "5", "send", "m2", day_ms + 9, [{"8817": " 5 "}]),
        ("h1", "f", "6", "recv", "m3", day_ms, None),
        ("h2", "f", "7", "recv", "m4", None, None), ("h2", "f", "8", "send", "m4", day_ms, [{"8817": "9"}]),
    ]
    df = spark.createDataFrame(rows, "source_host string, file_path string, position string, log_type string, "
                                     "message_id string, time_ms long, t0 array<map<string,string>>")
    got = [tuple(r) for r in orders.rejection_rates(df).collect()]
    import datetime as dt
    assert got == [("h1", dt.date(2024, 3, 4), 3, 2, 1, 0.5)]


def test_changed_and_missing_lines(spark):
    from tidelog.operators.reconcile import line_states, reconciliation

    # Made-up lines: loaded, changed, missing, null text on both sides, no identity.
    lines = spark.createDataFrame(
        [("h", "f", p, text, dt.datetime(2024, 3, 4, 12), 0, i)
         for i, (p, text) in enumerate([("0", "a"), ("1", "b"), ("2", "c"), ("3", None), (None, "d")])],
        "source_host string, file_path string, position string, log string, kafka_ts timestamp, "
        "kafka_partition int, kafka_offset long")
    raw = spark.createDataFrame(
        [("h", "f", "0", "x"), ("h", "f", "0", "a"), ("h", "f", "0", "a"), ("h", "f", "1", None), ("h", "f", "3", None)],
        "source_host string, file_path string, position string, log string")
    states = line_states(lines, raw)
    assert {r.position: r.state for r in states.collect()} == {
        "0": "loaded", "1": "changed", "2": "missing", "3": "loaded"}
    row = reconciliation(states).first()
    assert row[2:] == (4, 3, 1, 1)
