"""Physical plans: the load and refine transforms are narrow JVM
projections, scans read only the columns they need, and reads of the
partitioned order-event table prune partitions."""

import re

from pyspark.sql import functions as F

from tidelog.operators import order_events as oe, records, sequence
from tidelog.plans import jobs
from tidelog.sources.tables import table_path


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_payload_is_cut_out_of_a_line_once(spark, data_root):
    raw = spark.read.parquet(table_path(f"{data_root}/sf0.001", "ods_lines"))
    assert plan(oe.order_events(raw)).count("substr(log#") == 1


def test_partitioned_events_prune_on_topic(spark, data_root):
    events = jobs.partitioned_append(spark, f"{data_root}/sf0.001")
    one = events.where(F.col("topic") == "ordgw")
    p = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(topic" in p
    want = events.groupBy("topic").count().where(F.col("topic") == "ordgw").first()[1]
    assert one.count() == want


def test_sessions_are_found_per_hour_first(spark, data_root):
    raw = spark.read.parquet(table_path(f"{data_root}/sf0.001", "ods_lines"))
    out = sequence.activity_sessions(raw)
    p = plan(out)
    # Runs per (host, hour) first, then joined per host: a busy host is many tasks.
    windows = re.findall(r"windowspecdefinition\((source_host#\d+(?:, bucket#\d+L)?), s#", p)
    assert "bucket" in windows[-1] and "bucket" not in windows[0]
    assert re.search(r"hashpartitioning\(source_host#\d+, bucket#", p)
    ref = jobs.host_activity_sessions(spark, f"{data_root}/sf0.001")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, ref.collect()))


def test_decoded_topic_keeps_rows(spark, data_root):
    topic = spark.read.parquet(table_path(f"{data_root}/odd", "gateway_messages"))
    assert records.decode_topic(topic).count() == topic.count()
