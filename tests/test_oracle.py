"""Every job that DuckDB can state, compared with its statement as a
multiset on the smallest tables and on the tables with odd rows."""

import pytest

from tidelog.plans import jobs
from tidelog.plans.oracle import ORACLE_SQL
from tests.helpers import diff, duck, duck_rows, spark_rows

# Job functions by name; the rule-driven regex job has a longer name to
# keep it apart from the library function it wraps.
JOBS = {name: getattr(jobs, "regex_columns_job" if name == "regex_columns" else name, None)
        for name in ORACLE_SQL}
CASES = [(scale, name) for scale in ("sf0.001", "odd") for name in sorted(ORACLE_SQL) if JOBS[name]]


@pytest.mark.parametrize("scale,name", CASES)
def test_job_matches_statement(spark, data_root, scale, name):
    tables = f"{data_root}/{scale}"
    got = spark_rows(JOBS[name](spark, tables))
    want = duck_rows(duck(tables), ORACLE_SQL[name])
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (name, only_spark[:3], only_duck[:3])


ZONE_SENSITIVE = ["refine_order_events", "host_minute_counts", "top_accounts_by_requests",
                  "log_type_hourly_counts", "epoch_to_text", "raw_table_as_of", "quarantine_hourly"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_ignore_session_zone(spark, data_root, name):
    tables = f"{data_root}/odd"
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark_rows(JOBS[name](spark, tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    want = duck_rows(duck(tables), ORACLE_SQL[name])
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (name, only_spark[:3], only_duck[:3])
