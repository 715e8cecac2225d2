"""Named jobs over a folder of lakehouse tables.

Each job takes a SparkSession and the folder holding the tables
(``gateway_messages``, ``ods_lines``, ``raw_commits``, ``consumer_offsets``,
``market_boards``, one Parquet file or folder each) and returns a DataFrame.
Streaming jobs run their query to the end of the available input
(``availableNow``) in a new folder under the session's checkpoint dir and
return the table they wrote; their ``start_*`` building blocks in
``tidelog.streaming`` run the same plans continuously.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions import envelope, loglines, times
from tidelog.functions.envelope import strict_long
from tidelog.functions.regex import RegexRule, regex_columns
from tidelog.operators import (
    anomalies,
    commits,
    components,
    line_stats,
    lines,
    masking,
    offsets,
    order_events as oe,
    orders,
    reconcile,
    records,
    row_process as row_code,
    sequence,
    topic_profiles,
    validation,
)
from tidelog.operators.row_code import PayloadValues, register_row_code
from tidelog.schemas import LOAD_METRICS, QUARANTINE, RAW, RAW_NAMES, RAW_WITH_COMMIT, TOPIC_RECORD
from tidelog.session import cut_lineage, job_folder
from tidelog.sources.tables import read_stream, read_table, table_path
from tidelog.sources.topic import records_batch, records_stream
from tidelog.streaming import ingest, loads, rebuild, refine, sites, state
from tidelog.streaming.lake import RawStore, loaded_rows, merge_into
from tidelog.streaming.runner import finish, start_file_sink

LOADER_GROUP = "ods_loader"

# The fixed clock of reproducible stamping runs: 15:00:00.123 on the last
# trading day of the sample period, exchange time.
FIXED_CLOCK = "2024-03-15T07:00:00.123Z"

# Regex rules of the rule-driven extraction job, over the log line.
LINE_RULES = [
    RegexRule("peer", r"(\[ *)(\d+\.\d+\.\d+\.\d+)\]", 2),
    RegexRule("func_no", r"\] \[(\d{8})\]", 1),
    RegexRule("account", r'"8920":"([^"]*)"', 1),
    RegexRule("stamp", r"\[\d{8} \d{9,}\]", 0),
    RegexRule("extra", r"\[(\d{8})", 2),
    RegexRule("sign", r'"8817":"(-)?\d', 1, empty_as_null=True),
]


# ---------------------------------------------------------------- inputs

def input_partitions(spark: SparkSession) -> int | None:
    """The session's ``spark.tidelog.inputPartitions``: over how many partitions
    jobs spread the topic and the raw table. Unset, as it should be for tables of
    many files, the scan's own partitions are used."""
    n = spark.conf.get("spark.tidelog.inputPartitions", None)
    return int(n) if n else None


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's records as a bounded table."""
    return records_batch(spark, table_path(tables_dir, "gateway_messages"),
                         partitions=input_partitions(spark))


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table as a bounded table."""
    return read_table(spark, table_path(tables_dir, "ods_lines"), input_partitions(spark))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, name))


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic = topic_records(spark, tables_dir)
    return envelope.decode(topic, "value", keep=["kafka_partition", "kafka_offset", "kafka_ts"])


def _raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stream(spark, table_path(tables_dir, "ods_lines"), RAW_WITH_COMMIT,
                       partitions=input_partitions(spark))


def _topic_stream(spark: SparkSession, tables_dir: str, start="earliest") -> DataFrame:
    return records_stream(spark, table_path(tables_dir, "gateway_messages"), start,
                          partitions=input_partitions(spark))


def _run_to_table(df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Run a streaming plan to the end of its input into a new table and
    read the table back."""
    spark = df.sparkSession
    folder = job_folder(spark, name)
    q = start_file_sink(df, f"{folder}/out", f"{folder}/checkpoint", available_now=True,
                        partition_by=partition_by)
    finish(q)
    return spark.read.parquet(f"{folder}/out")


def _parsed_lines(spark: SparkSession, tables_dir: str, non_null_log: bool = True,
                  keys: list[str] | None = None) -> DataFrame:
    """Raw lines once per distinct line, parsed; ``keys`` limits the payload
    map to the keys the job reads."""
    cols = ["log_type", "message_id", "time_ms", "time_text", "fields", "t0", "t1", "agent_timestamp"]
    return lines.unique_lines(raw_lines(spark, tables_dir), cols, non_null_log=non_null_log,
                              payload_keys=keys)


# Payload keys each family of jobs reads (request, fill and acknowledgement
# keys of the gateway's messages).
REQUEST_KEYS = ["38", "44", "625", "8920"]
FILL_KEYS = ["CUACCT_CODE", "MATCHED_AMT", "MATCHED_QTY", "ORDER_BSN", "ORDER_ID", "STKBD", "STK_CODE", "SUB_ORDER_SN"]
ACK_KEYS = ["t0", "t1"]


# ---------------------------------------------------------------- topic

def topic_scan(spark: SparkSession, tables_dir: str, start="earliest") -> DataFrame:
    """The topic read as a stream from ``start``: every record verbatim."""
    return _run_to_table(_topic_stream(spark, tables_dir, start), "topic_scan")


def envelope_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded into the nine envelope columns, bad ones flagged."""
    return records.decode_topic(topic_records(spark, tables_dir))


def raw_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable envelopes in the raw table's columns and order."""
    return records.raw_project(records.decode_topic(topic_records(spark, tables_dir)))


def log_time_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line time text of every decodable record."""
    raw = records.decode_to_raw(topic_records(spark, tables_dir), keep=["kafka_partition", "kafka_offset"])
    return lines.log_time(raw).select("kafka_partition", "kafka_offset", "log_time")


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order events straight from decodable topic records."""
    raw = records.decode_to_raw(topic_records(spark, tables_dir), keep=["kafka_partition", "kafka_offset"])
    return oe.order_events(raw, keep=["kafka_partition", "kafka_offset"])


def message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each collected line once: producer retries and re-sends collapsed."""
    return topic_profiles.dedup_messages(_decoded(spark, tables_dir))


def raw_merge_new_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table after merging in topic lines it does not hold yet."""
    gen = _fresh_store(spark, "raw_merge").reset_with(_table(spark, tables_dir, "ods_lines"))
    merge_into(gen, topic_profiles.dedup_messages(_decoded(spark, tables_dir)).select(*RAW_NAMES))
    return gen.rows(spark).select(*RAW_NAMES)


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and day, how many of the topic's lines the raw table holds,
    lacks or holds with another text. The lines to load again are listed, with
    their place in the topic, in a table beside the job's other files."""
    lines_on_topic = topic_profiles.dedup_messages(
        _decoded(spark, tables_dir), keep=("kafka_ts", "kafka_partition", "kafka_offset"))
    states = cut_lineage(reconcile.line_states(lines_on_topic, raw_lines(spark, tables_dir)), "line_states")
    states.where("state != 'loaded'").write.parquet(job_folder(spark, "lines_to_load_again"))
    return reconcile.reconciliation(states)


def topic_partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: volume, offset and time range, key spread and share, to expose skew."""
    return topic_profiles.partition_skew(topic_records(spark, tables_dir))


def host_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sending host's (message key's) share of all records, ranked, to spot hot keys."""
    return topic_profiles.key_share(topic_records(spark, tables_dir))


def envelope_unknown_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope keys outside the declared nine, with counts and first/last sight, to catch schema drift."""
    return topic_profiles.unknown_envelope_keys(topic_records(spark, tables_dir))


def quarantine_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable topic records per broker hour and reason."""
    return topic_profiles.quarantine_hourly(topic_records(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that reached the broker more than 5 s after they were collected."""
    return topic_profiles.late_records(_decoded(spark, tables_dir))


def silent_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts whose collectors went quiet for more than 30 minutes before the end of the topic."""
    return topic_profiles.silent_hosts(_decoded(spark, tables_dir))


def host_sliding_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per host in five-minute windows sliding every minute."""
    return topic_profiles.sliding_rates(_decoded(spark, tables_dir))


def message_rate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host-minutes whose record rate departs from the host's learned baseline."""
    return anomalies.rate_anomalies(_decoded(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each consumer group's committed position, end offset and records behind, per partition."""
    return offsets.consumer_lag(_table(spark, tables_dir, "consumer_offsets"), topic_records(spark, tables_dir))


def offset_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits where a consumer group moved its offset backwards."""
    return sequence.offset_rewinds(_table(spark, tables_dir, "consumer_offsets"))


# ---------------------------------------------------------------- raw table, batch

def schema_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows bound by name to the typed raw record, checked before running."""
    return records.conform(raw_lines(spark, tables_dir))


def regex_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line rules applied to every raw row."""
    return regex_columns(raw_lines(spark, tables_dir), LINE_RULES, "log", keep=["index"])


def log_header_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five bracketed header fields of every raw line."""
    return lines.header_columns(raw_lines(spark, tables_dir), ["index"])


def log_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON payload of every raw line as a string map plus its t0/t1 rows."""
    return lines.payload_columns(raw_lines(spark, tables_dir), ["index"])


def send_result_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per result row of every acknowledgement line."""
    return oe.send_result_rows(_parsed_lines(spark, tables_dir, keys=ACK_KEYS))


def payload_quantity_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, price and notional of order requests as decimals."""
    return oe.request_notional(_parsed_lines(spark, tables_dir, non_null_log=False, keys=REQUEST_KEYS))


def raw_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts per rule; the violating rows, with their rules, are
    written to a side table first."""
    raw = raw_lines(spark, tables_dir)
    side = f"{job_folder(spark, 'raw_row_violations')}/rows"
    validation.violations(raw).write.parquet(side)
    # Row count from the table's metadata; no second parse of the lines.
    total = _table(spark, tables_dir, "ods_lines").agg(F.count(F.lit(1))).scalar()
    return validation.counts_from_violations(spark.read.parquet(side), total)


def raw_table_as_of(spark: SparkSession, tables_dir: str, as_of: str | _dt.datetime = commits.DEFAULT_AS_OF) -> DataFrame:
    """The raw table as it stood at a given time, by its commit log."""
    return commits.as_of(raw_lines(spark, tables_dir), _table(spark, tables_dir, "raw_commits"), as_of)


def table_tail_from(spark: SparkSession, tables_dir: str, start_commit: int | None = None) -> DataFrame:
    """Rows of commits after ``start_commit`` (by default the first commit)."""
    log = _table(spark, tables_dir, "raw_commits")
    if start_commit is None:
        first = log.orderBy("committed_at", "commit_id").select("commit_id").limit(1).collect()
        if not first:
            return raw_lines(spark, tables_dir).limit(0)
        start_commit = int(first[0][0])
    return commits.appended_after(raw_lines(spark, tables_dir), log, start_commit)


def commit_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fresh each raw-table load was: rows, hosts, newest collection
    time and the delay from it to the commit."""
    return commits.freshness(_table(spark, tables_dir, "raw_commits"), raw_lines(spark, tables_dir))


def commit_ancestry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root commit, depth and rows added of every raw-table commit."""
    return commits.ancestry(_table(spark, tables_dir, "raw_commits"), raw_lines(spark, tables_dir))


def order_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order rebuilt from its request, acknowledgement and fills."""
    return orders.order_lifecycle(_parsed_lines(spark, tables_dir, non_null_log=False,
                                                  keys=REQUEST_KEYS + FILL_KEYS + ACK_KEYS))


def ack_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acknowledgement latency of every order request."""
    return orders.ack_latency(_parsed_lines(spark, tables_dir, keys=[]))


def ack_latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile acknowledgement latency per host."""
    return orders.latency_quantiles(orders.ack_latency(_parsed_lines(spark, tables_dir, keys=[])))


def order_fill_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: requested against filled quantity, time from the
    acknowledgement to the first fill, and whether it was rejected,
    unfilled, partly filled or filled."""
    return orders.fill_status(_parsed_lines(spark, tables_dir, non_null_log=False,
                                              keys=REQUEST_KEYS + FILL_KEYS + ACK_KEYS))


def rejection_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, acknowledgements and rejections per request host and local
    trading day, with the rejected share."""
    return orders.rejection_rates(_parsed_lines(spark, tables_dir, keys=ACK_KEYS))


def rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acknowledgements with a non-zero return code and the gateway's message."""
    return orders.rejected_requests(_parsed_lines(spark, tables_dir, keys=ACK_KEYS))


def fills_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill count, matched quantity and amount per capital account."""
    return orders.fills_by_account(_parsed_lines(spark, tables_dir, keys=FILL_KEYS))


def fills_by_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled volume, value and volume-weighted price per market and stock."""
    return orders.fills_by_stock(_parsed_lines(spark, tables_dir, keys=FILL_KEYS))


def top_accounts_by_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten capital accounts by order requests per local trading day."""
    return orders.top_accounts_by_requests(_parsed_lines(spark, tables_dir, keys=REQUEST_KEYS))


def hot_accounts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capital accounts placing at least 1% of all order requests."""
    return orders.hot_accounts(_parsed_lines(spark, tables_dir, keys=REQUEST_KEYS))


def order_events_by_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order events per exchange, board and log type."""
    events = oe.order_events(raw_lines(spark, tables_dir))
    return orders.events_by_board(events, _table(spark, tables_dir, "market_boards"))


def distinct_accounts_per_host_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct capital accounts per host and local day."""
    return orders.distinct_accounts_per_host(oe.order_events(raw_lines(spark, tables_dir)))


def order_thread_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids, sub-order, batch and contract numbers linked into order threads."""
    return components.order_threads(_parsed_lines(spark, tables_dir, keys=FILL_KEYS + ACK_KEYS))


def collector_index_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in each host's collector counter that point to lost lines."""
    return sequence.collector_index_gaps(raw_lines(spark, tables_dir))


def file_position_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaks in each log file's byte positions between collected lines."""
    return sequence.file_position_gaps(raw_lines(spark, tables_dir))


def host_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's activity sessions, split by five quiet minutes."""
    return sequence.activity_sessions(raw_lines(spark, tables_dir))


def log_type_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per local hour and log type, with an all-types total per hour."""
    return line_stats.hourly_type_counts(_parsed_lines(spark, tables_dir, non_null_log=False, keys=[]))


def clock_skew_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, how far collection time trails the time written in the line."""
    return line_stats.clock_skew(_clock_lines(spark, tables_dir))


def _clock_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique lines with the earliest collection time among their copies."""
    raw = raw_lines(spark, tables_dir).where(F.col("log").isNotNull())
    parsed = loglines.with_header(raw, keep_header=False)
    parsed = parsed.withColumn("time_ms", loglines.line_time_ms(F.col("time_text")))
    keyed = parsed.select(
        *lines.LINE_IDENTITY, F.sha2("log", 256).alias("_d"), "time_ms",
        strict_long(F.col("agent_timestamp")).alias("_agent"),
    )
    one = keyed.groupBy(*lines.LINE_IDENTITY, "_d").agg(
        F.first("time_ms").alias("time_ms"), F.min("_agent").alias("_agent")
    )
    return one.select(*lines.LINE_IDENTITY, "time_ms", F.col("_agent").cast("string").alias("agent_timestamp"))


def line_time_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose header time cannot be read strictly, with the reason."""
    return line_stats.time_parse_failures(_parsed_lines(spark, tables_dir, non_null_log=False, keys=[]))


def payload_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which payload keys each log type carries and how often, to spot drift."""
    return line_stats.payload_key_profile(_parsed_lines(spark, tables_dir))


def log_template_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines grouped by structural template, with rare shapes flagged."""
    return line_stats.template_clusters(raw_lines(spark, tables_dir))


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection time text as a timestamp."""
    raw = raw_lines(spark, tables_dir)
    return raw.select("index", "agent_timestamp", times.epoch_to_timestamp(F.col("agent_timestamp")).alias("agent_ts"))


def epoch_to_text(spark: SparkSession, tables_dir: str, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Collection time written with the five date patterns in a zone."""
    raw = raw_lines(spark, tables_dir)
    ms = times.epoch_ms(F.col("agent_timestamp"))
    names = ["t_spaced", "t_compact", "t_dash", "t_iso", "t_seconds"]
    return raw.select(
        "index", "agent_timestamp",
        *[times.format_ms(ms, p, zone).alias(n) for n, p in zip(names, times.PATTERNS)],
    )


def run_time_stamp(spark: SparkSession, tables_dir: str, clock=FIXED_CLOCK, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Every raw row stamped with a clock's time as text (pass
    ``clock=None`` for the real current time)."""
    return raw_lines(spark, tables_dir).select("index", times.stamp_text(clock, zone).alias("stamped"))


def text_to_epoch(spark: SparkSession, tables_dir: str, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Line-time text parsed strictly to epoch milliseconds, both patterns."""
    lt = refine.log_times(raw_lines(spark, tables_dir))
    compact = F.regexp_replace("log_time", " ", "")
    return lt.select(
        "index", "log_time",
        times.parse_to_ms(F.col("log_time"), times.PATTERN_SPACED, zone).alias("time_ms"),
        times.parse_to_ms(compact, times.PATTERN_COMPACT, zone).alias("time_ms_compact"),
    )


def partitioned_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order events stored partitioned by topic, read back."""
    folder = job_folder(spark, "order_events_by_topic")
    oe.to_stored(oe.order_events(raw_lines(spark, tables_dir))).write.partitionBy("topic").parquet(folder)
    events = refine.read_order_events(spark, folder)
    return events.select(*[c for c in events.columns if c != "topic"], "topic")


def masked_raw_export(spark: SparkSession, tables_dir: str, secret: str = "example secret") -> DataFrame:
    """The raw table with customers' accounts replaced by stable tokens. Real
    exports pass a secret of their own."""
    return masking.mask_accounts(_table(spark, tables_dir, "ods_lines"), secret)


# ---------------------------------------------------------------- raw table, streaming

def stream_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table's stream queried through a temporary view."""
    df = refine.stream_sql(_raw_stream(spark, tables_dir), "ods_lines_stream")
    return _run_to_table(df, "stream_sql")


def table_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table read as a stream of appends, written back whole."""
    return _run_to_table(_raw_stream(spark, tables_dir), "table_tail")


def refine_log_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refine job as written: each raw line's time text, streamed."""
    folder = job_folder(spark, "refine_log_times")
    q = refine.start_log_times(_raw_stream(spark, tables_dir), f"{folder}/checkpoint",
                               sink=f"{folder}/out", available_now=True)
    finish(q)
    return spark.read.parquet(f"{folder}/out")


def refine_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refine job as aimed: the partitioned order-event table, streamed."""
    folder = job_folder(spark, "refine_order_events")
    q = refine.start_order_events(_raw_stream(spark, tables_dir), f"{folder}/events",
                                  f"{folder}/checkpoint", available_now=True)
    finish(q)
    return refine.read_order_events(spark, f"{folder}/events")


def refine_after_commit(spark: SparkSession, tables_dir: str, as_of: str | _dt.datetime = commits.DEFAULT_AS_OF) -> DataFrame:
    """Order events of the raw rows that were appended after the last commit at
    a given time, streamed; of all rows if there was no commit yet."""
    folder, log = job_folder(spark, "refine_after_commit"), table_path(tables_dir, "raw_commits")
    job = refine.AfterCommit(f"{folder}/events", f"{folder}/checkpoint")
    finish(job.start(_raw_stream(spark, tables_dir), log, commits.last_commit(read_table(spark, log), as_of), available_now=True))
    return job.rows(spark)


def stream_preview(spark: SparkSession, tables_dir: str, host: str | None = None) -> DataFrame:
    """Line times of one host's rows from the raw stream (by default the
    first host in name order), previewed on the console a few rows per
    micro-batch and kept whole in a table, which is returned."""
    raw = raw_lines(spark, tables_dir)
    if host is None:
        host = raw.where(F.col("source_host").isNotNull()).agg(F.min("source_host")).first()[0]
    folder = job_folder(spark, "stream_preview")
    table, console = refine.start_preview(
        _raw_stream(spark, tables_dir), host, f"{folder}/times", f"{folder}/checkpoint", available_now=True
    )
    finish(table, console)
    return spark.read.parquet(f"{folder}/times")


def row_process(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row user code over the raw stream: five rows per header."""
    return _run_to_table(row_process_rows(_raw_stream(spark, tables_dir)), "row_process")


def row_code_in_sql(spark: SparkSession, tables_dir: str, code: type = PayloadValues) -> DataFrame:
    """Row code called from SQL on the raw stream; by default it lists every
    payload value with its path."""
    register_row_code(spark, "line_code", code)
    query = "SELECT found.* FROM ods_lines_coded AS l, LATERAL line_code(l.`index`, l.log) AS found"
    return _run_to_table(refine.stream_sql(_raw_stream(spark, tables_dir), "ods_lines_coded", query), "row_code")


def row_process_rows(raw: DataFrame) -> DataFrame:
    """The per-row user code applied to raw rows: five rows per header."""
    return row_code.header_rows(raw)


# ---------------------------------------------------------------- loads

def _fresh_store(spark: SparkSession, name: str) -> RawStore:
    return RawStore(job_folder(spark, name))


def ingest_topic_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic loaded into a new raw table (nine columns)."""
    store = _fresh_store(spark, "ingest")
    q = ingest.ingest_records(spark, table_path(tables_dir, "gateway_messages"), store, available_now=True,
                              partitions=input_partitions(spark))
    q.await_termination()
    return q.generation.rows(spark).select(*RAW_NAMES)


def raw_commit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commit log of a raw table this library loads: the topic is
    loaded into a new raw table and its commits are listed with parent,
    time and a summary of what each added."""
    store = _fresh_store(spark, "raw_commit_log")
    q = ingest.ingest_records(spark, table_path(tables_dir, "gateway_messages"), store, available_now=True,
                              partitions=input_partitions(spark))
    q.await_termination()
    return commits.commit_log(q.generation.rows(spark))


def decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine written by a load of the topic."""
    store = _fresh_store(spark, "ingest")
    q = ingest.ingest_records(spark, table_path(tables_dir, "gateway_messages"), store, available_now=True,
                              partitions=input_partitions(spark))
    q.await_termination()
    return loaded_rows(spark, q.generation.quarantine, QUARANTINE)


def lake_rebuild(spark: SparkSession, tables_dir: str, file_format: str = "parquet") -> DataFrame:
    """Both layers' tables recreated by name from the topic; the order events."""
    folder = job_folder(spark, "lake_rebuild")
    suffix = folder.rsplit("-", 1)[-1]
    raw, events = f"ods_{suffix}.raw_lines", f"dws_{suffix}.order_events"
    rebuild.rebuild_lake(spark, table_path(tables_dir, "gateway_messages"), RawStore(folder), raw, events,
                         file_format=file_format, partitions=input_partitions(spark))
    return refine.read_order_events(spark, events)


def two_site_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic and its mirror at a second site in one raw table, each collected
    line once, even if one of the two lost it."""
    folder = job_folder(spark, "two_site_load")
    stores = {name: RawStore(f"{folder}/{name}") for name in ("gateway_messages", "mirror_messages")}
    copies = {name: read_stream(spark, table_path(tables_dir, name), _table(spark, tables_dir, name).schema,
                                partitions=input_partitions(spark)) for name in stores}
    for q in [sites.start_site_load(copies[name], store, available_now=True) for name, store in stores.items()]:
        q.await_termination()
    q = sites.start_merged_load(spark, stores, RawStore(f"{folder}/merged").current(spark), available_now=True)
    q.await_termination()
    return q.generation.rows(spark).select(*RAW_NAMES)


def load_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each micro-batch of a topic load read: records, bad ones, the newest
    broker time and the longest delay since collection."""
    q = ingest.ingest_records(spark, table_path(tables_dir, "gateway_messages"), _fresh_store(spark, "load_metrics"),
                              available_now=True, partitions=input_partitions(spark))
    q.await_termination()
    return loaded_rows(spark, q.generation.metrics, LOAD_METRICS)


def reset_and_reload_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, reset, load again: the raw table holds only the second load."""
    store = _fresh_store(spark, "reset_and_reload")
    topic = table_path(tables_dir, "gateway_messages")
    first = ingest.ingest_records(spark, topic, store, available_now=True, partitions=input_partitions(spark))
    first.await_termination()
    second = ingest.reset_and_reload(spark, topic, store, partitions=input_partitions(spark))
    second.await_termination()
    return store.current(spark).rows(spark).select(*RAW_NAMES)


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records from the loader group's committed offsets onward."""
    store = _fresh_store(spark, "resume_ingest")
    gen = store.current(spark)
    q = ingest.resume_from_committed(
        spark, table_path(tables_dir, "gateway_messages"),
        _table(spark, tables_dir, "consumer_offsets"), LOADER_GROUP, gen,
        partitions=input_partitions(spark),
    )
    q.await_termination()
    placed = T.StructType([f for f in TOPIC_RECORD if f.name in ("kafka_partition", "kafka_offset")] + list(RAW))
    return loaded_rows(spark, gen.table, placed)


def named_source_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic declared as a named source, inserted by SQL into a raw
    table of another namespace."""
    folder = job_folder(spark, "named_source_insert")
    suffix = folder.rsplit("-", 1)[-1]
    target = f"ods_{suffix}.ods_lines"
    q = loads.named_source_insert(
        spark, _topic_stream(spark, tables_dir), f"gateway_topic_{suffix}", target,
        f"{folder}/ods_lines", f"{folder}/checkpoint", available_now=True,
    )
    finish(q)
    return spark.read.parquet(f"{folder}/ods_lines").select(*RAW_NAMES)


def table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded topic appended, under new commit ids, to a raw table that
    starts with the rows of ``ods_lines``; its first files stay as they are."""
    gen = _fresh_store(spark, "table_append").reset_with(_table(spark, tables_dir, "ods_lines"))
    ingest.start_ingest(_topic_stream(spark, tables_dir), gen, available_now=True).await_termination()
    return gen.rows(spark)


def processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded topic rows stamped with their micro-batch's processing time."""
    rows = records.with_processing_time(records.decode_to_raw(_topic_stream(spark, tables_dir)))
    return _run_to_table(rows, "processing_time")


# ---------------------------------------------------------------- state

def _decoded_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelope.decode(_topic_stream(spark, tables_dir), "value",
                           keep=["kafka_partition", "kafka_offset", "kafka_ts"])


def keyed_count_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running record count and last collection time per source host."""
    folder = job_folder(spark, "keyed_count_state")
    q = state.start_changelog(state.host_counts(_decoded_stream(spark, tables_dir)),
                              f"{folder}/changelog", f"{folder}/checkpoint", available_now=True)
    finish(q)
    return state.current_state(spark, f"{folder}/changelog", ["source_host"])


def ack_timeout_alerts(spark: SparkSession, tables_dir: str, timeout_ms: int = 5000) -> DataFrame:
    """Order requests that the gateway didn't acknowledge in time, kept up to
    date while the topic streams in."""
    folder, place = job_folder(spark, "ack_timeout_alerts"), ["kafka_partition", "kafka_offset"]
    events = oe.order_events(records.decode_to_raw(_topic_stream(spark, tables_dir), keep=place), keep=place)
    finish(state.start_changelog(state.ack_times(events), f"{folder}/changelog", f"{folder}/checkpoint", available_now=True))
    return state.overdue_requests(state.current_state(spark, f"{folder}/changelog", ["message_id"]), timeout_ms)


def host_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per host per minute of collection time, late ones included."""
    folder = job_folder(spark, "host_minute_counts")
    q = state.start_changelog(state.host_minute_counts(_decoded_stream(spark, tables_dir)),
                              f"{folder}/changelog", f"{folder}/checkpoint", available_now=True)
    finish(q)
    out = state.current_state(spark, f"{folder}/changelog", ["source_host", "window_start"])
    return out.select("source_host", "window_start", "window_end", "records")


def event_time_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records that pass a 5 s event-time watermark's stateful step."""
    rows = state.on_time_records(_decoded_stream(spark, tables_dir))
    return _run_to_table(
        rows.select("kafka_partition", "kafka_offset", *envelope.raw_columns(), "event_time"),
        "event_time_watermark",
    )


def watermark_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic streamed with repeated lines dropped within the watermark."""
    rows = state.dedup_lines_within_watermark(_decoded_stream(spark, tables_dir))
    return _run_to_table(
        rows.select("kafka_partition", "kafka_offset", *envelope.raw_columns()),
        "watermark_dedup_stream",
    )
