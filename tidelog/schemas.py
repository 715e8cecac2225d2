"""Fixed schemas of the gateway log lakehouse.

Every table has a hand-written schema; nothing is inferred from data. All
columns are nullable because collectors and producers are free to omit any
field.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Keys of the JSON envelope a collector publishes for each log line, in the
# order the collector writes them. Matching is case-sensitive.
ENVELOPE_KEYS = [
    "SOURCE_TYPE",
    "INDEX",
    "SOURCE_HOST",
    "TOPIC",
    "FILE_PATH",
    "POSITION",
    "AGENT_TIMESTAMP",
    "NUM",
    "LOG",
]

# Raw-table column order, and the envelope key each column comes from.
RAW_COLUMNS = [
    ("source_type", "SOURCE_TYPE"),
    ("index", "INDEX"),
    ("agent_timestamp", "AGENT_TIMESTAMP"),
    ("source_host", "SOURCE_HOST"),
    ("topic", "TOPIC"),
    ("num", "NUM"),
    ("file_path", "FILE_PATH"),
    ("position", "POSITION"),
    ("log", "LOG"),
]
RAW_NAMES = [name for name, _ in RAW_COLUMNS]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The envelope as it is decoded: NUM is read as text first so that a quoted
# number ("NUM": "7") is not mistaken for a corrupt record.
ENVELOPE_WIRE = _struct([(k, T.StringType()) for k in ENVELOPE_KEYS])

ENVELOPE = _struct(
    [(k, T.IntegerType() if k == "NUM" else T.StringType()) for k in ENVELOPE_KEYS]
)

RAW = _struct(
    [(n, T.IntegerType() if n == "num" else T.StringType()) for n in RAW_NAMES]
)

# The raw table as stored, with the id of the load (commit) that appended it.
RAW_WITH_COMMIT = _struct([(f.name, f.dataType) for f in RAW.fields] + [("commit_id", T.LongType())])

# The typed raw record: the same fields in the record's own order.
RAW_RECORD = _struct(
    [
        ("source_type", T.StringType()),
        ("index", T.StringType()),
        ("agent_timestamp", T.StringType()),
        ("topic", T.StringType()),
        ("file_path", T.StringType()),
        ("position", T.StringType()),
        ("source_host", T.StringType()),
        ("log", T.StringType()),
        ("num", T.IntegerType()),
    ]
)

# Columns filled from the log line for the order-event table.
ORDER_EVENT_FIELDS = [
    "log_type",
    "qd_number",
    "seat",
    "market",
    "cap_acc",
    "suborderno",
    "wt_pnum",
    "contract_num",
]

# The 17-column order-event table, partitioned by topic. The line time is
# epoch milliseconds, so it is a BIGINT.
ORDER_EVENT = _struct(
    [(n, T.IntegerType() if n == "num" else T.StringType()) for n in RAW_NAMES if n != "log"]
    + [("time", T.LongType())]
    + [(n, T.StringType()) for n in ORDER_EVENT_FIELDS]
)
ORDER_EVENT_NAMES = [f.name for f in ORDER_EVENT.fields]

# The same as stored in folders by topic. Such a folder's name can't tell an
# empty text from null, so a column does.
STORED_ORDER_EVENT = _struct([(f.name, f.dataType) for f in ORDER_EVENT.fields] + [("topic_is_empty", T.BooleanType())])

# A record of the message topic (Kafka's record layout, with the key and
# value already as text).
TOPIC_RECORD = _struct(
    [
        ("topic", T.StringType()),
        ("kafka_partition", T.IntegerType()),
        ("kafka_offset", T.LongType()),
        ("kafka_ts", T.TimestampType()),
        ("msg_key", T.StringType()),
        ("value", T.StringType()),
    ]
)

QUARANTINE = _struct(
    [
        ("kafka_partition", T.IntegerType()),
        ("kafka_offset", T.LongType()),
        ("kafka_ts", T.TimestampType()),
        ("value", T.StringType()),
        ("reason", T.StringType()),
    ]
)

# A committed position of a consumer group on one topic partition.
CONSUMER_OFFSET = _struct(
    [
        ("group_id", T.StringType()),
        ("topic", T.StringType()),
        ("kafka_partition", T.IntegerType()),
        ("committed_offset", T.LongType()),
        ("committed_at", T.TimestampType()),
        ("metadata", T.StringType()),
    ]
)

# What one micro-batch of the topic load read.
LOAD_METRICS = _struct(
    [
        ("batch_id", T.LongType()),
        ("records", T.LongType()),
        ("bad_records", T.LongType()),
        ("newest_kafka_ts", T.TimestampType()),
        ("max_lag_ms", T.LongType()),
    ]
)

# Records judged by the event-time watermark: those on time, and those behind it
# with how late they were. Partitions are 64-bit, as some topics number them so.
RAW_WITH_EVENT_TIME = _struct(
    [("kafka_partition", T.LongType()), ("kafka_offset", T.LongType())]
    + [(f.name, f.dataType) for f in RAW.fields]
    + [("event_time", T.TimestampType())]
)
LATE_RECORD = _struct(
    [
        ("kafka_partition", T.LongType()),
        ("kafka_offset", T.LongType()),
        ("source_host", T.StringType()),
        ("event_time", T.TimestampType()),
        ("watermark", T.TimestampType()),
        ("late_ms", T.LongType()),
    ]
)
