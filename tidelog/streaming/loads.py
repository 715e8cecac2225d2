"""Variants of the raw-table load: a landing folder of message files, and a
named SQL source inserted into a table of another namespace."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions import envelope
from tidelog.schemas import ENVELOPE_KEYS, RAW, RAW_COLUMNS
from tidelog.streaming.ingest import IngestQuery, start_ingest
from tidelog.streaming.lake import Generation
from tidelog.streaming.runner import DEFAULT_TRIGGER, start_file_sink
from tidelog.operators.rows import good_records


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder of JSON-lines message files as a stream of new
    files, one record per line, in the topic record layout. Each file is
    read once; the reading query's checkpoint remembers which."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(folder)
    return lines.select(
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("long").alias("kafka_offset"),
        F.lit(None).cast("timestamp").alias("kafka_ts"),
        F.lit(None).cast("string").alias("msg_key"),
        F.col("value"),
    )


def ingest_landing_folder(
    spark: SparkSession,
    folder: str,
    generation: Generation,
    *,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> IngestQuery:
    """Load a landing folder into the raw table; empty or undecodable lines
    go to the quarantine."""
    return start_ingest(
        landing_stream(spark, folder), generation, trigger=trigger, available_now=available_now
    )


def declare_topic_source(topic: DataFrame, name: str) -> str:
    """Declare the decoded topic as a named SQL source in the global
    temporary namespace: the nine upper-case envelope columns of every
    decodable record. Returns the qualified name."""
    decoded = good_records(envelope.decode(topic, "value")).select(*ENVELOPE_KEYS)
    decoded.createOrReplaceGlobalTempView(name)
    return f"global_temp.{name}"


def create_raw_table(spark: SparkSession, qualified: str, location: str) -> None:
    """Create the raw table (and its namespace) if absent; never drop it.
    The namespace lives beside the table's location, on the same storage,
    not in the session's default warehouse."""
    db = qualified.rsplit(".", 1)[0]
    db_location = f"{posixpath.dirname(location.rstrip('/'))}/{db.replace('.', '_')}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{db_location}'")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING parquet LOCATION '{location}'")


def insert_select_sql(source: str) -> str:
    """The load as one SQL statement's query: envelope keys renamed into
    the raw table's columns and order."""
    cols = ",\n  ".join(f"`{key}` AS `{name}`" for name, key in RAW_COLUMNS)
    return f"SELECT\n  {cols}\nFROM {source}"


def named_source_insert(
    spark: SparkSession,
    topic: DataFrame,
    source_name: str,
    target_table: str,
    target_location: str,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Declare the topic under ``source_name`` and load ``target_table`` (in
    another namespace) from it with one SQL query, continuously."""
    source = declare_topic_source(topic, source_name)
    create_raw_table(spark, target_table, target_location)
    rows = spark.sql(insert_select_sql(source))
    return start_file_sink(rows, target_location, checkpoint, trigger=trigger,
                           available_now=available_now, table_name=target_table)
