"""Rebuilding both layers of the lake from the topic."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidelog.sources.topic import records_stream
from tidelog.streaming.catalog import free_name, reset_raw_table
from tidelog.streaming.ingest import start_ingest
from tidelog.streaming.lake import Generation, RawStore
from tidelog.streaming.refine import start_order_events
from tidelog.streaming.runner import finish


def rebuild_lake(
    spark: SparkSession, topic_location: str, store: RawStore, raw_name: str, events_name: str, *,
    file_format: str = "parquet", partitions: int | None = None,
) -> Generation:
    """Load the topic from its first offset into a new raw table and refine that
    into a new order-event table, each under its name.

    Both tables and all checkpoints lie in a new generation. What the names stood
    for before is gone from the catalog, its files are left to the storage's
    retention, and other tables stay. So a rebuild that stopped anywhere is
    repeated by running it again."""
    free_name(spark, events_name)
    generation = reset_raw_table(spark, raw_name, store, file_format)
    topic = records_stream(spark, topic_location, "earliest", partitions)
    start_ingest(topic, generation, available_now=True, raw_table_name=raw_name).await_termination()
    finish(start_order_events(generation.stream(spark), f"{generation.path}/order_events", generation.reader_checkpoint("order_events"),
                              table_name=events_name, available_now=True, file_format=file_format))
    return generation
