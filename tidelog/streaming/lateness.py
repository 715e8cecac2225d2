"""Splitting a stream by lateness: records behind the event-time watermark go to
a side table, with how late they were, instead of being lost.

The watermark of a micro-batch is the newest event time of all earlier ones less
the tolerated delay. It is noted for each micro-batch before its rows are stored,
so a repeated one is judged as before. Both tables are written as loads: a row is
in one of them, once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions.envelope import raw_columns
from tidelog.operators.rows import good_records
from tidelog.schemas import LATE_RECORD, RAW_WITH_EVENT_TIME
from tidelog.session import make_folder, read_note, write_note
from tidelog.streaming.lake import committed_loads, loaded_rows, publish
from tidelog.streaming.runner import DEFAULT_TRIGGER, CheckpointMismatch, checkpoint_started
from tidelog.streaming.state import with_event_time


class LateSplit:
    """The two tables and the job that fills them, in one folder."""

    def __init__(self, folder: str):
        self.on_time, self.late, self.marks, self.checkpoint = (f"{folder}/{n}" for n in ("on_time", "late", "watermarks", "checkpoint"))

    def start(self, decoded: DataFrame, *, delay_ms: int = 5000, trigger: str = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
        """Split the decodable records that have a collection time; the others
        can't be judged and give no row."""
        spark = decoded.sparkSession
        if (committed_loads(spark, self.on_time) or committed_loads(spark, self.late)) and not checkpoint_started(spark, self.checkpoint):
            raise CheckpointMismatch(f"{self.on_time} or {self.late} has rows but checkpoint {self.checkpoint} is new; reset all")
        make_folder(spark, self.marks)
        timed = with_event_time(good_records(decoded)).where(F.col("event_time").isNotNull())
        timed = timed.select(F.col("kafka_partition").cast("long"), "kafka_offset", *raw_columns(), "event_time")

        def split(batch: DataFrame, batch_id: int) -> None:
            spark, load = batch.sparkSession, f"{batch_id:012d}"
            batch.persist()
            try:
                newest = json.loads(read_note(spark, f"{self.marks}/{batch_id - 1:012d}") or "null")
                if read_note(spark, f"{self.marks}/{load}") is None:
                    seen = batch.agg(F.max(F.unix_millis("event_time"))).first()[0]
                    write_note(spark, f"{self.marks}/{load}", json.dumps(max((t for t in (newest, seen) if t is not None), default=None)))
                mark = F.lit(None if newest is None else newest - delay_ms).cast("long")
                behind = mark - F.unix_millis("event_time")
                judged = batch.withColumn("late_ms", F.when(behind > 0, behind))
                publish(judged.where("late_ms IS NULL").select(*RAW_WITH_EVENT_TIME.names), self.on_time, load)
                late = judged.where("late_ms IS NOT NULL").withColumn("watermark", F.timestamp_millis(mark))
                publish(late.select(*LATE_RECORD.names), self.late, load)
            finally:
                batch.unpersist()

        writer = timed.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(split)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()

    def late_records(self, spark: SparkSession) -> DataFrame:
        return loaded_rows(spark, self.late, LATE_RECORD)

    def on_time_records(self, spark: SparkSession) -> DataFrame:
        return loaded_rows(spark, self.on_time, RAW_WITH_EVENT_TIME)
