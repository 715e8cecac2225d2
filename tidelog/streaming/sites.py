"""One raw table from copies of a topic at several sites.

Each site has a load of its own, into a store of its own, so a site that is down
or empty holds up no other. A further stream follows all of these tables and
adds each collected line to the shared raw table once, whichever site had it
first and however late the others bring it. Which lines were added is the
stream's state, kept by its checkpoint: a micro-batch costs as much as its own
rows and never reads the raw table again. The state has one key for each line;
for more than memory holds, set ``spark.sql.streaming.stateStore.providerClass``
to Spark's RocksDB provider.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.operators.lines import LINE_IDENTITY
from tidelog.schemas import RAW_NAMES, RAW_WITH_COMMIT
from tidelog.streaming.ingest import IngestQuery, guard_load, start_ingest
from tidelog.streaming.lake import Generation, RawStore, commit_stamp, publish
from tidelog.streaming.runner import DEFAULT_TRIGGER

PLACE = ["kafka_partition", "kafka_offset"]
_SITE_ROWS = T.StructType([*[T.StructField(c, T.LongType()) for c in PLACE], *RAW_WITH_COMMIT.fields])


def start_site_load(topic: DataFrame, store: RawStore, *, trigger: str = DEFAULT_TRIGGER, available_now: bool = False) -> IngestQuery:
    """Load one site's copy of the topic into the site's store. Undecodable
    records go to the quarantine there. After ``store.reset`` the next load may
    read the copy from its start again; the shared table gets no line twice."""
    topic = topic.withColumns({c: F.col(c).cast("long") for c in PLACE})
    return start_ingest(topic, store.current(topic.sparkSession), trigger=trigger, available_now=available_now, keep=PLACE)


def _site_rows(spark: SparkSession, site: str, store: RawStore) -> DataFrame:
    """A site's rows as a stream, over resets of its store, with a key: the
    line, or the record itself if it doesn't name its line in full."""
    store.current(spark)
    rows = spark.readStream.schema(_SITE_ROWS).option("recursiveFileLookup", "true").parquet(f"{store.root}/gen-*/raw")
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in LINE_IDENTITY])
    record = F.array(F.lit("record"), F.lit(site), *[F.col(c).cast("string") for c in PLACE])
    return rows.select(F.when(complete, F.array(*LINE_IDENTITY)).otherwise(record).alias("line"), *RAW_NAMES)


def start_merged_load(
    spark: SparkSession, sites: Mapping[str, RawStore], generation: Generation, *, trigger: str = DEFAULT_TRIGGER, available_now: bool = False
) -> IngestQuery:
    """Follow the sites' tables and add each line to the raw table once. All
    columns of a row come from one record; which site's is open. A restart
    needs the same sites in the same order."""
    checkpoint = generation.loader_checkpoint("merged")
    guard_load(spark, generation, checkpoint)
    rows = reduce(DataFrame.union, [_site_rows(spark, site, store) for site, store in sites.items()])
    once = rows.dropDuplicates(["line"]).select(*RAW_NAMES, commit_stamp().alias("commit_id"))

    def load(batch: DataFrame, batch_id: int) -> None:
        publish(batch, generation.table, str(batch_id))

    writer = once.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return IngestQuery(writer.start(), generation)
