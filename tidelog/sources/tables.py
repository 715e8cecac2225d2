"""Tables of the lakehouse, read in batch or as a stream of appends.

A table is addressed by location (a Parquet file or folder, including a
folder written by a streaming sink, whose commit log is honoured) or by a
catalog name.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, partitions: int | None = None) -> DataFrame:
    """A table by catalog name or by location. ``partitions`` spreads its rows
    evenly over that many partitions: for tables that lie in one or two row
    groups, whose lines would otherwise be parsed in as many tasks."""
    if "/" not in location and ":" not in location:
        df = spark.read.table(location)
    else:
        df = spark.read.parquet(location)
    return df.repartition(partitions) if partitions else df


def read_stream(
    spark: SparkSession,
    location: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """A table read as a stream: its current contents, then every later
    append, each file once. Progress is kept by the reading query's
    checkpoint. A location may be a single Parquet file (read through its
    folder with a name filter) or a folder. ``partitions`` spreads every
    micro-batch, as in ``read_table``."""
    if "/" not in location and ":" not in location:
        return spark.readStream.table(location)
    if schema is None:
        schema = spark.read.parquet(location).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if location.endswith(".parquet") and _is_file(spark, location):
        folder, name = posixpath.split(location)
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(location)
    if partitions:
        stream = stream.repartition(partitions)
    return stream


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
