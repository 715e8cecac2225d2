"""Layout of the raw (ODS) table and the checkpoints tied to it.

A raw store is a folder of generations. Each generation holds one raw
table, its quarantine, the loader's checkpoints and the checkpoints of the
jobs that read the table. A reset starts a new, empty generation, so the
table and every checkpoint that refers to it are replaced together, and the
loader reads the topic again from the start. Old generations are left for
the retention policy of the storage; nothing is deleted here.

A table is a folder with one ``load=<id>`` folder for each load (a
micro-batch, a merge). Its files are written aside, moved in one by one, and then
named in a small file under ``_commits``: only that makes the load part of the
table. So batch readers see all rows of a load or none, also on storage that
copies files to rename them, and a load that was interrupted is finished by its
repetition. Files of earlier loads never change. A stream that tails the table
reads each file once, when it arrives.

Many small loads can be merged (``compaction``). The newest file under
``_versions`` says which merged folders stand for which loads.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.operators.merge import merge_new_lines
from tidelog.schemas import RAW_WITH_COMMIT
from tidelog.session import list_files, list_names, make_folder, move_folder, path_exists, put_in_place, read_note, write_aside

MOVERS = 32  # loads whose files are moved at the same time


def commit_stamp() -> F.Column:
    """One id per micro-batch or batch job: its time in epoch microseconds.
    Ids rise with time, and a repeated micro-batch keeps its id."""
    return F.unix_micros(F.current_timestamp())


def table_format(table: str) -> str:
    """The file format of a table in a generation, which the generation's folder
    name ends with if it isn't Parquet."""
    named = re.search(r"/gen-[^/.]*\.(\w+)(/|$)", table)
    return named[1] if named else "parquet"


def publish(rows: DataFrame, table: str, load: str, check: bool = True, partition_by: Sequence[str] = ()) -> bool:
    """Add ``rows`` to the table as the load of that name. Nothing happens if the
    table has that load or there are no rows; ``check=False`` leaves out the look
    at what was written if the caller knows that there are. Returns whether the
    load was added."""
    spark = rows.sparkSession
    if path_exists(spark, f"{table}/_commits/{load}"):
        return False
    # What a stopped run wrote whole is used, since some of it may have moved in.
    staged = f"{table}/_staged/{load}"
    whole = [name for name in sorted(list_names(spark, staged)) if path_exists(spark, f"{staged}/{name}/_SUCCESS")]
    attempt = f"{staged}/{whole[0] if whole else uuid.uuid4().hex}"
    if not whole:
        rows.write.partitionBy(*partition_by).format(table_format(table)).save(attempt)
        if check and spark.read.schema(rows.schema).format(table_format(table)).load(attempt).isEmpty():
            return False
    add_files(spark, attempt, table, load)
    return True


def add_files(spark: SparkSession, written: str, table: str, load: str) -> None:
    """Move written files into the table as one load. It counts, for batch
    readers, from the moment that its commit file is there."""
    add_loads(spark, {load: written}, table)


def add_loads(spark: SparkSession, written: dict[str, str], table: str) -> None:
    """Move the files of many loads, each written to a folder of its own, into
    the table. Files move side by side, since every step waits for the storage;
    the loads still become part of the table one after another, as given."""
    make_folder(spark, f"{table}/_commits")

    def move(load: str) -> str:
        target = f"{table}/load={load}"
        names = list_files(spark, written[load])
        for folder in {f"{target}/{name}".rpartition("/")[0] for name in names}:
            make_folder(spark, folder)
        for name in names:
            move_folder(spark, f"{written[load]}/{name}", f"{target}/{name}")
        files = list_files(spark, target)
        return write_aside(spark, f"{table}/_commits/{load}", "\n".join(json.dumps({"load": load, "file": f, "bytes": n}) for f, n in files.items()))

    with ThreadPoolExecutor(min(MOVERS, len(written) or 1)) as pool:
        for load, note in zip(written, pool.map(move, written)):
            put_in_place(spark, note, f"{table}/_commits/{load}")


def committed_loads(spark: SparkSession, table: str) -> set[str]:
    return {name for name in list_names(spark, f"{table}/_commits") if not name.startswith((".", "_"))}


def latest_version(spark: SparkSession, table: str) -> tuple[int, dict]:
    """The number of the table's newest version, with its merged folders (files
    and bytes of each) and the loads that they replace; 0 if nothing was merged."""
    names = [n for n in list_names(spark, f"{table}/_versions") if n.isdigit()]
    if not names:
        return 0, {"merged": {}, "replaced": []}
    return int(max(names)), json.loads(read_note(spark, f"{table}/_versions/{max(names)}"))


def live_folders(spark: SparkSession, table: str) -> list[str]:
    """The folders that hold the table's rows. The version is read first: what a
    merge replaces meanwhile is still there."""
    _, version = latest_version(spark, table)
    loads = committed_loads(spark, table) - set(version["replaced"])
    return [f"{table}/_merged/{name}" for name in sorted(version["merged"])] + [f"{table}/load={name}" for name in sorted(loads)]


def loaded_rows(spark: SparkSession, table: str, schema: T.StructType, partitioned: bool = False) -> DataFrame:
    """The rows of all loads; none for a table without loads. ``partitioned``
    tables keep columns in the names of folders."""
    folders = live_folders(spark, table)
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    reader = reader.option("basePath", table) if partitioned else reader.option("recursiveFileLookup", "true")
    return reader.format(table_format(table)).load(folders).select(*[F.col(f"`{c}`") for c in schema.names])


@dataclass(frozen=True)
class Generation:
    path: str

    @property
    def table(self) -> str:
        return f"{self.path}/raw"

    @property
    def quarantine(self) -> str:
        return f"{self.path}/quarantine"

    def rows(self, spark: SparkSession) -> DataFrame:
        """The raw table as it stands."""
        return loaded_rows(spark, self.table, RAW_WITH_COMMIT)

    def stream(self, spark: SparkSession) -> DataFrame:
        """The raw table's rows and then each later load, as a stream. It can
        start before the first load."""
        return (spark.readStream.schema(RAW_WITH_COMMIT)
                .option("recursiveFileLookup", "true").format(table_format(self.table)).load(self.table))

    def has_stream_loads(self, spark: SparkSession) -> bool:
        """Whether a topic load added rows; its loads are named by commit id."""
        return any(name.isdigit() for name in committed_loads(spark, self.table))

    @property
    def metrics(self) -> str:
        """What each micro-batch of the topic load read."""
        return f"{self.path}/load_metrics"

    @property
    def offsets(self) -> str:
        """Offsets the loader committed after each load."""
        return f"{self.path}/loader_offsets"

    def loader_checkpoint(self, name: str = "raw") -> str:
        return f"{self.path}/checkpoints/loader/{name}"

    def reader_checkpoint(self, name: str) -> str:
        return f"{self.path}/checkpoints/readers/{name}"


@dataclass(frozen=True)
class RawStore:
    root: str

    def generations(self, spark: SparkSession) -> list[str]:
        return sorted(n for n in list_names(spark, self.root) if n.startswith("gen-"))

    def current(self, spark: SparkSession) -> Generation:
        """The newest generation; the first one is created on demand."""
        gens = self.generations(spark)
        if not gens:
            return self.reset(spark)
        return Generation(f"{self.root}/{gens[-1]}")

    def reset(self, spark: SparkSession, file_format: str = "parquet") -> Generation:
        """Start a new empty generation: an empty raw table with no loader
        or reader checkpoints."""
        name = f"gen-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}" + ("" if file_format == "parquet" else f".{file_format}")
        gen = Generation(f"{self.root}/{name}")
        make_folder(spark, gen.table)
        return gen

    def reset_with(self, rows: DataFrame) -> Generation:
        """Start a new generation whose raw table holds ``rows`` (raw-table
        columns with their commit ids) as its first load."""
        gen = self.reset(rows.sparkSession)
        publish(rows.select(*RAW_WITH_COMMIT.names), gen.table, "first")
        return gen


def merge_into(generation: Generation, candidates: DataFrame) -> bool:
    """Add the candidates (the nine raw columns) whose line the raw table does
    not hold yet, as one load. Merging them again adds nothing, apart from lines
    without a complete identity, which are always new. Returns whether rows were
    added."""
    spark = candidates.sparkSession
    new = merge_new_lines(generation.rows(spark).select(*candidates.columns), candidates)
    return publish(new.withColumn("commit_id", commit_stamp()), generation.table, f"merge-{uuid.uuid4().hex}")
