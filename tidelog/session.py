"""Where jobs keep their state: folders under the session's checkpoint dir.

Streaming checkpoints, sink tables and lineage cuts must live on storage
every executor and the driver share. The session's ``spark.checkpoint.dir``
names that place on a cluster, so everything here is derived from it and
nothing falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


class NoSharedFolder(RuntimeError):
    pass


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise NoSharedFolder(
            "set spark.checkpoint.dir to a folder shared by the driver and executors"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/tidelog/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "lineage") -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it
    back, so iterative jobs keep a short plan and a lost executor never
    forces a recomputation from the start. Unlike an RDD checkpoint of an
    uncached plan, the plan runs once."""
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def apply_recommended(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


@functools.lru_cache(maxsize=1)
def _path_class(jvm):
    """Looked up once: the JVM searches all its jars for every part of the name."""
    return jvm.org.apache.hadoop.fs.Path


def _storage(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it names it."""
    hpath = _path_class(spark.sparkContext._jvm)(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _storage(spark, path)
    return fs.exists(hpath)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _storage(spark, path)
    fs.mkdirs(hpath)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; ``target`` must not exist."""
    fs, from_path = _storage(spark, source)
    if not fs.rename(from_path, _storage(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, hpath = _storage(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def list_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """The data files under a folder, by their path in it, with their sizes."""
    fs, hpath = _storage(spark, folder)
    if not fs.exists(hpath):
        return {}
    root, found, files = fs.makeQualified(hpath).toString() + "/", {}, fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found[status.getPath().toString().removeprefix(root)] = status.getLen()
    return found


def write_aside(spark: SparkSession, path: str, text: str) -> str:
    """Write the text of a small file beside its place, hidden from readers.
    Gives the path for ``put_in_place``."""
    aside = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    fs, hpath = _storage(spark, aside)
    stream = fs.create(hpath, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    return aside


def put_in_place(spark: SparkSession, aside: str, path: str) -> None:
    fs, hpath = _storage(spark, path)
    if fs.exists(hpath) or not fs.rename(_storage(spark, aside)[1], hpath):
        raise FileExistsError(path)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that is there whole or not at all."""
    put_in_place(spark, write_aside(spark, path, text), path)


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None if there is no such file."""
    fs, hpath = _storage(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
