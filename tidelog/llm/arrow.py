"""Small helpers for functions that run on Arrow batches inside tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def returning_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, after which free memory goes back to the system. Python workers
    outlive their tasks and would keep what the largest batch took."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
            if trim:
                trim(0)

    return task


def map_column(
    rows: DataFrame, column: str, prepare: Callable[[], Callable[[pa.Array], list]], result: str, keep: bool = True,
    finish: Callable[[], None] | None = None,
) -> DataFrame:
    """``rows`` with the ``result`` columns (DDL) that a function makes of one
    column's Arrow batches. ``prepare`` gives that function, once for each
    task, and ``finish`` runs when the task has no more rows. Other columns stay
    as they are, whatever their names and types, and the column itself stays if
    ``keep``; only those with a result's name go."""
    results = T.StructType.fromDDL(result)
    taken = {c.lower() for c in results.names}
    stays = keep and column.lower() not in taken
    others = [c for c in rows.columns if c.lower() not in taken | {column.lower()}]
    row = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    packed = rows.select(F.col(f"`{column}`").alias("value"), row.alias("row"))
    front = ["row", "value"] if stays else ["row"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([*[batch[c] for c in front], *function(batch["value"])], [*front, *results.names])
        if finish:
            finish()

    # ``value`` could also be the name of a result.
    mapped = packed.mapInArrow(returning_memory(run), T.StructType([*[packed.schema[c] for c in front], *results])).toDF(*front, *[f"r{i}" for i in range(len(results))])
    kept = {c: F.col(f"row.c{i}") for i, c in enumerate(others)} | ({column: F.col("value")} if stays else {})
    by_name = {c.lower(): kept[c].alias(c) for c in kept}
    return mapped.select(*[by_name[c.lower()] for c in rows.columns if c.lower() in by_name],
                         *[F.col(f"r{i}").alias(c) for i, c in enumerate(results.names)])


def texts(column: pa.Array) -> list[str]:
    """The column's texts; null counts as empty."""
    return pc.fill_null(column, "").to_pylist()


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column end to end, and the offset of
    every row in them (one more than there are rows). Null counts as empty."""
    column = pc.fill_null(column.cast(pa.binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def portions(texts_: list[str], limit: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in runs of about ``limit`` characters."""
    run, size = [], 0
    for text in texts_:
        run.append(text)
        size += len(text)
        if size >= limit:
            yield run
            run, size = [], 0
    if run:
        yield run


def pieces(data: np.ndarray, offsets: np.ndarray, limit: int, overlap: int) -> Iterator[tuple]:
    """The rows' bytes in portions of about ``limit`` bytes, so that memory
    doesn't depend on the batch. A longer row is cut; its parts share
    ``overlap`` bytes. Gives ``(bytes, ends, row, begin)``: for each part its
    end in the portion, the row it is from and where in that row it begins."""
    parts, size = [], 0
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        for begin in range(a, max(b - overlap, a + 1), limit):
            end = min(b, begin + limit + overlap)
            parts.append((begin, end, row, begin - a))
            size += end - begin
            if size >= limit:
                yield _portion(data, parts)
                parts, size = [], 0
    if parts:
        yield _portion(data, parts)


def _portion(data: np.ndarray, parts: list[tuple]) -> tuple:
    begin, end, row, offset = map(np.array, zip(*parts))
    return np.concatenate([data[a:b] for a, b, *_ in parts]), np.cumsum(end - begin), row, offset


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys, from batches that are sorted by them.
    Key columns hold no nulls."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        cut = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        if held and any(held[-1][k][-1].as_py() != c[0] for k, c in zip(keys, columns)):
            yield pa.Table.from_batches(held)
            held = []
        bounds = [0, *cut.tolist(), len(batch)]
        for a, b in zip(bounds, bounds[1:]):
            held.append(batch.slice(a, b - a))
            if b < len(batch):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 with links a-b: the smallest node of each one's
    connected component."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label
