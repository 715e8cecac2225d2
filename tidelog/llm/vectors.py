"""Vectors in double precision: which take part, and how tasks read them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)``, components in their own type, of the rows that can be compared: not null, not zero,
    no null or non-finite component. Vectors may differ in their number of
    components."""
    vector = F.col(f"`{vector_column}`")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.select(F.col(f"`{id_column}`").cast("long").alias("id"), vector.alias("vector")).where("id is not null")
    return rows.where(finite & F.exists("vector", lambda x: x != 0))


def one_for_each_id(vectors: DataFrame) -> DataFrame:
    """``(id, vector)`` with one row for each id, the smallest of its vectors."""
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length as the rows of a matrix, in
    double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def by_size(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each number of components in a column of vectors: the rows that
    have it, and their matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield size, rows, matrix(column if len(rows) == len(column) else column.take(pa.array(rows)))
