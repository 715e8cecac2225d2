"""Approximate nearest neighbours by counting collisions of projections.

Every vector is projected on many random lines, and each line keeps its
projections as a sorted array. A query looks at the stretch of each array
around its own projection and counts in how many of them a vector turns up.
Near vectors collide often. If too few collide often enough, all stretches are
widened, which acts as hashing anew with wider buckets, and the rest stays as it
is. Vectors above the threshold are verified with their exact product.

The largest product is the smallest distance once each vector has one more
component that brings all to the same length.

One long vector would make that component outweigh the others. The index is
therefore cut into ranges of vector length, and each block is padded to its own
longest vector only. Large ranges are cut further by a hash of the id. Queries meet every block,
whose index is built once for many of them, and a block returns only its best few for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.arrow import sorted_groups
from tidelog.llm.vectors import matrix, one_for_each_id, usable_vectors

RANGE = 1.1  # longest by shortest vector of a range
_MOST = 10_000  # ranges on either side of length one
LINES = 112  # projections of each vector
BLOCK = 8_192  # vectors in a block of the index, on average
BATCH = 16_384  # queries, on average, for which a block's index is built once
STRIP = 1_024  # queries whose stretches are held at a time
VERIFIED = 16.6  # vectors verified at least, as a multiple of the square root of a block's vectors
OFTEN = 0.55  # share of the lines on which those must collide with the query
WIDTHS = (1.0, 1.4, 2.0, 3.0, 6.0)  # half the stretch, in units of the longest vector


class CollisionIndex:
    """One block: ``vectors`` as rows, ``longest`` the length that all get."""

    def __init__(self, vectors: np.ndarray, longest: float, lines: int = LINES, seed: int = 0):
        self.vectors = vectors
        extra = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, lines))
        projected = np.column_stack([vectors, extra]) @ self.lines
        order = np.argsort(projected, axis=0, kind="stable")
        self.sorted = np.take_along_axis(projected, order, 0).T.copy()
        self.rank = np.empty((lines, len(vectors)), np.uint16)
        np.put_along_axis(self.rank.T, order, np.arange(len(vectors), dtype=np.uint16)[:, None], 0)
        self.longest = longest

    def _stretches(self, at: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
        """For each line and query, the first rank and the length of the
        stretch around the query's projections ``at``."""
        reach = width * self.longest
        low = np.array([np.searchsorted(s, x) for s, x in zip(self.sorted, at.T - reach)], np.uint16)
        return low, np.array([np.searchsorted(s, x, "right") for s, x in zip(self.sorted, at.T + reach)], np.uint16) - low

    def nearest(self, queries: np.ndarray, k: int, verified: float = VERIFIED) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the rows and products of the ``k`` best verified
        vectors, best first and ties in order of their rows."""
        n, lines = len(self.vectors), len(self.sorted)
        wanted = min(n, math.ceil(verified * math.sqrt(n)) + k)
        at = queries @ self.lines[:-1] * (self.longest / np.linalg.norm(queries, axis=1))[:, None]
        low, size = self._stretches(at, WIDTHS[0])
        for i, query in enumerate(queries):
            for width in WIDTHS:
                a, b = (low[:, i], size[:, i]) if width == WIDTHS[0] else (x[:, 0] for x in self._stretches(at[i : i + 1], width))
                count = np.zeros(n, np.uint8)
                for rank, first, length in zip(self.rank, a, b):
                    count += (rank - first) < length
                as_often = np.bincount(count, minlength=lines + 1)[::-1].cumsum()[::-1]
                threshold = np.flatnonzero(as_often >= wanted)[-1]
                if threshold >= OFTEN * lines:
                    break
            found = np.flatnonzero(count >= threshold)
            product = self.vectors[found] @ query
            if len(found) > k:
                best = product >= np.partition(product, len(found) - k)[len(found) - k]
                found, product = found[best], product[best]
            best = np.argsort(-product, kind="stable")[:k]
            yield found[best], product[best]


def _range(vector: str) -> Column:
    """A number for the components and the range of length of a vector."""
    square = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    nth = F.coalesce(F.round(F.log(square) / (2 * math.log(RANGE))), F.lit(-float(_MOST)))
    nth = F.greatest(F.least(nth, F.lit(float(_MOST))), F.lit(-float(_MOST))).cast("long")
    return F.size(vector).cast("long") * (2 * _MOST + 1) + nth + _MOST


def place_ranges(counts: dict[int, int], block: int) -> tuple[dict[int, list[int]], dict[int, list[int]]]:
    """From the vectors in each range: its first block and number of blocks,
    and for each number of components the first and last block. Neighbouring
    ranges share a block if it is so small that queries verify all of it."""
    ranges, sizes, blocks, held = {}, {}, 0, 0
    for key, n in sorted(counts.items()):
        size = key // (2 * _MOST + 1)
        if size in sizes and held + n <= min(VERIFIED**2, block):
            ranges[key], held = [blocks - 1, 1], held + n
        else:
            ranges[key], held = [blocks, -(-n // block)], n
            blocks += ranges[key][1]
        sizes[size] = [sizes.get(size, ranges[key])[0], blocks - 1]
    return ranges, sizes


def _lookup(table: dict[int, list[int]], key: Column) -> Column:
    entries = ({-1: [0, 0]} | table).items()
    return F.create_map(*[x for k, v in entries for x in (F.lit(k).cast("long"), F.lit(v).cast("array<long>"))])[key.cast("long")]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", block: int = BLOCK
) -> DataFrame:
    """For each of ``queries`` its ``k`` nearest found among ``vectors``, by
    largest inner product: ``query_id``, ``rank`` from 1, the vector's id and
    ``score``. Ties go to the smaller id. A query's own id is no candidate.

    Both tables have the same two columns; other columns play no part. Rows
    that share an id count once, with the smallest of their vectors. Null,
    zero and non-finite vectors are left out.
    Only vectors with as many components as the query are candidates. Fewer candidates than ``k``
    are all returned."""
    if block > 1 << 15:  # blocks vary a little in size, and ranks have 16 bits
        raise ValueError("a block may have 32768 vectors on average at most")
    index, asked = (one_for_each_id(usable_vectors(x, id_column, vector_column)) for x in (vectors, queries))
    index = index.withColumn("range", _range("vector"))
    ranges, sizes = place_ranges({r["range"]: r["count"] for r in index.groupBy("range").count().collect()}, block)
    batches = max(1, -(-asked.count() // BATCH))
    index = index.withColumn("at", _lookup(ranges, F.col("range")))
    index = index.select("id", "vector", (F.col("at")[0] + F.pmod(F.xxhash64("id"), F.col("at")[1])).alias("block"))
    index = index.withColumn("batch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(batches - 1).cast("long"))))
    asked = asked.withColumn("at", _lookup(sizes, F.size("vector"))).where("at is not null")
    asked = asked.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(batches)).alias("batch"), F.explode(F.sequence(F.col("at")[0], F.col("at")[1])).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's vectors, then the queries that it answers."""
        held = index = ids = None
        for group in sorted_groups(batches, [*keys, "asks"]):
            place = [group[c][0].as_py() for c in keys]
            if not group["asks"][0].as_py():
                rows = matrix(group["vector"])
                held, ids, index = place, group["id"].to_numpy(), CollisionIndex(rows, float(np.linalg.norm(rows, axis=1).max()))
            elif place == held:
                for at in range(0, len(group), STRIP):
                    strip = group.slice(at, STRIP)
                    found, scores = zip(*index.nearest(matrix(strip["vector"]), k + 1))
                    query = np.repeat(strip["id"].to_numpy(), [len(x) for x in found])
                    yield pa.RecordBatch.from_pydict({"query_id": query, "id": ids[np.concatenate(found)], "score": np.concatenate(scores)})

    keys = ["block", "batch"]
    columns = ["id", "vector", *keys]
    both = index.select(*columns, F.lit(False).alias("asks")).union(asked.select(*columns, F.lit(True).alias("asks")))
    met = both.repartition(*keys).sortWithinPartitions(*keys, "asks", "id")
    found = met.mapInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.where("query_id != id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
