"""Near-duplicate vectors by a subspace pigeonhole join.

Vectors of length one are rotated and cut into blocks of components. If
two are within a squared distance, then in at least one block they are within
the block's share of it, in proportion to its components. Each block is
therefore joined alone, as a range join: a vector lies in one cell of the
block's leading component and visits the next cell if its radius reaches it.
Pairs within a block's budget are verified with their exact cosine. A pair that
fits in several blocks counts in the first.

There are two blocks at most, however long the vectors are. Each block copies and
compares every vector once more, while twice as many blocks narrow the cells only
by the root of two.

The rotation is that of the principal components of a bounded sample, dealt to
the blocks in turn, so each one leads with a direction in which vectors differ.
It only steers the work: the join is complete for any rotation. Equal vectors
are joined as one. A cell is cut into parts of bounded size, and every two parts
are compared in a tile, each pair of vectors once. Pairs leave a tile as counts and
as at most one link for each vector.

Vectors with different numbers of components are never compared: each number has
blocks of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.arrow import map_column, returning_memory, smallest_linked, sorted_groups
from tidelog.llm.vectors import by_size, matrix, one_for_each_id, usable_vectors
from tidelog.operators.components import component_labels
from tidelog.session import cut_lineage

SAMPLE = 5_000  # vectors that the rotation is fitted on
BLOCK = 16  # components up to which vectors aren't cut
TILE = 32_768  # vectors in a part of a cell
_STRIP = 64  # rows of a tile at a time
_CHECKED = 20_000  # pairs checked at a time
_PAIRS = 1_000_000  # links of a tile held at a time
_SIZE = 1 << 32  # a block is numbered by its vectors' size, times this, and its place
_SLACK = 1 + 1e-9  # for rounding


def block_count(size: int) -> int:
    """The number of subspaces for vectors of so many components."""
    return 1 if size <= BLOCK else 2


def rotation(sample: np.ndarray) -> np.ndarray:
    """An orthogonal matrix: principal components, dealt to blocks in turn."""
    size = sample.shape[1]
    _, axes = np.linalg.eigh(sample.T @ sample)
    return axes[:, ::-1][:, np.argsort(np.arange(size) % block_count(size), kind="stable")]


class _Blocks:
    """The subspaces of vectors with one number of components."""

    def __init__(self, axes: np.ndarray, cosine: float):
        self.axes = axes
        size = len(axes)
        blocks = block_count(size)
        self.starts = np.searchsorted(np.sort(np.arange(size) % blocks), np.arange(blocks))
        widths = np.diff(self.starts, append=size)
        self.budgets = (2 - 2 * cosine) * widths / size * _SLACK
        self.ends = self.starts + widths

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors at length one, in the blocks' components."""
        return vectors / np.linalg.norm(vectors, axis=1)[:, None] @ self.axes

    def leads(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's leading component in every block, in cell widths."""
        return self.rotated(vectors)[:, self.starts] / (2 * np.sqrt(self.budgets))

    def near(self, vectors: np.ndarray, nth: int, spans: list[tuple[int, int, int, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rotated vectors within the budget of a block and of none before
        it, the lower row first. A span compares rows with columns: the first and
        the end of each."""
        block = vectors[:, self.starts[nth] : self.ends[nth]]
        square, one = np.einsum("ij,ij->i", block, block).astype(np.float32), np.ones(len(block), np.float32)
        block = block.astype(np.float32)
        # One product gives a's square - 2ab + b's square, that is, squared distances.
        left, right = np.column_stack([-2 * block, square, one]), np.column_stack([block, one, square]).T
        # Rounding of the product grows with the number of its terms.
        limit = np.float32(self.budgets[nth] + 2 * np.finfo(np.float32).eps * (len(right) + 2))
        for row, last_row, column, last_column in spans:
            for at in range(row, last_row, _STRIP):
                begin = max(at, column)
                i, j = np.divmod(np.flatnonzero(left[at : min(at + _STRIP, last_row)] @ right[:, begin:last_column] <= limit), last_column - begin)
                for cut in range(0, len(i), _CHECKED):
                    a, b = i[cut : cut + _CHECKED] + at, j[cut : cut + _CHECKED] + begin
                    a, b = a[a < b], b[a < b]
                    apart = np.add.reduceat((vectors[a] - vectors[b]) ** 2, self.starts, axis=1) <= self.budgets
                    first = (apart.argmax(axis=1) == nth) & apart[:, nth]
                    yield a[first], b[first]


def _spans(low: int, high: int, parts: int, part: np.ndarray, home: np.ndarray) -> list[tuple[int, int, int, int]]:
    """The rows and columns to compare in the tile of two parts, whose rows are
    sorted by part, those at home first. Visitors of a cell meet at home
    elsewhere. A part's own pairs belong to its tile with the next part."""
    end, split = len(part), int(np.searchsorted(part, high))
    low_home, high_home = int(home[:split].sum()), split + int(home[split:].sum())
    spans = [(0, low_home, 0 if (low + 1) % parts == high else split, end), (low_home, split, split, high_home)]
    if (high + 1) % parts == low:
        spans.append((split, high_home, split, end))
    return [x for x in spans if x[0] < x[1] and x[2] < x[3]]


class _Join:
    def __init__(self, axes: dict[int, np.ndarray], cosine: float):
        self.axes, self.cosine = axes, cosine

    def blocks(self, size: int) -> _Blocks:
        """A size that the sample lacks is not rotated."""
        return _Blocks(self.axes[size] if size in self.axes else np.eye(size), self.cosine)

    def leads(self, column: pa.Array) -> list[pa.Array]:
        """For each vector, whatever its size, its leading components."""
        found = [(rows, self.blocks(size).leads(vectors)) for size, rows, vectors in by_size(column)]
        offsets = np.zeros(len(column) + 1, np.int32)
        for rows, leads in found:
            offsets[rows + 1] = leads.shape[1]
        offsets = np.cumsum(offsets, dtype=np.int32)
        flat = np.empty(offsets[-1])
        for rows, leads in found:
            flat[offsets[rows][:, None] + np.arange(leads.shape[1])] = leads
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))]

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tiles to the number of links of each vector that has any, and a link to
        the smallest id that it is connected with in the tile."""
        for tile in sorted_groups(batches, ["nth", "cell", "low", "high"]):
            spans = _spans(*(tile[c][0].as_py() for c in ("low", "high", "parts")), tile["part"].to_numpy(), tile["home"].to_numpy())
            if not spans:
                continue
            size, nth = divmod(tile["nth"][0].as_py(), _SIZE)
            blocks, given, ids, n = self.blocks(size), matrix(tile["vector"]), tile["id"].to_numpy(), tile["n"].to_numpy()
            norm, rows = np.linalg.norm(given, axis=1), np.arange(len(given))
            links, pairs, held = np.zeros(len(rows), np.int64), [], 0
            for a, b in blocks.near(blocks.rotated(given), nth, spans):
                # Rotated components are rounded, so the vectors as given decide.
                linked = np.einsum("ij,ij->i", given[a], given[b]) / (norm[a] * norm[b]) >= self.cosine
                a, b = a[linked], b[linked]
                links += (np.bincount(a, n[b], len(rows)) + np.bincount(b, n[a], len(rows))).astype(np.int64)
                pairs.append((a, b))
                held += len(a)
                if held > _PAIRS:
                    pairs, held = [(rows, smallest_linked(len(rows), *map(np.concatenate, zip(*pairs))))], 0
            if not links.any():
                continue
            group = smallest_linked(len(rows), *map(np.concatenate, zip(*pairs)))
            label = np.full(len(rows), np.iinfo(np.int64).max)
            np.minimum.at(label, group, ids)
            has = links > 0
            yield pa.RecordBatch.from_pydict({"id": ids[has], "label": label[group][has], "links": links[has]})


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding", tile: int = TILE
) -> DataFrame:
    """One row for each id: the id, ``n_links`` (other vectors whose cosine
    with it is at least ``cosine``), ``component_id`` (the smallest id that
    links lead to, its own included) and ``kept`` (whether that is its own).

    Null, zero and non-finite vectors link with nothing, and others only with
    vectors that have as many components. Rows that share an id count once, with the
    smallest of their vectors. Null ids share a row without links."""
    usable = one_for_each_id(usable_vectors(vectors, id_column, vector_column))
    classes = usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    classes = cut_lineage(classes.select("id", "n", "vector"))
    members = usable.join(classes.select("vector", F.col("id").alias("class"), "n"), "vector").select("id", "class", "n")
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    ids = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id")).distinct()
    if not len(sample):
        return ids.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    axes = {size: rotation(x / np.linalg.norm(x, axis=1)[:, None]) for size, _, x in by_size(sample["vector"])}
    join = _Join(axes, cosine)
    led = cut_lineage(map_column(classes, "vector", lambda: join.leads, "leads array<double>"))
    dealt = led.select("id", "n", "vector", F.posexplode("leads").alias("nth", "lead"))
    dealt = dealt.withColumn("nth", F.size("vector") * F.lit(_SIZE) + F.col("nth"))
    home = F.floor("lead")
    at_home, visits = F.struct(home.alias("cell"), F.lit(True).alias("home")), F.struct((home + 1).alias("cell"), F.lit(False).alias("home"))
    dealt = dealt.withColumn("in", F.explode(F.when(F.col("lead") - home < 0.5, F.array(at_home)).otherwise(F.array(at_home, visits))))
    dealt = dealt.select("id", "n", "vector", "nth", "in.*")
    sizes = dealt.groupBy("nth", "cell").agg(F.count("*").alias("size"), F.max("home").alias("lived_in")).where("size > 1 and lived_in")
    sizes = sizes.select("nth", "cell", F.greatest(F.lit(2), F.ceil(F.col("size") / tile)).cast("int").alias("parts"))
    dealt = dealt.join(sizes, ["nth", "cell"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("part != other")
    dealt = dealt.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("other")
    tiles = ["nth", "cell", "low", "high"]
    dealt = dealt.repartition(*tiles).sortWithinPartitions(*tiles, "part", F.desc("home"))
    found = dealt.mapInArrow(returning_memory(join.compare), "id long, label long, links long")
    found = cut_lineage(found)
    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "class")
    labels = component_labels(found.select(F.col("id").alias("src"), F.col("label").alias("dst"))).withColumnRenamed("node", "class")
    members = members.join(links, "class", "left").join(labels, "class", "left")
    members = members.select("id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "class").alias("component_id"))
    return ids.join(members, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )
