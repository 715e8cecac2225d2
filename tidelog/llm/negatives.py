"""Hard negatives for contrastive training: for an anchor and one of its
positives, rows of other labels that score almost as high as the positive.

Vectors are rounded down to whole numbers, so scores are exact and reruns agree.
Scores come from matrix products in single precision, which are exact only up to
24 bits. So they are taken in a residue number system: the factors modulo each of
a few small primes are multiplied on their own, and the Chinese remainder theorem
gives the signed score. Two primes do for vectors of length one.

Rows lie in tiles of about ``TILE``, and anchors visit every tile in blocks. The
first visit finds the positives, the second picks from the window of scores that
each positive opens. A visit brings back at most the wanted number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.arrow import sorted_groups
from tidelog.llm.vectors import by_size
from tidelog.session import cut_lineage

# The largest primes below 1024: 64 products of halves of them fit 24 bits.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
DEPTH = 64  # components multiplied before a sum is reduced again
TILE = 16384
ASKS = 256  # anchors of a block
FARTHEST = 2.0**31  # a vector may be this long, so that scores fit 62 bits


def residues(x: np.ndarray, primes: int) -> np.ndarray:
    """Whole numbers of any size modulo each prime, from minus half of it to half
    of it."""
    return np.stack([(r - p * np.round(r / p)).astype(np.float32) for p in PRIMES[:primes] for r in [np.fmod(x, p)]])


def primes_for(longest: float) -> int:
    """How many primes tell apart all scores of up to ``longest``."""
    product = 1
    for count, p in enumerate(PRIMES, 1):
        product *= p
        if product > 4 * longest + 4:
            return count
    raise ValueError(f"scores of {longest} are too large")


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of ``a``'s and ``b``'s rows, given as residues."""
    total, weight = np.zeros((a.shape[1], b.shape[1]), np.int64), 1
    fraction = np.zeros(total.shape)
    for i, p in enumerate(PRIMES[: len(a)]):
        rest = np.zeros(total.shape, np.float32)
        for k in range(0, a.shape[2], DEPTH):
            rest += np.fmod(a[i, :, k : k + DEPTH] @ b[i, :, k : k + DEPTH].T, p)
            rest -= p * np.round(rest / p)
        # The next digit in mixed radix: what is missing modulo p, in units of weight.
        digit = (rest.astype(np.int64) - total % p) * pow(weight, -1, p) % p
        total += digit * np.int64(weight)
        weight *= p
        fraction = (fraction + digit) / p
    # ``total`` is below the product of all primes; its upper half is negative. The
    # seven-prime product has 70 bits, but differences wrap around to the right value.
    wrapped = (weight + 2**63) % 2**64 - 2**63
    return np.where(fraction > 0.5, total - np.int64(wrapped), total)


def first(scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` largest scores, largest first, ties in order."""
    places = np.arange(len(scores))
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        places = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
    return places[np.argsort(-scores[places], kind="stable")]


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, label_column: str, scale: float) -> DataFrame:
    """``(id, label, vector)`` of the rows that take part, components times
    ``scale`` rounded down. Of rows with one id, the one that sorts first counts."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{label_column}`").cast("string").alias("label"),
                       F.col(f"`{vector_column}`").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull()).where(finite)
    # floor() gives 64-bit whole numbers; larger components are whole already.
    rounded = F.transform("vector", lambda x: F.when(F.abs(x * scale) < 2.0**53, F.floor(x * scale).cast("double")).otherwise(x * scale))
    rows = rows.withColumn("vector", rounded)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = rows.withColumn("vector", F.when(length <= FARTHEST**2, F.col("vector")).otherwise(
        F.raise_error(F.concat(F.lit("vector too long for exact scores: "), F.col("id").cast("string"))).cast("array<double>")))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def _visit(rows: DataFrame, tiles: int, anchors: DataFrame, pick: Callable, result: str) -> DataFrame:
    """What ``pick`` finds for the anchors in every tile. It gets an anchor and, in
    order of id, the tile's ids, their scores and whether they have its label."""
    asks = [c for c in anchors.columns if c not in ("id", "label", "vector")]
    held = rows.select(F.pmod(F.xxhash64("id"), F.lit(tiles)).alias("tile"), F.lit(-1).cast("long").alias("block"), "id", "label", "vector",
                       *[F.lit(None).cast(anchors.schema[c].dataType).alias(c) for c in asks])
    blocks = max(1, -(-anchors.count() // ASKS))
    asking = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))).alias("tile"),
                            F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "label", "vector", *asks)
    together = held.unionByName(asking).repartition("tile").sortWithinPartitions("tile", "block", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, parts = None, {}
        for group in sorted_groups(batches, ["tile", "block"]):
            labels = group["label"].combine_chunks()
            if group["block"][0].as_py() < 0:
                tile, names, ids = group["tile"][0].as_py(), pc.unique(labels), group["id"].to_numpy()
                codes = pc.index_in(labels, names).to_numpy()
                parts = {size: (ids[places], codes[places], x, {}) for size, places, x in by_size(group["vector"])}
                continue
            if group["tile"][0].as_py() != tile:
                continue  # a tile without rows
            found = []
            for begin in range(0, len(group), ASKS):
                block = group.slice(begin, ASKS)
                own = pc.fill_null(pc.index_in(labels.slice(begin, ASKS), names), -1).to_numpy()
                for size, places, a in by_size(block["vector"]):
                    if size not in parts:
                        continue
                    ids, codes, b, ready = parts[size]
                    count = primes_for(np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max())
                    if count not in ready:
                        ready[count] = residues(b, count)
                    for place, scores in zip(places.tolist(), exact_products(residues(a, count), ready[count])):
                        anchor = {c: block[c][place].as_py() for c in ["id", *asks]}
                        found += pick(anchor, ids, scores, codes == own[place])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], [c.split()[0] for c in result.split(", ")])

    return together.mapInArrow(run, result)


def _best(found: DataFrame, by: list[str], score: str, row: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest scores for each ``by``, ranked from 1."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), row))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchor: Column, id_column: str, vector_column: str, label_column: str,
    *, scale: float = 256.0, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100),
) -> DataFrame:
    """For each row where ``anchor`` (a condition on ``id``) holds and each of its
    first ``positives`` other rows with the same label: the first ``negatives``
    rows of other labels whose score lies within ``window``, in percent of the
    positive's. Higher scores come first, then smaller ids.

    Rows with a null id or label, or a vector that is null or holds a null or
    non-finite component, take no part. Repeated rows count once. Vectors are
    compared with those of as many components. Anchors without a positive, and
    positives without a negative in the window, give no row."""
    low, high = window
    rows = cut_lineage(whole_vectors(rows, id_column, vector_column, label_column, scale), "whole-vectors")
    tiles = max(1, -(-rows.count() // TILE))
    anchors = rows.where(anchor)

    def near(ask: dict, ids: np.ndarray, scores: np.ndarray, same: np.ndarray) -> list[tuple]:
        places = np.flatnonzero(same & (ids != ask["id"]))
        places = places[first(scores[places], positives)]
        return list(zip([ask["id"]] * len(places), ids[places].tolist(), scores[places].tolist()))

    found = _visit(rows, tiles, anchors, near, "anchor_id long, positive_id long, positive_score long")
    found = _best(found, ["anchor_id"], "positive_score", "positive_id", positives)
    found = found.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))
    anchors = cut_lineage(anchors.join(found, "id"), "anchors")

    def hard(ask: dict, ids: np.ndarray, scores: np.ndarray, same: np.ndarray) -> list[tuple]:
        chosen = []
        for positive in ask["positives"]:
            score = positive["positive_score"]
            least, most = -(-low * score // 100), high * score // 100
            places = np.flatnonzero((scores >= least) & (scores <= most) & ~same)
            for i in places[first(scores[places], negatives)].tolist():
                chosen.append((ask["id"], positive["positive_id"], score, int(ids[i]), int(scores[i])))
        return chosen

    found = _visit(rows, tiles, anchors, hard, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
