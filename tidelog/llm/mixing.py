"""Mixing sources to target weights by balanced sampling.

Each source has a target: the words that the mix should take from it. A
document is taken as often as target and size of its source say; what is left
over is a probability. The cube method turns these probabilities into choices
that keep the source's totals of words and of documents: it moves them inside
the null space of both constraints until each is 0 or 1, except for two at
most. Large documents are moved first, so the two that stay open are small.

A source is balanced in blocks of bounded size. The open documents of all
blocks meet again in fewer blocks, and so on; only a source's last block lands,
that is, rounds what is still open so that the total of words comes nearest.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 5_000  # documents balanced at a time
_NEAR = 1e-9


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, limit: float) -> dict[str | None, float]:
    """Words to take from each source. Sources in code-point order, null last,
    get ``weights`` in turn and divide ``share`` times all words by them. A
    target stops at ``limit`` times its source's size; the excess is divided
    among the others again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), list(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        above = [s for s in open_ if unit * weight[s] >= limit * sizes[s]]
        if not above:
            return targets | {s: unit * weight[s] for s in open_}
        for s in above:
            targets[s] = limit * sizes[s]
            left -= targets[s]
            open_.remove(s)
    return targets


def balance(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The flight: probabilities moved to 0 or 1, in the order given, with
    their sum and their sum weighted by ``size`` kept. Two at most stay open."""
    chance = chance.astype(float).copy()
    p, x = chance.tolist(), size.astype(float).tolist()
    draws = iter(rng.random(len(p) + 3).tolist())
    active: list[int] = []
    for new in [*np.flatnonzero((chance > _NEAR) & (chance < 1 - _NEAR)).tolist(), None]:
        if new is not None:
            active.append(new)
        while len(active) == 3 or new is None and len(active) > 1:
            a, b = active[:2]
            if len(active) == 3:
                c = active[2]
                move = (x[b] - x[c], x[c] - x[a], x[a] - x[b])
                if not any(move):
                    move = (1.0, -1.0, 0.0)
            elif x[a] == x[b]:
                move = (1.0, -1.0)
            else:
                break
            up = min((1 - p[i]) / m if m > 0 else -p[i] / m for i, m in zip(active, move) if m)
            down = min(p[i] / m if m > 0 else (p[i] - 1) / m for i, m in zip(active, move) if m)
            step = up if next(draws) * (up + down) < down else -down
            for i, m in zip(active, move):
                p[i] += step * m
            active = [i for i in active if _NEAR < p[i] < 1 - _NEAR]
    return np.array([0.0 if v <= _NEAR else 1.0 if v >= 1 - _NEAR else v for v in p])


def land(first: np.ndarray, chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The landing: ``chance``, which the flight made of ``first``, rounded so
    that the total of words comes near. The few that are still open go the way
    that is nearest; then single documents change sides as long as that
    brings the total nearer."""
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    ways = [np.array([way >> i & 1 for i in range(len(open_))], float) for way in range(1 << len(open_))]
    off = [(way - chance[open_]) @ size[open_] for way in ways]
    best = int(np.argmin(np.abs(np.round(off, 6))))
    rounded, over = chance.copy(), off[best]
    rounded[open_] = ways[best]
    free = np.flatnonzero((first > 0) & (first < 1))
    while len(free):
        change = size[free] * (1 - 2 * rounded[free])
        i = int(np.argmin(np.abs(over + change)))
        if abs(over + change[i]) > abs(over) - 0.5:
            break
        over += change[i]
        rounded[free[i]] = 1 - rounded[free[i]]
    return rounded


def mix_plan(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    limit: float = 2.0,
    seed: int = 0,
    block: int = BLOCK,
    columns: tuple[str, str, str] = ("doc_id", "source", "text"),
) -> DataFrame:
    """How often the mix takes each document: ``id``, ``digest`` (of its text),
    ``source``, ``rows`` (with just these values), ``size`` (its words),
    ``source_size``, ``target`` (of its source) and ``copies``.

    Repeated rows are one document, taken or left together. A null text has
    no words; documents without words are never taken. Ids may be null or
    repeated. The same rows give the same plan, whatever their order."""
    ident, source, text = (F.col(f"`{c}`") for c in columns)
    sized = documents.select(
        ident.alias("id"), F.xxhash64(text).alias("digest"), source.cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sized = cut_lineage(sized.groupBy("id", "digest", "source").agg(F.count("*").alias("rows"), F.max("size").alias("size")))
    # One row for each source comes to the driver, and goes back as a table.
    totals = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")), F.count("*")).collect()
    targets = source_targets({s: size for s, size, _ in totals}, weights, share, limit)
    table = documents.sparkSession.createDataFrame(
        [(s, size, targets[s], targets[s] / size if size else 0.0, -(-n // block)) for s, size, n in totals],
        "name string, source_size long, target double, rate double, blocks long",
    )
    planned = sized.join(table, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    planned = planned.withColumn("chance", F.when(F.col("size") > 0, F.col("rate") - F.floor("rate")).otherwise(0.0))
    part = F.xxhash64("id", "digest")

    def fly(group: pd.DataFrame) -> pd.DataFrame:
        weight = group["size"] * group["rows"]
        group = group.assign(weight=-weight).sort_values(["weight", "id", "digest"], ignore_index=True)
        first = group.iloc[0]
        name = b"" if first["source"] is None else first["source"].encode()
        rng = np.random.default_rng([seed, zlib.crc32(name), int(first["blocks"]), int(first["part"])])
        weight = -group["weight"].to_numpy(float)
        before = group["chance"].to_numpy(float)
        chance = balance(before, weight, rng)
        return group.assign(chance=land(before, chance, weight) if first["blocks"] == 1 else chance).drop(columns="weight")

    done, rest = [], planned
    while True:
        rest = rest.withColumn("part", F.pmod(part, F.col("blocks")))
        rest = cut_lineage(rest.groupBy("source", "part").applyInPandas(fly, rest.schema))
        done.append(rest.where("chance in (0, 1)"))
        rest = rest.where("chance not in (0, 1)")
        if rest.isEmpty():
            break
        # Two documents at most are open in each block.
        rest = rest.withColumn("blocks", F.ceil(F.col("blocks") * 2 / block))
    plan = done[0]
    for more in done[1:]:
        plan = plan.unionByName(more)
    copies = F.when(F.col("size") > 0, F.floor("rate") + F.col("chance")).otherwise(0).cast("int")
    return plan.select("id", "digest", "source", "rows", "size", "source_size", "target", copies.alias("copies"))


def mix(documents: DataFrame, columns: tuple[str, str, str] = ("doc_id", "source", "text"), **how) -> DataFrame:
    """The mix itself: ``documents`` with each row as often as its plan says.
    ``how``: the arguments of ``mix_plan``."""
    plan = mix_plan(documents, columns=columns, **how).where("copies > 0").select("id", "digest", F.col("source").alias("of"), "copies")
    ident, source, text = (F.col(f"`{c}`") for c in columns)
    same = ident.eqNullSafe(F.col("plan.id")) & (F.xxhash64(text) == F.col("plan.digest")) & source.cast("string").eqNullSafe(F.col("plan.of"))
    taken = documents.alias("documents").join(plan.alias("plan"), same)
    return taken.select("documents.*", F.explode(F.sequence(F.lit(1), F.col("plan.copies"))).alias("_copy")).drop("_copy")
