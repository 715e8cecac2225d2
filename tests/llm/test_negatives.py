"""Hard negatives against all pairs in plain Python, on vectors made up here."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidelog.llm import negatives


def expected(rows, every, scale=256):
    taken = {}
    for id_, vector, label in sorted((r for r in rows if r[0] is not None and r[2] is not None and usable(r[1])), key=lambda r: (r[0], r[2], r[1])):
        taken.setdefault(id_, (id_, label, [math.floor(scale * x) for x in vector]))
    out = set()
    for anchor, label, v in taken.values():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in taken.values() if i != anchor and len(w) == len(v))
        for least, positive, _ in [s for s in scores if s[2] == label][:5]:
            inside = [s for s in scores if s[2] != label and 80 * -least <= 100 * -s[0] <= 100 * -least]
            out |= {(anchor, positive, rank, i, -least, -score) for rank, (score, i, _) in enumerate(inside[:5], 1)}
    return out


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    vector = lambda size: [draw.uniform(-1, 1) for _ in range(size)]
    rows = [(i, vector(6), f"l{draw.randint(0, 2)}") for i in range(300)]
    rows += [(300 + i, rows[i % 3][1], f"l{i % 2}") for i in range(40)]  # ties
    rows += [rows[0], rows[5], (5, vector(6), "l1")]  # repeated rows, and an id with two vectors
    rows += [(400, None, "l0"), (401, [], "l0"), (402, [0.0] * 6, "l0"), (403, [math.nan] * 6, "l0"), (404, [1.0, None], "l0"), (None, vector(6), "l0")]
    rows += [(410, vector(6), None), (411, vector(9), "l0"), (420, vector(9), "l0"), (421, vector(9), "l1"), (430, [math.inf] * 6, "l1")]
    return rows


def mined(spark, rows):
    table = spark.createDataFrame([(*r, "mine") for r in rows], "key long, v array<double>, kind string, label string")
    found = negatives.hard_negatives(table.repartition(3), F.col("id") % 10 == 0, "key", "v", "kind")
    return [tuple(r) for r in found.collect()]


def test_equals_all_pairs(spark, rows):
    got = mined(spark, rows)
    assert set(got) == expected(rows, 10) and len(got) == len(set(got)) > 300


def test_tiles_and_blocks_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(negatives, "TILE", 50)
    assert set(mined(spark, rows)) == expected(rows, 10)


def test_no_rows(spark):
    assert mined(spark, []) == []


@pytest.mark.parametrize("largest, size", [(256, 64), (10**4, 200), (2**24, 100), (2**27, 64)])
def test_products_are_exact(largest, size):
    draw = np.random.default_rng(1)
    a, b = (draw.integers(-largest, largest, (n, size)).astype(float) for n in (7, 9))
    count = negatives.primes_for(np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max())
    got = negatives.exact_products(negatives.residues(a, count), negatives.residues(b, count))
    assert got.tolist() == [[sum(int(x) * int(y) for x, y in zip(r, q)) for q in b] for r in a]


def test_vectors_beyond_exact_scores_are_an_error(spark):
    with pytest.raises(Exception, match="vector too long"):
        mined(spark, [(0, [1e300, 1.0], "a"), (1, [1.0, 1.0], "a")])
