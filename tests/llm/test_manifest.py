"""The Merkle manifest against one built leaf by leaf in plain Python, and what
its proofs reveal about changed rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidelog.llm import manifest

ROWS = "id long, part string, name string, root string, row string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """The root and, for every leaf, what stands before and after its node in
    each run on the way up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = at - at % 16
            paths[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 16])))
            places[i] = at // 16
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for id_, part, leaf in rows:
        groups.setdefault(part, []).append((id_, leaf))
    ordered = sorted(groups, key=lambda part: (part is not None, (part or "").encode()))
    members = [sorted(groups[part], key=lambda m: (m[0] is not None, m[0] or 0, m[1])) for part in ordered]
    trees = [tree([leaf for _, leaf in m]) for m in members]
    root, above = tree([subroot for subroot, _ in trees])
    return sorted((id_ if id_ is not None else -1, leaf, subroot, root, path + up)
                  for m, (subroot, paths), up in zip(members, trees, above) for (id_, leaf), path in zip(m, paths))


def made(spark, rows):
    leaves = spark.createDataFrame(rows, "id long, part string, leaf string").repartition(5)
    got = manifest.manifest(leaves, "part", "id", "leaf").collect()
    return sorted((r.id if r.id is not None else -1, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got)


def test_equals_a_plain_tree(spark):
    rows = [(i, f"p{i % 3}" if i % 5 else None, sha(str(i))) for i in range(300)]
    rows += [(7000 + i, f"single{i}", sha("s", str(i))) for i in range(20)]  # more groups than one run holds
    rows += [(None, "p1", sha("none")), (5, "p2", sha("5")), (5, "p2", sha("5")), (9, "é", sha("x")), (9, "", sha("y"))]
    assert made(spark, rows) == expected(rows)


@pytest.mark.parametrize("size", [1, 16, 17, 4097, 17 * 4096 + 5])
def test_large_trees_exchange_their_blocks(spark, size):
    """The last sizes take one and two rounds, with a last subtree that is not full."""
    leaves = spark.range(size).select("id", F.lit("a").alias("part"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    got = manifest.manifest(leaves, "part", "id", "leaf")
    root, _ = tree([sha(str(i)) for i in range(size)])
    whole = (F.col("root") == root) & (manifest.root_from(F.col("proof"), F.col("leaf")) == root)
    assert got.agg(F.count(F.when(whole, 1))).first()[0] == size


def test_a_changed_row_does_not_fit(spark):
    rows = spark.createDataFrame([(i, "a", "Text", "own root", "own row") for i in range(40)], ROWS)
    digest = lambda name: manifest.row_digest([F.col("id"), F.col("part"), name])
    rows = rows.withColumn("leaf", digest(F.col("name"))).withColumn("now", digest(F.when(F.col("id") == 7, "text").otherwise(F.col("name"))))
    got = manifest.manifest(rows, "part", "id", "leaf", keep=["now", "row"]).withColumn("fits", manifest.root_from(F.col("proof"), F.col("now")) == F.col("root"))
    assert [r.id for r in got.where("not fits").collect()] == [7]
    assert {r.row for r in got.collect()} == {"own row"}


def test_row_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(None, "a"), ("-", "a"), ("", "a"), ("1:a", None), ("ü", "1:a")], "a string, b string")
    got = [r[0] for r in rows.select(manifest.row_digest([F.col("a"), F.col("b")])).collect()]
    assert got[0] == sha("-", "1:a") and got[4] == sha("2:ü", "3:1:a") and len(set(got)) == 5


def test_no_rows(spark):
    assert made(spark, []) == []
