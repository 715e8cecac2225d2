"""A Merkle manifest: one root digest for a dataset, and for every row the
proof that it belongs to it.

Rows are the leaves of one tree for each group; the groups' roots are the leaves
of a tree over them. Leaves lie in aligned blocks, which are hashed upwards on
their own. Then whole trees are finished by a butterfly exchange: round by
round, the blocks of up to ``FANOUT`` neighbouring subtrees send each other their
roots, and every block hashes the common ancestor itself. So after the last
round each block knows the root and all siblings on its way there, with no pass
back down. A round moves at most ``FANOUT`` digests for each block.

Everything is built from Spark's own functions. A proof is an array with one
step for each level: the digests ``before`` and ``after`` the row's own node in
its run, each end to end as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.session import cut_lineage

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS  # leaves of a block


def digest(*texts: Column) -> Column:
    """The SHA-256 of the texts end to end, in lower-case hex digits."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """The digest of a row's values: each as its length in UTF-8 bytes, a colon
    and its text, or ``-`` if null, so that no two different rows read alike."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def root_from(proof: Column, leaf: Column) -> Column:
    """The root that follows from a leaf's digest and its proof. It equals the
    manifest's root only if the row is the one that the manifest was made of."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings(proof: Column) -> Column:
    """All digests of a proof end to end, from the leaf's level to the root's."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def manifest(rows: DataFrame, group: str, order: str, leaf: str, keep: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``subroot`` (of the row's group), ``root`` (of the dataset)
    and ``proof``.

    ``leaf`` names the column of digests. Groups are ordered by the bytes of
    their text and leaves in them by ``order``, nulls first in both; rows with
    equal order by their digests, and repeated rows are leaves of their own. A
    group of one row has that row's digest as its root. Of the other columns
    those in ``keep`` stay; their types must have an order. No rows give no root.
    """
    # "" for null and "=text" otherwise sort as wanted.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    kept = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate([group, order, *keep])])
    leaves = rows.select(tree.alias("tree"), F.col(f"`{order}`").alias("place"), F.col(f"`{leaf}`").alias("leaf"), kept.alias("row"))
    blocks, paths = _trees(leaves)
    groups = paths.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("place"), F.col("node").alias("leaf"), F.struct("tree").alias("row"))
    over, over_paths = _trees(groups)
    tops = _leaves(over, over_paths).select("row.tree", F.col("node").alias("root"), F.col("path").alias("above"))
    # Only small tables meet here; the leaves' blocks join once.
    paths = paths.join(tops, "tree").select("tree", "block", "node", "root", F.concat("path", "above").alias("path"))
    found = _leaves(blocks, paths)
    named = [F.col(f"row.c{i}").alias(c) for i, c in enumerate([group, order, *keep])]
    return found.select(*named, F.col("leaf").alias(leaf), F.col("node").alias("subroot"), "root", F.col("path").alias("proof"))


def _trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trees over ``(tree, place, leaf, row)``: their blocks of leaves, and for
    each block its tree's root (``node``) and the path from the block up to it."""
    leaves, most = _numbered(leaves)
    block = F.floor(F.col("position") / BLOCK).alias("block")
    blocks = leaves.groupBy("tree", "total", block).agg(F.array_sort(F.collect_list(F.struct("position", "leaf", "row"))).alias("leaves"))
    blocks = cut_lineage(blocks.withColumn("level0", F.col("leaves.leaf")), "manifest-blocks")
    nodes = _with_levels(blocks).select("tree", "total", "block", F.get(f"level{BLOCK_LEVELS}", F.lit(0)).alias("node"),
                                        F.expr("cast(array() as array<struct<before string, after string>>)").alias("path"))
    span = 1
    while span * BLOCK < most:
        nodes = _exchange(nodes, span)
        span *= FANOUT
    return blocks, nodes.select("tree", "block", "node", "path")


def _numbered(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Leaves with their ``position`` in their tree and its ``total``; and the
    largest total. Leaves are sorted in ranges, so a large tree is many tasks'."""
    order = [F.col("place").asc_nulls_first(), F.col("leaf")]
    ranged = leaves.repartitionByRange(F.col("tree"), *order).withColumn("range", F.spark_partition_id())
    ranged = cut_lineage(ranged, "manifest-leaves")
    whole = Window.partitionBy("tree")
    sizes = ranged.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("size")).select(
        "tree", "range", F.sum("size").over(whole).alias("total"),
        (F.sum("size").over(whole.orderBy("range")) - F.col("size")).alias("before"))
    rank = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    numbered = ranged.withColumn("rank", rank).join(sizes, ["tree", "range"])
    position = (F.col("before") + F.col("rank") - 1).alias("position")
    return numbered.select("tree", "total", position, "leaf", "row"), sizes.agg(F.max("total")).first()[0] or 0


def _with_levels(blocks: DataFrame) -> DataFrame:
    """Blocks with the digests of each level in them. Levels above the tree's
    root repeat it."""
    for level in range(BLOCK_LEVELS):
        below = F.col(f"level{level}")
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FANOUT).cast("int"))
        hashed = F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(below, i * FANOUT + 1, FANOUT), ""), 256))
        blocks = blocks.withColumn(f"level{level + 1}", F.when(F.col("total") > FANOUT**level, hashed).otherwise(below))
    return blocks


def _exchange(nodes: DataFrame, span: int) -> DataFrame:
    """One round: subtrees of ``span`` blocks become subtrees of ``FANOUT`` times
    as many. The block at an offset of a subtree sends its root to the blocks at
    that offset of the neighbours; those of a smaller last subtree take turns."""
    blocks = F.ceil(F.col("total") / BLOCK)
    size = lambda subtree: F.least(F.lit(span), F.col("blocks") - subtree * span)
    sent = nodes.withColumn("blocks", blocks).withColumn("own", F.floor(F.col("block") / span)).withColumn("offset", F.col("block") % span)
    first = F.col("own") - F.col("own") % FANOUT
    last = F.least(first + FANOUT - 1, F.floor((F.col("blocks") - 1) / span))
    sent = sent.withColumn("to", F.explode(F.sequence(first, last))).where(F.col("offset") < size(F.col("to")))
    offsets = F.sequence(F.col("offset"), size(F.col("to")) - 1, size(F.col("own")))
    sent = sent.withColumn("at", F.explode(offsets)).select(
        "tree", "total", (F.col("to") * span + F.col("at")).alias("block"), F.struct("own", "node").alias("sent"),
        F.when(F.col("own") == F.col("to"), F.struct("own", "node", "path")).alias("mine"))
    got = sent.groupBy("tree", "total", "block").agg(F.array_sort(F.collect_list("sent")).alias("run"), F.first("mine", ignorenulls=True).alias("mine"))
    joined = lambda keep: F.array_join(F.transform(F.filter("run", keep), lambda x: x["node"]), "")
    step = F.struct(joined(lambda x: x["own"] < F.col("mine.own")).alias("before"), joined(lambda x: x["own"] > F.col("mine.own")).alias("after"))
    grows = F.col("total") > span * BLOCK
    return got.select(
        "tree", "total", "block",
        F.when(grows, F.sha2(joined(lambda x: F.lit(True)), 256)).otherwise(F.col("mine.node")).alias("node"),
        F.when(grows, F.concat("mine.path", F.array(step))).otherwise(F.col("mine.path")).alias("path"))


def _leaves(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """Every leaf with its path to the root: the steps in its block, then the
    block's own."""
    blocks = _with_levels(blocks).join(paths, ["tree", "block"])

    def step(level: int, i: Column) -> Column:
        nodes, at = F.col(f"level{level}"), F.floor(i / FANOUT**level).cast("int")
        run = at - at % FANOUT
        join = lambda start, length: F.array_join(F.slice(nodes, start, length), "")
        return F.struct(join(run + 1, at - run).alias("before"), join(at + 2, run + FANOUT - 1 - at).alias("after"))

    levels = F.size(F.filter(F.array(*[F.lit(FANOUT**level) for level in range(BLOCK_LEVELS)]), lambda size: size < F.col("total")))
    inside = lambda i: F.slice(F.array(*[step(level, i) for level in range(BLOCK_LEVELS)]), F.lit(1), levels)
    each = F.transform("leaves", lambda x, i: F.struct(x["leaf"].alias("leaf"), x["row"].alias("row"), F.concat(inside(i), F.col("path")).alias("path")))
    others = [c for c in paths.columns if c not in ("tree", "block", "path")]
    return blocks.select(*others, F.explode(each).alias("one")).select(*others, "one.*")
