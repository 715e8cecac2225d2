"""Connected components of a large graph with DataFrames.

Each round hooks every node to its smallest neighbour, follows the hooks to
their ends and contracts the graph to those ends. An end is smaller than all
its neighbours, so no two ends are linked and every round at least halves the
nodes that still have links; finished components leave the work. Hooks are
found by an aggregation that combines before its shuffle. The joins look up a
table with one row for each node, so a node with very many links is a skewed
side that adaptive execution can split. Every step is written to a table under
the checkpoint folder: plans stay short and a lost executor replays no round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.envelope import trimmed
from tidelog.session import cut_lineage


def _follow(hooks: DataFrame) -> DataFrame:
    """``hooks(node, up)`` with every node hooked to the end of its chain."""
    while True:
        above = hooks.select(F.col("node").alias("up"), F.col("up").alias("top"))
        hooks = cut_lineage(hooks.join(above, "up", "left").select(
            "node", F.coalesce("top", "up").alias("up"), F.col("top").isNotNull().alias("moved")
        ))
        if hooks.where("moved").isEmpty():
            return hooks.select("node", "up")


def component_labels(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` to ``(node, component)`` for every node that isn't
    the smallest of its component, with the component's smallest node."""
    links = edges.select("src", "dst").where("src != dst")
    links = cut_lineage(links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    levels = []
    while True:
        hooks = links.groupBy("src").agg(F.min("dst").alias("up")).where("up < src")
        hooks = cut_lineage(hooks.withColumnRenamed("src", "node"))
        if hooks.isEmpty():
            break
        hooks = _follow(hooks)
        levels.append(hooks)
        for end in ("src", "dst"):
            links = links.join(hooks.withColumnRenamed("node", end), end, "left").withColumn(
                end, F.coalesce("up", end)).drop("up")
        links = cut_lineage(links.where("src != dst").distinct())
    labels = levels.pop() if levels else hooks
    while levels:
        # A node is hooked in one round only; its end may be hooked in a later one.
        above = labels.select(F.col("node").alias("up"), F.col("up").alias("top"))
        lower = levels.pop().join(above, "up", "left").select("node", F.coalesce("top", "up").alias("up"))
        labels = cut_lineage(lower.unionByName(labels))
    return labels.withColumnRenamed("up", "component")


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``edges(src, dst)`` and ``nodes(node)`` to ``(node, component)`` for
    every distinct node, where ``component`` is the smallest node id of the
    node's connected component. Ids are of any type that has an order."""
    return nodes.select("node").distinct().join(component_labels(edges), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def thread_nodes(lines: DataFrame) -> DataFrame:
    """Order-thread graph of parsed unique lines: per line (or per result
    row of an acknowledgement), the list of its ``kind:value`` nodes. All
    groups of a line come from one projection over it."""
    def node(kind: str, value):
        v = trimmed(value)
        return F.when(v.isNotNull() & (v != ""), F.concat(F.lit(kind + ":"), v))

    msg = node("msg", F.col("message_id"))
    t = F.col("log_type")
    per_row = F.transform(
        F.coalesce(F.col("t1"), F.array().cast("array<map<string,string>>")),
        lambda r: F.array(msg, node("sub", r.getItem("9107")), node("bsn", r.getItem("66"))),
    )
    fields = F.col("fields")
    groups = (
        F.when(t == "recv", F.array(F.array(msg)))
        .when(t == "send", F.concat(F.array(F.array(msg)), per_row))
        .when((t == "pub1") & fields.isNotNull(), F.array(F.array(
            node("sub", fields.getItem("SUB_ORDER_SN")),
            node("bsn", fields.getItem("ORDER_BSN")),
            node("contract", fields.getItem("ORDER_ID")),
        )))
    )
    exploded = lines.select(F.explode(groups).alias("nodes"))
    return exploded.select(F.filter("nodes", lambda x: x.isNotNull()).alias("nodes")).where(
        F.size("nodes") > 0
    )


def order_threads(lines: DataFrame) -> DataFrame:
    """One row per order-thread node: kind, value, the component's smallest
    ``kind:value`` id and the component's node count."""
    # Written once: the nodes and the edges are read from it.
    groups = cut_lineage(thread_nodes(lines))
    nodes = groups.select(F.explode("nodes").alias("node"))
    # A star per group connects all its nodes.
    edges = groups.select(F.array_min("nodes").alias("src"), F.explode("nodes").alias("dst"))
    comp = cut_lineage(connected_components(edges, nodes))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    out = comp.join(sizes, "component")
    kind = F.substring_index("node", ":", 1)
    value = F.expr("substring(node, instr(node, ':') + 1)")
    return out.select(kind.alias("kind"), value.alias("value"), "component", F.col("size").cast("bigint"))
