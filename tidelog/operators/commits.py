"""The raw table's commit log: time travel, incremental reads, ancestry."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.times import clock_literal
from tidelog.session import cut_lineage

DEFAULT_AS_OF = "2024-03-07T00:00:00Z"


def as_of(raw: DataFrame, commits: DataFrame, when: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows appended by commits made at or before ``when``. Rows whose
    commit is missing from the log are left out."""
    ids = commits.where(F.col("committed_at") <= clock_literal(when)).select("commit_id")
    return raw.join(ids, "commit_id", "left_semi").select(*raw.columns)


class UnknownCommit(LookupError):
    pass


def require_commit(commits: DataFrame, commit: int) -> None:
    if commits.where(F.col("commit_id") == commit).isEmpty():
        raise UnknownCommit(f"commit {commit} is not in the commit log")


def last_commit(commits: DataFrame, when: str | _dt.datetime = DEFAULT_AS_OF) -> int | None:
    """The last commit made at or before ``when``; None if there is none."""
    last = commits.where(F.col("committed_at") <= clock_literal(when)).agg(F.max(F.struct("committed_at", "commit_id"))["commit_id"])
    return last.first()[0]


def appended_after(raw: DataFrame, commits: DataFrame, start_commit: int) -> DataFrame:
    """Rows of commits strictly after ``start_commit`` in commit order
    (commit time, then id)."""
    require_commit(commits, start_commit)
    t0 = commits.where(F.col("commit_id") == start_commit).agg(F.max("committed_at")).scalar()
    later = commits.where(
        (F.col("committed_at") > t0)
        | ((F.col("committed_at") == t0) & (F.col("commit_id") > F.lit(start_commit)))
    ).select("commit_id")
    return raw.join(later, "commit_id", "left_semi").select(*raw.columns)


def ancestry(commits: DataFrame, raw: DataFrame) -> DataFrame:
    """Root commit and depth of every commit, by pointer doubling.

    Each round joins every commit's current ancestor pointer to that
    ancestor's pointer, doubling the links covered, so a chain of length d
    resolves in log2(d) rounds. A chain stops at a commit with no parent or
    whose parent is not in the log. Commits that never reach such a root
    lie on or lead into a cycle and get NULLs. Each round's result is
    written to a table under the checkpoint folder, so the plan does not
    grow with the rounds.
    """
    c = commits.select("commit_id", "parent_id").dropDuplicates(["commit_id"])
    ids = c.select(F.col("commit_id").alias("pid"))
    # A parent that names no commit ends the chain.
    c = c.join(ids, c["parent_id"] == ids["pid"], "left").select(
        "commit_id", F.when(F.col("pid").isNotNull(), F.col("parent_id")).alias("parent")
    )
    state = c.select(
        "commit_id",
        F.coalesce("parent", "commit_id").alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("depth"),
        F.col("parent").isNull().alias("done"),
    )
    state = cut_lineage(state)
    # After k rounds every pointer has covered min(2^k, chain length) links,
    # so ceil(log2(n)) + 1 rounds resolve every chain that ends in a root.
    rounds = state.count().bit_length() + 1
    for _ in range(rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        other = state.select(
            F.col("commit_id").alias("o_id"), F.col("ptr").alias("o_ptr"),
            F.col("depth").alias("o_depth"), F.col("done").alias("o_done"),
        )
        step = state.join(other, state["ptr"] == other["o_id"], "left")
        state = cut_lineage(step.select(
            "commit_id",
            F.when(F.col("done"), F.col("ptr")).otherwise(F.col("o_ptr")).alias("ptr"),
            F.when(F.col("done"), F.col("depth")).otherwise(F.col("depth") + F.col("o_depth")).alias("depth"),
            (F.col("done") | F.col("o_done")).alias("done"),
        ))
    counts = raw.groupBy("commit_id").agg(F.count(F.lit(1)).alias("rows_added"))
    out = state.join(counts, "commit_id", "left")
    return out.select(
        "commit_id",
        F.when(F.col("done"), F.col("ptr")).alias("root_id"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
        F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
    )


def freshness(commits: DataFrame, raw: DataFrame) -> DataFrame:
    """Per commit of the log: rows it added, distinct hosts, the newest
    collection time among its rows and how long after that time the commit
    landed (``freshness_ms``). Rows are counted per commit before they meet
    the log, so the join sees one row per commit."""
    agent = F.when(F.col("agent_timestamp").rlike(r"^[+-]?[0-9]+\z"), F.col("agent_timestamp").try_cast("long"))
    per = raw.groupBy("commit_id").agg(
        F.count(F.lit(1)).alias("rows_added"),
        F.count_distinct("source_host").alias("hosts"),
        F.max(agent).alias("newest_agent_ms"),
    )
    out = commits.select("commit_id", "committed_at").join(per, "commit_id", "left")
    return out.select(
        "commit_id",
        "committed_at",
        F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
        F.coalesce("hosts", F.lit(0)).cast("bigint").alias("hosts"),
        "newest_agent_ms",
        (F.unix_millis("committed_at") - F.col("newest_agent_ms")).alias("freshness_ms"),
    )


def commit_log(raw: DataFrame, day_us: int = 86_400_000_000) -> DataFrame:
    """The commit log of a raw table loaded by this library, whose
    ``commit_id`` is each micro-batch's commit time in epoch microseconds:
    one row per commit with its parent (the previous commit), commit time,
    operation and a JSON summary of rows and hosts added. Parents are found
    per day of commits and stitched across days, so no single task sees the
    whole log."""
    from tidelog.operators.sequence import with_previous

    per = raw.where(F.col("commit_id").isNotNull()).groupBy("commit_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_host").alias("hosts")
    )
    per = per.withColumn("c", F.col("commit_id"))
    linked = with_previous(per, [], ["commit_id"], ["c"], F.floor(F.col("commit_id") / day_us))
    summary = F.to_json(F.struct(F.col("rows").alias("added-rows"), F.col("hosts").alias("hosts")))
    return linked.select(
        "commit_id",
        F.col("prev_c").alias("parent_id"),
        F.timestamp_micros("commit_id").alias("committed_at"),
        F.lit("append").alias("operation"),
        summary.alias("summary"),
    )
