"""Rule checks over raw rows.

Every rule is a boolean expression on one row, so a single pass tags each
row with the list of rules it breaks; counting is a global aggregate that
Spark combines per partition before its single small exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions import loglines
from tidelog.functions.envelope import strict_long
from tidelog.operators.rows import keep_rows

RULES = ["null_log", "null_source_host", "bad_agent_timestamp", "no_header", "bad_time", "bad_payload"]


def rule_flags(raw: DataFrame) -> DataFrame:
    """Raw rows with one boolean column per rule (true = violated)."""
    parsed = loglines.parse_lines(raw, rows=False)
    has_header = F.col("time_text").isNotNull()
    flags: dict[str, Column] = {
        "null_log": F.col("log").isNull(),
        "null_source_host": F.col("source_host").isNull(),
        "bad_agent_timestamp": strict_long(F.col("agent_timestamp")).isNull(),
        "no_header": F.col("log").isNotNull() & ~has_header,
        "bad_time": has_header & F.col("time_ms").isNull(),
        "bad_payload": F.col("log_type").isin("recv", "send", "pub1") & F.col("fields").isNull(),
    }
    return parsed.select(*raw.columns, *[c.alias(n) for n, c in flags.items()])


def violations(raw: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, with the rules they break."""
    flagged = rule_flags(raw)
    rules = F.filter(
        F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]), lambda x: x.isNotNull()
    )
    out = flagged.select(*raw.columns, rules.alias("rules"))
    return keep_rows(out, F.size("rules") > 0)


def rule_counts(raw: DataFrame) -> DataFrame:
    """One row per rule, all present: failing rows and their share of all
    rows."""
    flagged = rule_flags(raw)
    agg = flagged.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.when(F.col(r), 1)).alias(r) for r in RULES],
    )
    return _long(agg)


def counts_from_violations(violating: DataFrame, total: F.Column) -> DataFrame:
    """Rule counts from a table of violating rows (with their ``rules``)
    and the number of all rows, without parsing the lines again."""
    agg = violating.agg(
        *[F.count(F.when(F.array_contains("rules", r), 1)).alias(r) for r in RULES]
    ).withColumn("_total", total)
    return _long(agg)


def _long(agg: DataFrame) -> DataFrame:
    stack = "stack({n}, {pairs}) as (rule, rows)".format(
        n=len(RULES), pairs=", ".join(f"'{r}', `{r}`" for r in RULES)
    )
    long = agg.selectExpr("_total", stack)
    return long.select(
        "rule",
        F.col("rows").cast("bigint").alias("rows"),
        F.when(F.col("_total") > 0, F.col("rows") / F.col("_total")).otherwise(F.lit(0.0)).alias("share"),
    )
