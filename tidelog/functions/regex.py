"""Rule-driven regular-expression columns.

A rule names a column, a Java regular expression and a group number. The
column holds that group of the first (unanchored) match, or NULL when the
text is NULL, nothing matches or the group does not exist. Group numbers are
checked once when the plan is built, never per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RegexRule:
    name: str
    pattern: str
    group: int
    empty_as_null: bool = False


def count_groups(pattern: str) -> int:
    """Number of capturing groups in a Java regular expression."""
    n, i, in_class = 0, 0, False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            if pattern.startswith("\\Q", i):
                end = pattern.find("\\E", i + 2)
                i = len(pattern) if end < 0 else end + 2
                continue
            i += 2
            continue
        if in_class:
            if ch == "]":
                in_class = False
        elif ch == "[":
            in_class = True
            if pattern.startswith("[]", i) or pattern.startswith("[^]", i):
                i += 2 if pattern.startswith("[]", i) else 3
                continue
        elif ch == "(":
            if not pattern.startswith("(?", i):
                n += 1
            elif pattern.startswith("(?<", i) and not pattern.startswith(("(?<=", "(?<!"), i):
                n += 1
        i += 1
    return n


def rule_column(text: Column, rule: RegexRule) -> Column:
    if rule.group < 0:
        raise ValueError(f"rule {rule.name!r}: group number {rule.group} is negative")
    if rule.group > count_groups(rule.pattern):
        return F.lit(None).cast("string").alias(rule.name)
    value = F.regexp_extract(text, rule.pattern, rule.group)
    if rule.empty_as_null:
        value = F.nullif(value, F.lit(""))
    return F.when(text.rlike(rule.pattern), value).alias(rule.name)


def regex_columns(df, rules: list[RegexRule], text: str = "log", keep: list[str] | None = None):
    """Add one column per rule over ``text``; all rules are validated before
    any column is built, so a bad rule fails before a row is read."""
    for rule in rules:
        if rule.group < 0:
            raise ValueError(f"rule {rule.name!r}: group number {rule.group} is negative")
    cols = [rule_column(F.col(text), r) for r in rules]
    front = [F.col(c) for c in keep] if keep is not None else [F.col("*")]
    return df.select(*front, *cols)
