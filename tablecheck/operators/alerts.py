"""Turn rules into results: cell alerts, failing rows and per-row check lists.

All rules over one table run in a single projection: each row emits an array
with one optional struct per rule, ``inline`` explodes it and the empty slots
are filtered out. The scan happens once however many rules there are, and the
whole pipeline stays in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.operators.rules import Rule


def _alert_struct(rule: Rule, with_values: bool, with_rule_id: bool) -> Column:
    fields = [F.lit(rule.check_name).alias("check_name"), F.lit(rule.column_name).alias("column_name")]
    if with_rule_id:
        fields.insert(0, F.lit(rule.rule_id).cast("bigint").alias("rule_id"))
    if with_values:
        fields.append(rule.value.cast("string").alias("value"))
    return F.when(rule.failing(), F.struct(*fields))


def alerts(df: DataFrame, rules: Sequence[Rule], id_cols: Sequence[str] = ("row_number",),
           with_values: bool = False, with_rule_id: bool = False) -> DataFrame:
    """One row per failing (row, rule): ``id_cols``, [rule_id], check_name, column_name, [value]."""
    ids = [F.col(f"`{c}`") for c in id_cols]
    if not rules:
        empty = [F.lit(None).cast("string").alias("check_name"), F.lit(None).cast("string").alias("column_name")]
        if with_rule_id:
            empty.insert(0, F.lit(None).cast("bigint").alias("rule_id"))
        if with_values:
            empty.append(F.lit(None).cast("string").alias("value"))
        return df.select(*ids, *empty).where(F.lit(False))
    slots = F.array(*[_alert_struct(r, with_values, with_rule_id) for r in rules])
    return df.select(*ids, F.inline(slots)).where(F.col("check_name").isNotNull())


def any_failure(rules: Sequence[Rule]) -> Column:
    """True where at least one rule fails."""
    if not rules:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [r.failing() for r in rules])


def failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The source rows that fail at least one rule, unchanged."""
    return df.where(any_failure(rules))


def failed_checks(rules: Sequence[Rule]) -> Column:
    """Distinct names of the checks a row fails, in ascending code-point order."""
    if not rules:
        return F.array().cast("array<string>")
    names = F.array(*[F.when(r.failing(), F.lit(r.check_name)) for r in rules])
    return F.array_sort(F.array_distinct(F.filter(names, lambda x: x.isNotNull())))


def union_alerts(parts: Sequence[DataFrame]) -> DataFrame:
    """Append alert sets (same columns) under their check names; nothing is removed."""
    if not parts:
        raise ValueError("no alert sets to union")
    return reduce(lambda a, b: a.unionByName(b), parts)
