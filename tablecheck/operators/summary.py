"""Counts over rules, computed from the input in one aggregate.

Counting failures never needs row numbers or alert rows: each rule becomes a
``count_if`` in a single partial/final aggregation, so the shuffle carries one
row per task whatever the table size. ``inline`` then turns the one wide row
into one row per rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.text import is_text_type
from tablecheck.operators.rules import Rule


def record_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeated rows included."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))


def counts_by_rule(df: DataFrame, rules: Sequence[Rule], with_rule_id: bool = False) -> DataFrame:
    """One row per rule: check_name, column_name, alert_count (zeros included)."""
    aggs = [F.count_if(r.failing()).alias(f"c{i}") for i, r in enumerate(rules)]
    wide = df.agg(*aggs)
    rows = []
    for i, r in enumerate(rules):
        fields = [F.lit(r.check_name).alias("check_name"), F.lit(r.column_name).alias("column_name"),
                  F.col(f"c{i}").cast("bigint").alias("alert_count")]
        if with_rule_id:
            fields.insert(0, F.lit(r.rule_id).cast("bigint").alias("rule_id"))
        rows.append(F.struct(*fields))
    return wide.select(F.inline(F.array(*rows)))


def counts_by_column(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Failing cells per check and column; zero counts included."""
    return (counts_by_rule(df, rules)
            .groupBy("check_name", "column_name")
            .agg(F.sum("alert_count").cast("bigint").alias("alert_count")))


def counts_by_check(df: DataFrame, rules: Sequence[Rule], check_names: Sequence[str] | None = None) -> DataFrame:
    """Failing cells per check; every name in ``check_names`` appears, 0 if it has no rules."""
    per_rule = counts_by_rule(df, rules)
    totals = per_rule.groupBy("check_name").agg(F.sum("alert_count").cast("bigint").alias("alert_count"))
    if check_names is None:
        return totals
    names = literal_rows(df.sparkSession, [(n,) for n in check_names], ["check_name"])
    return (names.join(F.broadcast(totals), "check_name", "left")
            .select("check_name", F.coalesce("alert_count", F.lit(0)).cast("bigint").alias("alert_count")))


def domain_breakdown(df: DataFrame, domains: dict[str, Sequence[str]]) -> DataFrame:
    """Per column: non-null values outside its set, nulls, and their sum."""
    aggs, rows = [], []
    for i, (column, values) in enumerate(domains.items()):
        c = F.col(f"`{column}`")
        aggs += [F.count_if(c.isNotNull() & ~c.isin(list(values))).alias(f"u{i}"),
                 F.count_if(c.isNull()).alias(f"n{i}")]
        rows.append(F.struct(
            F.lit(column).alias("column_name"),
            F.col(f"u{i}").cast("bigint").alias("unexpected_count"),
            F.col(f"n{i}").cast("bigint").alias("null_count"),
            (F.col(f"u{i}") + F.col(f"n{i}")).cast("bigint").alias("alert_count"),
        ))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def completeness_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: nulls, and for text columns strings of length 0 (null for other types)."""
    names = list(columns) if columns is not None else df.columns
    aggs, rows = [], []
    for i, name in enumerate(names):
        c = F.col(f"`{name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        text = is_text_type(df.schema[name].dataType)
        if text:
            aggs.append(F.count_if(F.length(c) < 1).alias(f"e{i}"))
        rows.append(F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("null_count"),
            (F.col(f"e{i}") if text else F.lit(None)).cast("bigint").alias("empty_count"),
        ))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def reconcile_counts(df: DataFrame, rules: Sequence[Rule], alerts_df: DataFrame,
                     check_names: Sequence[str]) -> DataFrame:
    """Per check: failures counted from the rules beside alert rows produced, and whether they agree."""
    expected = counts_by_check(df, rules, check_names).withColumnRenamed("alert_count", "rule_count")
    produced = alerts_df.groupBy("check_name").agg(F.count(F.lit(1)).alias("produced"))
    return (expected.join(produced, "check_name", "left")
            .select("check_name", "rule_count",
                    F.coalesce("produced", F.lit(0)).cast("bigint").alias("alert_count"))
            .withColumn("agrees", F.col("rule_count") == F.col("alert_count")))


def expectation_outcomes(df: DataFrame, expectations: Sequence[tuple[str, Rule]]) -> DataFrame:
    """Per (expectation, rule): element, missing and unexpected counts and success.

    ``expectations`` pairs an expectation name with the rule that counts its
    unexpected values; missing counts the column's nulls.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    rows = []
    for i, (name, rule) in enumerate(expectations):
        c = F.col(f"`{rule.column_name}`")
        aggs += [F.count_if(c.isNull()).alias(f"m{i}"), F.count_if(rule.failing()).alias(f"u{i}")]
        rows.append(F.struct(
            F.lit(name).alias("expectation"),
            F.lit(rule.column_name).alias("column_name"),
            F.col("rows").cast("bigint").alias("element_count"),
            F.col(f"m{i}").cast("bigint").alias("missing_count"),
            F.col(f"u{i}").cast("bigint").alias("unexpected_count"),
            (F.col(f"u{i}") == 0).alias("success"),
        ))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if is_text_type(f.dataType)]


def literal_rows(spark, rows: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """A small constant table built in the JVM (no Python workers, no RDD)."""
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
