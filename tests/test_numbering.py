"""Row numbers: consecutive, independent of input splitting, equal to a global window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablecheck.operators.numbering import number_rows, sort_keys, sorted_positions, total_order


def _skewed_rows(n: int, seed: int = 7):
    # Made-up rows: one key holds a third of them, with nulls and exact repeats.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 42 if i % 3 == 0 else (None if i % 17 == 0 else rng.randint(0, n // 4))
        name = rng.choice(["b", "a", None, "é", "B", " a"])
        rows.append((key, name, rng.choice([1.5, -0.0, None, 2.0])))
    rows += rows[:50]
    return rows


def test_numbers_are_consecutive_and_match_the_global_order(spark):
    df = spark.createDataFrame(_skewed_rows(3000), "k bigint, s string, x double")
    expected = (df.withColumn("row_number", F.row_number().over(Window.orderBy(*sort_keys(total_order(df, ["k"])))))
                .select("row_number", "k", "s", "x"))
    for parts in (1, 7, 31):
        got = number_rows(df.repartition(parts), ["k"])
        numbers = sorted(r.row_number for r in got.select("row_number").collect())
        assert numbers == list(range(1, df.count() + 1))
        # Fully equal rows may swap numbers; everything else is fixed by the order.
        assert sorted(map(tuple, got.select("row_number", "k", "s", "x").collect()), key=repr) == \
            sorted(map(tuple, expected.collect()), key=repr)


def test_hot_key_spreads_over_partitions(spark):
    """A single key value does not end up in a single sorted partition."""
    df = spark.createDataFrame([(1, i % 5) for i in range(20000)], "k int, v int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = sorted_positions(df.repartition(8), ["k", "v"])
        per_part = ordered.groupBy(F.shiftright("__tc_pos", 33)).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(per_part) > 1
    assert max(r["count"] for r in per_part) < 20000
    numbered = number_rows(df.repartition(8), ["k"])
    assert sorted(r.row_number for r in numbered.collect()) == list(range(1, 20001))
