"""Exact alerts on a small made-up table with odd values (nulls, blanks, tabs,
no-break spaces, case and space variants, non-ASCII letters, negative keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablecheck import alerts, number_by_key
from tablecheck.operators import rules as R

ROWS = [
    (30, "Asha", "12, Lake Road", "Haryana", "India"),
    (10, "Ra,vi", "#4 Hill St.", "Goa", "Nepal"),
    (20, None, "", None, None),
    (-5, "  ", "A/B (rear) 5%", "haryana", "India "),
    (None, "\t", " ", "", "India"),
    (40, "Zoë", "NA", "Maharashtra", "Ind!a"),
]
SCHEMA = "EMP_ID int, FIRST_NAME string, ADDRESS string, STATE string, COUNTRY string"
STATES = ["Haryana", "Karnataka", "Maharashtra"]


@pytest.fixture(scope="module")
def edge(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return df, number_by_key(df, "EMP_ID")


def cells(spark, edge, build):
    df, numbered = edge
    return sorted((r.row_number, r.column_name) for r in alerts(numbered, build(df.schema)).collect())


def test_numbering_puts_null_key_first(edge):
    _, numbered = edge
    assert [r.EMP_ID for r in numbered.orderBy("row_number").collect()] == [None, -5, 10, 20, 30, 40]


def test_in_set(spark, edge):
    got = cells(spark, edge, lambda s: [R.in_set(s, "COUNTRY", ["India"], "c")])
    assert got == [(2, "COUNTRY"), (3, "COUNTRY"), (6, "COUNTRY")]


def test_not_null(spark, edge):
    got = cells(spark, edge, lambda s: R.not_null_rules(s, "n"))
    assert got == [(1, "EMP_ID"), (4, "COUNTRY"), (4, "FIRST_NAME"), (4, "STATE")]


def test_length_at_least_one(spark, edge):
    got = cells(spark, edge, lambda s: R.length_rules(s, "l", min_value=1))
    assert got == [(1, "STATE"), (4, "ADDRESS")]


def test_special_characters_sweep(spark, edge):
    got = cells(spark, edge, lambda s: R.special_chars_rules(s, "s"))
    assert got == [(2, "EMP_ID"), (3, "ADDRESS"), (3, "FIRST_NAME"), (6, "COUNTRY")]


def test_required_value(spark, edge):
    got = cells(spark, edge, lambda s: [R.required_value(s, "COUNTRY", "India", "c")])
    assert got == [(2, "COUNTRY"), (3, "COUNTRY"), (4, "COUNTRY"), (6, "COUNTRY")]


def test_allowed_values(spark, edge):
    got = cells(spark, edge, lambda s: [R.allowed_values(s, "STATE", STATES, "s")])
    assert got == [(1, "STATE"), (2, "STATE"), (3, "STATE"), (4, "STATE")]


def test_allowed_values_ignore_null_elements(spark, edge):
    with_null = cells(spark, edge, lambda s: [R.allowed_values(s, "STATE", STATES + [None], "s")])
    assert with_null == cells(spark, edge, lambda s: [R.allowed_values(s, "STATE", STATES, "s")])


def test_null_or_blank(spark, edge):
    got = cells(spark, edge, lambda s: R.null_or_blank_rules(s, "b"))
    assert got == [(1, "EMP_ID"), (1, "STATE"), (2, "FIRST_NAME"), (4, "ADDRESS"), (4, "COUNTRY"),
                   (4, "FIRST_NAME"), (4, "STATE")]


def test_null_or_empty_is_blank_without_row_2(spark, edge):
    got = cells(spark, edge, lambda s: R.null_or_blank_rules(s, "b", trim=False))
    assert got == [(1, "EMP_ID"), (1, "STATE"), (4, "ADDRESS"), (4, "COUNTRY"), (4, "FIRST_NAME"), (4, "STATE")]


def test_alerts_carry_values(spark, edge):
    _, numbered = edge
    rows = alerts(numbered, [R.allowed_values(numbered.schema, "STATE", STATES, "s")], with_values=True).collect()
    assert sorted((r.row_number, r.value) for r in rows) == [(1, ""), (2, "haryana"), (3, "Goa"), (4, None)]


def test_no_rules_give_no_alerts(spark, edge):
    _, numbered = edge
    assert alerts(numbered, []).count() == 0


def test_empty_input(spark):
    empty = spark.createDataFrame([], SCHEMA)
    numbered = number_by_key(empty, "EMP_ID")
    assert numbered.count() == 0
    assert alerts(numbered, R.null_or_blank_rules(empty.schema, "b")).count() == 0


def test_existing_row_number_column_is_rejected(spark):
    df = spark.createDataFrame([(1,)], "row_number int")
    with pytest.raises(ValueError):
        number_by_key(df)


def test_dotted_column_names(spark):
    df = spark.createDataFrame([(1, "a.b"), (2, None)], "`id` int, `x.y` string")
    numbered = number_by_key(df, "id")
    got = sorted((r.row_number, r.column_name) for r in alerts(
        numbered, R.special_chars_rules(df.schema, "s", ["x.y"]) + R.not_null_rules(df.schema, "n", ["x.y"])
    ).collect())
    assert got == [(1, "x.y"), (2, "x.y")]


def test_nested_columns_get_null_rules_only(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, None)], "id int, v array<float>")
    assert [r.column_name for r in R.special_chars_rules(df.schema, "s")] == ["id"]
    numbered = number_by_key(df, "id")
    got = [(r.row_number, r.column_name) for r in alerts(numbered, R.null_or_blank_rules(df.schema, "b")).collect()]
    assert got == [(2, "v")]


def test_dates_and_doubles_fail_the_sweep_on_their_text(spark):
    df = spark.sql("SELECT 1 AS id, DATE'2024-01-02' AS d, 2.5D AS x, -3 AS n, 4 AS p")
    got = sorted(r.column_name for r in alerts(df.withColumn("row_number", F.lit(1)),
                                                  R.special_chars_rules(df.schema, "s")).collect())
    assert got == ["d", "n", "x"]
