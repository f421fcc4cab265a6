"""Properties that tie the checks together, and an exact CSV round trip."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tablecheck import alerts
from tablecheck.operators import rules as R
from tablecheck.plans import employee_suite as es
from tablecheck.sources.csv_lines import parse_lines
from tests.conftest import data_dir


def _cells(numbered, rules):
    return {(r.row_number, r.column_name) for r in alerts(numbered, rules).collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_check_relations(spark, folder):
    numbered = es.numbered_employees(spark, data_dir(folder))
    s = numbered.schema
    allowed = _cells(numbered, [R.allowed_values(s, "STATE", es.ALLOWED_STATES, "c")])
    in_set = _cells(numbered, [R.in_set(s, "STATE", es.ALLOWED_STATES, "c")])
    nulls = _cells(numbered, [R.not_null(s, "STATE", "c")])
    assert allowed == in_set | nulls and not (in_set & nulls)
    cols = list(es.SUITE_COLUMNS)
    blank = _cells(numbered, R.null_or_blank_rules(s, "c", cols))
    empty = _cells(numbered, R.null_or_blank_rules(s, "c", cols, trim=False))
    assert empty <= blank
    counts = {r.check_name: r.alert_count for r in es.counts_by_check(spark, data_dir(folder)).collect()}
    produced = {r.check_name: r["count"] for r in
                es.employee_quality_suite(spark, data_dir(folder)).groupBy("check_name").count().collect()}
    assert counts == {n: produced.get(n, 0) for n in es.CHECK_NAMES}


def test_csv_round_trip(spark):
    # Made-up values with the characters that make CSV hard: commas, quotes, spaces.
    rng = random.Random(11)
    alphabet = ['a', 'Z', 'é', ' ', ',', '"', ';', '-', '1', '\t']
    rows = [[("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))) for _ in range(3)]
            for _ in range(300)]
    lines = [("f", 1, "A,B,C")]
    for i, row in enumerate(rows):
        buf = io.StringIO()
        csv.writer(buf, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]), lineterminator="").writerow(row)
        lines.append(("f", i + 2, buf.getvalue()))
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    parsed = parse_lines(df, ("A", "B", "C"))
    got = {r.line_no: (r.A, r.B, r.C) for r in parsed.records.collect()}
    want = {i + 2: tuple(v if v != "" else None for v in row) for i, row in enumerate(rows)}
    assert parsed.malformed.count() == 0
    assert got == want


def test_numbers_of_text_match_their_values(spark):
    d = data_dir("odd")
    df = spark.read.parquet(f"{d}/employees.parquet").select("EMP_ID", "SALARY", "HIRE_DATE")
    rows = alerts(df.withColumn("row_number", F.monotonically_increasing_id()),
                  R.special_chars_rules(df.schema, "s"), with_values=True).collect()
    for r in rows:
        if r.column_name == "EMP_ID":
            assert r.value.startswith("-")
        else:
            assert any(ch in r.value for ch in ".-")
