"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

import re

import pytest

from tablecheck import alerts, number_by_key
from tablecheck.operators import rules as R
from tablecheck.plans import change_feed as cf
from tablecheck.plans import csv_exports as ce
from tablecheck.plans import employee_suite as es
from tablecheck.plans import profiling as pr
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet|Scan parquet", plan))


JOBS = [es.employee_quality_suite, es.counts_by_check, es.alert_sample, es.top_failing_values,
        ce.csv_quality_suite, cf.employee_upsert_merge, cf.alert_diff_after_changes, pr.department_scorecard]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_plan(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scans_do_not_grow_with_rules(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/employees.parquet")
    numbered = number_by_key(df, "EMP_ID")
    one = plan_of(alerts(numbered, [R.not_null(df.schema, "EMP_ID", "n")]))
    many = plan_of(alerts(numbered, es.suite_rules(df.schema) + R.null_or_blank_rules(df.schema, "b")))
    assert scans(one) == scans(many)


def test_alerts_read_only_the_columns_they_check(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/employees.parquet")
    plan = plan_of(alerts(number_by_key(df, "EMP_ID"), [R.not_null(df.schema, "EMAIL", "n")]))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert any("EMAIL" in s and "ADDRESS" not in s for s in schemas)


def test_no_single_partition_exchange_of_rows(spark):
    """The suite's alerts move no rows through a single partition (no global window)."""
    text = plan_of(es.employee_quality_suite(spark, data_dir("sf0.01")))
    assert "SinglePartition" not in text
    assert "row_number()" not in text
