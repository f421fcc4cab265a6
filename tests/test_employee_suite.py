"""The staff-export suite and its derived jobs against DuckDB statements."""

from __future__ import annotations

import pytest

from tablecheck.plans import employee_suite as es
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (es.employee_quality_suite, es.SUITE_ALERTS_SQL),
    (es.unexpected_values, es.UNEXPECTED_VALUES_SQL),
    (es.failing_rows, es.FAILING_ROWS_SQL),
    (es.row_number_by_key, es.ROW_NUMBER_BY_KEY_SQL),
    (es.check_not_match_regex, es.CHECK_NOT_MATCH_REGEX_SQL),
    (es.check_in_set, es.CHECK_IN_SET_SQL),
    (es.check_not_null, es.CHECK_NOT_NULL_SQL),
    (es.check_length_between, es.CHECK_LENGTH_BETWEEN_SQL),
    (es.check_special_chars_column, es.CHECK_SPECIAL_CHARS_COLUMN_SQL),
    (es.check_special_chars, es.CHECK_SPECIAL_CHARS_SQL),
    (es.check_required_value, es.CHECK_REQUIRED_VALUE_SQL),
    (es.check_allowed_values, es.CHECK_ALLOWED_VALUES_SQL),
    (es.check_null_or_blank, es.CHECK_NULL_OR_BLANK_SQL),
    (es.check_null_or_empty, es.CHECK_NULL_OR_EMPTY_SQL),
    (es.record_count, es.RECORD_COUNT_SQL),
    (es.counts_by_column, es.COUNTS_BY_COLUMN_SQL),
    (es.counts_by_check, es.COUNTS_BY_CHECK_SQL),
    (es.domain_breakdown, es.DOMAIN_BREAKDOWN_SQL),
    (es.completeness_profile, es.COMPLETENESS_PROFILE_SQL),
    (es.reconcile_counts, es.RECONCILE_COUNTS_SQL),
    (es.alert_sample, es.ALERT_SAMPLE_SQL),
    (es.alerts_union, es.ALERTS_UNION_SQL),
    (es.top_failing_values, es.TOP_FAILING_VALUES_SQL),
    (es.quarantine_split, es.QUARANTINE_SPLIT_SQL),
    (es.expectation_suite_outcomes, es.EXPECTATION_SUITE_OUTCOMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_suite_records_rows_and_writes_summary(spark, tmp_path):
    import json

    d = data_dir("sf0.01")
    run = es.employee_suite_run(spark, d)
    found, observation = run.observed_alerts()
    n_alerts = found.count()
    assert observation.get["input_rows"] == spark.read.parquet(f"{d}/employees.parquet").count()
    run.write_summary(str(tmp_path / "summary.json"))
    doc = json.loads((tmp_path / "summary.json").read_text())
    assert doc["input_rows"] == observation.get["input_rows"]
    checks = doc["checks"]
    assert sorted(checks) == sorted(es.CHECK_NAMES)
    assert sum(v["alert_count"] for v in checks.values()) == n_alerts
    assert all(len(v["sample"]) == min(5, v["alert_count"]) for v in checks.values())
    report = {r.check_name: r for r in run.report(5).collect()}
    for name, v in checks.items():
        assert report[name].alert_count == v["alert_count"]
        assert [(e.row_number, e.COLUMN) for e in report[name].sample] == \
            [(e["row_number"], e["COLUMN"]) for e in v["sample"]]


def test_alert_report_matches_its_parts(spark):
    import json
    import os

    from tablecheck.session import stable_path

    d = data_dir("odd")
    report = {r.check_name: r for r in es.alert_report(spark, d).collect()}
    assert list(report) == list(es.CHECK_NAMES)
    con = duck(d)
    counts = dict(con.execute(f"SELECT check_name, count(*) FROM ({es.SUITE_ALERTS_SQL}) GROUP BY 1").fetchall())
    sample = con.execute(es.ALERT_SAMPLE_SQL).fetchall()
    for name, row in report.items():
        assert row.alert_count == counts.get(name, 0)
        want = [(rn, col) for check, rank, rn, col in sorted(sample, key=lambda x: (x[0], x[1])) if check == name]
        assert [(e.row_number, e.COLUMN) for e in row.sample] == want
    base = stable_path(spark, "alert_report", d)
    doc = json.loads(open(os.path.join(base, "report.json")).read())
    assert {k: v["alert_count"] for k, v in doc.items()} == {k: r.alert_count for k, r in report.items()}
    written = spark.read.json(os.path.join(base, "alerts"))
    got = sorted((r.row_number, r.check_name, r.COLUMN) for r in written.collect())
    want = sorted(con.execute(es.SUITE_ALERTS_SQL).fetchall())
    assert got == want


def test_expectation_failures_are_located_by_row_number(spark):
    d = data_dir("odd")
    run = es.employee_suite_run(spark, d)
    located = es.locate_expectation_failures(run)
    outcomes = {(r.expectation, r.column_name): r.unexpected_count
                for r in es.expectation_suite_outcomes(spark, d).collect()}
    assert {tuple(k.split(":")): v for k, v in located["located_rows"].items()} == outcomes
    counts = {r.check_name: r.alert_count for r in es.counts_by_check(spark, d).collect()}
    assert located["check_alerts"] == counts
