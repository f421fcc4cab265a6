"""CSV line parsing and the jobs over export files against DuckDB statements."""

from __future__ import annotations

import pytest

from tablecheck.plans import csv_exports as ce
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (ce.scan_typed, ce.SCAN_TYPED_SQL),
    (ce.scan_typed_null_tokens, ce.SCAN_TYPED_NULL_TOKENS_SQL),
    (ce.csv_malformed_lines, ce.CSV_MALFORMED_LINES_SQL),
    (ce.type_cast_failures, ce.TYPE_CAST_FAILURES_SQL),
    (ce.row_number_by_position, ce.ROW_NUMBER_BY_POSITION_SQL),
    (ce.csv_quality_suite, ce.CSV_QUALITY_SUITE_SQL),
    (ce.typed_quality_suite, ce.TYPED_QUALITY_SUITE_SQL),
    (ce.suite_per_export_file, ce.SUITE_PER_EXPORT_FILE_SQL),
    (ce.completeness_by_export_date, ce.COMPLETENESS_BY_EXPORT_DATE_SQL),
    (ce.csv_header_drift, ce.CSV_HEADER_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_suites_keep_malformed_lines_aside_and_record_counts(spark):
    import json
    import os

    from tablecheck.session import stable_path

    d = data_dir("odd")
    con = duck(d)
    for job in (ce.csv_quality_suite, ce.typed_quality_suite):
        job(spark, d)
        base = stable_path(spark, job.__name__, d)
        record = json.loads(open(os.path.join(base, "run.json")).read())
        want_bad = con.execute(f"SELECT count(*) FROM ({ce.CSV_MALFORMED_LINES_SQL})").fetchone()[0]
        want_read = con.execute(f"SELECT count(*) FROM ({ce.SCAN_TYPED_SQL})").fetchone()[0]
        assert record == {"records_read": want_read, "malformed_lines": want_bad}
        assert spark.read.parquet(os.path.join(base, "malformed")).count() == want_bad
