"""Salary and hire-date anomalies against DuckDB statements."""

from __future__ import annotations

import pytest

from tablecheck.plans import anomalies as an
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [(an.salary_anomalies, an.SALARY_ANOMALIES_SQL), (an.hire_date_anomalies, an.HIRE_DATE_ANOMALIES_SQL),
         (an.null_token_cells, an.NULL_TOKEN_CELLS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_a_small_department_is_compared_with_all_staff(spark, tmp_path):
    # The added row is made up for the test: the only one of its department, paid in the wrong unit.
    duck(data_dir("sf0.001")).execute(f"""
        COPY (SELECT * FROM employees UNION ALL
              (SELECT * REPLACE (-7 AS EMP_ID, 987654 AS DEPT_ID, 1e9 AS SALARY) FROM employees LIMIT 1))
        TO '{tmp_path}/employees.parquet' (FORMAT parquet)""")
    found = an.salary_anomalies(spark, str(tmp_path))
    assert [r["reason"] for r in found.where("EMP_ID = -7").collect()] == ["out_of_scale"]
    assert_same(found, duck(str(tmp_path)), an.SALARY_ANOMALIES_SQL)
