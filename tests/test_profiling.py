"""Profiles and relationship jobs against DuckDB statements or exact recomputation."""

from __future__ import annotations

import pytest

from tablecheck.plans import profiling as pr
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (pr.state_typo_candidates, pr.STATE_TYPO_CANDIDATES_SQL),
    (pr.duplicate_emp_ids, pr.DUPLICATE_EMP_IDS_SQL),
    (pr.orphan_department_refs, pr.ORPHAN_DEPARTMENT_REFS_SQL),
    (pr.department_scorecard, pr.DEPARTMENT_SCORECARD_SQL),
    (pr.suggest_allowed_values, pr.SUGGEST_ALLOWED_VALUES_SQL),
    (pr.duplicate_person_clusters, pr.DUPLICATE_PERSON_CLUSTERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_profile_within_tolerance(spark, folder):
    d = data_dir(folder)
    got = {r.column_name: r for r in pr.column_profile_approx(spark, d).collect()}
    con = duck(d)
    cols = [r[0] for r in con.execute("DESCRIBE employees").fetchall()]
    assert list(got) == cols
    for c in cols:
        rows, nulls, distinct = con.execute(
            f"SELECT count(*), count(*) FILTER (WHERE {c} IS NULL), count(DISTINCT {c}) FROM employees").fetchone()
        r = got[c]
        assert (r.row_count, r.null_count) == (rows, nulls)
        if distinct < 100:
            assert r.approx_distinct == distinct, c
        else:
            assert abs(r.approx_distinct - distinct) <= 0.05 * distinct, c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_quantiles_within_rank_error(spark, folder):
    d = data_dir(folder)
    con = duck(d)
    for r in pr.approx_length_quantiles(spark, d).collect():
        c = r.column_name
        lengths = sorted(x[0] for x in con.execute(
            f"SELECT length({c}) FROM employees WHERE {c} IS NOT NULL").fetchall())
        n = len(lengths)
        assert r.non_null_count == n and r.max_length == max(lengths)
        for q, got in ((0.5, r.p50), (0.99, r.p99)):
            # Some value with this length has a rank within 1% of n of q * n.
            ranks = [i + 1 for i, v in enumerate(lengths) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (c, q)
