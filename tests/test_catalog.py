"""Rule-catalog jobs against DuckDB statements, and lint on a made-up catalog."""

from __future__ import annotations

import pytest

from tablecheck.plans import catalog as cat
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (cat.suite_from_rule_catalog, cat.SUITE_FROM_RULE_CATALOG_SQL),
    (cat.multi_table_suite, cat.MULTI_TABLE_SUITE_SQL),
    (cat.rule_catalog_lint, cat.RULE_CATALOG_LINT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_lint_finds_every_problem(spark):
    # A made-up catalog with one defect per rule.
    rows = [
        (1, "nowhere", "c", "x", "not_null", None, None, None, None, True),
        (2, "employees", "c", "NOPE", "not_null", None, None, None, None, True),
        (3, "employees", "c", "EMAIL", "sometimes", None, None, None, None, False),
        (4, "employees", "c", "EMAIL", "not_match_regex", "[a-", None, None, None, True),
        (5, "employees", "c", "EMAIL", "not_match_regex", None, None, None, None, True),
        (6, "employees", "c", "STATE", "in_set", None, [], None, None, True),
        (7, "employees", "c", "STATE", "allowed_values", None, ["A", None], None, None, True),
        (8, "employees", "c", "STATE", "length_between", None, None, 5, 2, True),
        (9, "employees", "c", "STATE", "length_between", None, None, None, None, True),
        (10, "employees", "c", "STATE", "length_between", None, None, -1, None, True),
        (11, "employees", "c", "STATE", "required_value", None, None, None, None, True),
        (12, "employees", "c", "STATE", "not_null", None, None, None, None, True),
    ]
    schema = ("rule_id bigint, target_table string, check_name string, column_name string, kind string, "
              "pattern string, allowed array<string>, min_length int, max_length int, enabled boolean")
    catalog = spark.createDataFrame(rows, schema)
    got = {(r.rule_id, r.problem) for r in cat.lint_catalog(catalog, {"employees": ["EMAIL", "STATE"]}).collect()}
    assert got == {(1, "unknown_table"), (2, "unknown_column"), (3, "unknown_kind"), (4, "bad_pattern"),
                   (5, "bad_pattern"), (6, "bad_values"), (7, "null_in_values"), (8, "bad_bounds"),
                   (9, "bad_bounds"), (10, "bad_bounds"), (11, "bad_values")}
