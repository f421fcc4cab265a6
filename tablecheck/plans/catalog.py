"""Jobs driven by the rule catalog (``check_rules``).

The catalog is configuration: a few rows of rule definitions. It is read once
to build the rules as Column expressions; the checked tables themselves are
only ever processed by Spark, each read once for all of its rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.operators import rules as R
from tablecheck.operators.alerts import alerts, union_alerts
from tablecheck.operators.numbering import number_rows
from tablecheck.plans.employee_suite import EMPLOYEES
from tablecheck.sources.tables import load_table

CHECK_RULES = "check_rules"
CHANGES = "employee_changes"
DEPARTMENTS = "departments"
# The tables the catalog may target, with the key their rows are numbered by.
TARGET_KEYS = {EMPLOYEES: "EMP_ID", CHANGES: "CHANGE_ID", DEPARTMENTS: "DEPT_ID"}

RULE_SPEC_COLUMNS = ("rule_id", "target_table", "check_name", "column_name", "kind", "pattern", "allowed",
                     "min_length", "max_length", "enabled")


def enabled_rules(catalog: DataFrame, table: str) -> list[dict]:
    """The enabled rule definitions for ``table`` (a handful of configuration rows)."""
    rows = (catalog.where(F.col("enabled") & (F.col("target_table") == table))
            .select(*RULE_SPEC_COLUMNS).orderBy("rule_id").collect())
    return [r.asDict() for r in rows]


def build_rules(schema, specs: list[dict]) -> list[R.Rule]:
    return [R.rule_from_spec(schema, kind=s["kind"], column_name=s["column_name"], check_name=s["check_name"],
                             pattern=s["pattern"], allowed=s["allowed"], min_length=s["min_length"],
                             max_length=s["max_length"], rule_id=s["rule_id"])
            for s in specs]


def numbered_target(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A target table numbered 1..n by its key (staff rows with the full tie-break;
    change replays and other equal keys in any order)."""
    df = load_table(spark, data_dir, table)
    if table == EMPLOYEES:
        return number_rows(df, ["EMP_ID"])
    return number_rows(df, [TARGET_KEYS[table]], tie_break=False)


def rule_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the catalog's target tables: the checks of the enabled rules that name exactly this table and column,
    their number, and whether there is any. Of the tables only the column names are read."""
    columns = spark.createDataFrame([(table, c) for table in TARGET_KEYS for c in load_table(spark, data_dir, table).columns],
                                    "table_name string, column_name string")
    rules = (load_table(spark, data_dir, CHECK_RULES).where("enabled").groupBy(F.col("target_table").alias("table_name"), "column_name")
             .agg(F.array_sort(F.collect_set("check_name")).alias("checks"), F.count(F.lit(1)).alias("rule_count")))
    return (columns.join(rules, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", F.coalesce("checks", F.array().cast("array<string>")).alias("checks"),
                    F.coalesce("rule_count", F.lit(0)).alias("rule_count"), F.col("rule_count").isNotNull().alias("covered")))


RULE_CATALOG_COVERAGE_SQL = f"""
SELECT c.table_name, c.column_name, coalesce(list_sort(list(DISTINCT r.check_name) FILTER (r.rule_id IS NOT NULL)), []), count(r.rule_id), count(r.rule_id) > 0
FROM information_schema.columns c LEFT JOIN check_rules r ON r.enabled AND r.target_table = c.table_name AND r.column_name = c.column_name
WHERE c.table_name IN {tuple(TARGET_KEYS)} GROUP BY c.table_name, c.column_name"""


def catalog_alerts(spark: SparkSession, data_dir: str, table: str, catalog: DataFrame) -> DataFrame:
    """One alert per failing (row, rule) of the enabled rules targeting ``table``."""
    numbered = numbered_target(spark, data_dir, table)
    rules = build_rules(numbered.schema, enabled_rules(catalog, table))
    return alerts(numbered, rules, with_rule_id=True)


def suite_from_rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's enabled rules on the staff export."""
    catalog = load_table(spark, data_dir, CHECK_RULES)
    return catalog_alerts(spark, data_dir, EMPLOYEES, catalog).select(
        "row_number", "rule_id", "check_name", "column_name")


def multi_table_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enabled catalog rule on all three target tables in one job."""
    catalog = load_table(spark, data_dir, CHECK_RULES)
    parts = [catalog_alerts(spark, data_dir, t, catalog).select(
        F.lit(t).alias("table_name"), "row_number", "rule_id", "check_name", "column_name")
        for t in TARGET_KEYS]
    return union_alerts(parts)


def lint_catalog(catalog: DataFrame, table_columns: dict[str, list[str]]) -> DataFrame:
    """One row per (rule_id, problem) in the catalog, enabled or not.

    Regular expressions are compiled by the JVM's own regex engine (the one
    ``rlike`` uses) through ``try_reflect``, which yields null for an invalid one.
    """
    tables = F.create_map(*[x for t, cols in table_columns.items()
                            for x in (F.lit(t), F.array(*[F.lit(c) for c in cols]))])
    known_table = F.col("target_table").isin(list(table_columns))
    kind = F.col("kind")
    allowed = F.col("allowed")
    compiled = F.expr("try_reflect('java.util.regex.Pattern', 'compile', pattern)")
    lo, hi = F.col("min_length"), F.col("max_length")
    checks = {
        "unknown_table": ~known_table,
        "unknown_column": known_table & ~F.array_contains(F.element_at(tables, F.col("target_table")),
                                                          F.col("column_name")),
        "unknown_kind": ~kind.isin(list(R.RULE_KINDS)),
        "bad_pattern": (kind == "not_match_regex") & (F.col("pattern").isNull() | compiled.isNull()),
        "bad_values": kind.isin(list(R.SET_KINDS)) & (allowed.isNull() | (F.size(allowed) == 0)),
        "null_in_values": F.coalesce(F.exists(allowed, lambda x: x.isNull()), F.lit(False)),
        "bad_bounds": (kind == "length_between") & (
            (lo.isNull() & hi.isNull()) | (lo < 0) | (hi < 0) | (lo > hi)),
    }
    slots = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return (catalog.select("rule_id", F.explode(slots).alias("problem"))
            .where(F.col("problem").isNotNull()))


def rule_catalog_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems in the rule catalog: unknown tables, columns or kinds, broken patterns,
    bad value lists or bounds."""
    columns = {t: load_table(spark, data_dir, t).columns for t in TARGET_KEYS}
    return lint_catalog(load_table(spark, data_dir, CHECK_RULES), columns)


# ------------------------------------------------------------ equivalent SQL
# DuckDB statements that evaluate the catalog row by row (rows x rules), the
# plainest statement of the rule semantics.

_STAFF_COLUMNS = ("EMP_ID", "FIRST_NAME", "LAST_NAME", "ADDRESS", "CITY", "STATE", "COUNTRY", "DEPT_ID",
                  "SALARY", "HIRE_DATE", "EMAIL", "UPDATED_AT")
_CHANGE_COLUMNS = ("CHANGE_ID", "EMP_ID", "OP", "CHANGED_AT", "EMITTED_AT", "FIRST_NAME", "LAST_NAME", "ADDRESS",
                   "CITY", "STATE", "COUNTRY", "DEPT_ID", "SALARY", "EMAIL", "BATCH_ID")
_DEPARTMENT_COLUMNS = ("DEPT_ID", "DEPT_NAME", "STATE", "COUNTRY", "COST_CENTER", "OPENED_AT")

_FAILS_SQL = """CASE kind
    WHEN 'not_match_regex' THEN v IS NOT NULL AND regexp_matches(v, pattern)
    WHEN 'in_set' THEN v IS NOT NULL AND NOT list_contains(list_filter(allowed, lambda x: x IS NOT NULL), v)
    WHEN 'required_value' THEN v IS NULL OR NOT list_contains(list_filter(allowed, lambda x: x IS NOT NULL), v)
    WHEN 'allowed_values' THEN v IS NULL OR NOT list_contains(list_filter(allowed, lambda x: x IS NOT NULL), v)
    WHEN 'not_null' THEN v IS NULL
    WHEN 'length_between' THEN v IS NOT NULL AND ((min_length IS NOT NULL AND length(v) < min_length)
                                               OR (max_length IS NOT NULL AND length(v) > max_length))
    WHEN 'null_or_blank' THEN v IS NULL OR trim(v, ' ') = ''
    WHEN 'null_or_empty' THEN v IS NULL OR v = ''
  END"""


def _table_rules_sql(table: str, columns, order: str) -> str:
    value = "CASE r.column_name " + " ".join(
        f"WHEN '{c}' THEN CAST(n.{c} AS VARCHAR)" for c in columns) + " END"
    return f"""SELECT '{table}' AS table_name, n.row_number, r.rule_id, r.check_name, r.column_name, r.kind,
         r.pattern, r.allowed, r.min_length, r.max_length, {value} AS v
  FROM (SELECT row_number() OVER (ORDER BY {order}) AS row_number, * FROM {table}) n
  JOIN (SELECT * FROM check_rules WHERE enabled AND target_table = '{table}') r ON true"""


SUITE_FROM_RULE_CATALOG_SQL = f"""
WITH cells AS ({_table_rules_sql(EMPLOYEES, _STAFF_COLUMNS,
                                 ", ".join(f"{c} ASC NULLS FIRST" for c in _STAFF_COLUMNS))})
SELECT row_number, rule_id, check_name, column_name FROM cells WHERE {_FAILS_SQL}"""

MULTI_TABLE_SUITE_SQL = f"""
WITH cells AS (
  {_table_rules_sql(EMPLOYEES, _STAFF_COLUMNS, ", ".join(f"{c} ASC NULLS FIRST" for c in _STAFF_COLUMNS))}
  UNION ALL
  {_table_rules_sql(CHANGES, _CHANGE_COLUMNS, "CHANGE_ID")}
  UNION ALL
  {_table_rules_sql(DEPARTMENTS, _DEPARTMENT_COLUMNS, "DEPT_ID")})
SELECT table_name, row_number, rule_id, check_name, column_name FROM cells WHERE {_FAILS_SQL}"""


def _quoted(values) -> str:
    return ", ".join(f"'{x}'" for x in values)


_COLUMN_CASES = " ".join(
    f"WHEN target_table = '{t}' THEN [{_quoted(cols)}]"
    for t, cols in ((EMPLOYEES, _STAFF_COLUMNS), (CHANGES, _CHANGE_COLUMNS), (DEPARTMENTS, _DEPARTMENT_COLUMNS)))

# Pattern validity beyond null is left to the JVM check of the Spark job (RE2 and
# Java regex syntax differ); the catalog's patterns are valid in both.
RULE_CATALOG_LINT_SQL = f"""
SELECT rule_id, problem FROM (
  SELECT rule_id, unnest([
    CASE WHEN target_table NOT IN ({_quoted(TARGET_KEYS)}) THEN 'unknown_table' END,
    CASE WHEN target_table IN ({_quoted(TARGET_KEYS)}) AND NOT list_contains(
        CASE {_COLUMN_CASES} END, column_name) THEN 'unknown_column' END,
    CASE WHEN kind NOT IN ({_quoted(R.RULE_KINDS)}) THEN 'unknown_kind' END,
    CASE WHEN kind = 'not_match_regex' AND pattern IS NULL THEN 'bad_pattern' END,
    CASE WHEN kind IN ({_quoted(R.SET_KINDS)}) AND (allowed IS NULL OR len(allowed) = 0) THEN 'bad_values' END,
    CASE WHEN list_contains(list_transform(allowed, lambda x: x IS NULL), true) THEN 'null_in_values' END,
    CASE WHEN kind = 'length_between' AND ((min_length IS NULL AND max_length IS NULL) OR min_length < 0
         OR max_length < 0 OR min_length > max_length) THEN 'bad_bounds' END]) AS problem
  FROM check_rules) WHERE problem IS NOT NULL"""
