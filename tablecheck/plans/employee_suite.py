"""The staff-export quality suite and the jobs built on it.

The suite numbers the rows of ``employees`` once (EMP_ID order with a fixed
tie-break) and checks seven columns with four checks:

* ``special_characters_check``: the value's text holds a forbidden special
  character (commas are allowed in ADDRESS);
* ``country_check``: COUNTRY is null or not exactly the required country;
* ``state_check``: STATE is null or outside the allowed states;
* ``not_null_or_blank_check``: null, or empty after stripping spaces.

All 16 rules run in one projection over the numbered table. Counts are taken
from the input with one aggregate, never by collecting alerts.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.text import SPECIAL_CHARACTERS
from tablecheck.operators import rules as R
from tablecheck.operators import summary
from tablecheck.operators.alerts import alerts, any_failure, failed_checks, union_alerts
from tablecheck.operators.numbering import number_by_key
from tablecheck.operators.report import (
    alert_report as build_alert_report,
    alert_sample as build_alert_sample,
    write_alerts_json,
)
from tablecheck.session import scratch_path, stable_path
from tablecheck.streaming.sinks import write_small_text
from tablecheck.sources.tables import load_table

EMPLOYEES = "employees"

# The columns the suite checks, in table order.
SUITE_COLUMNS = ("EMP_ID", "FIRST_NAME", "LAST_NAME", "ADDRESS", "CITY", "STATE", "COUNTRY")

# The suite's result keys, in report order.
SPECIAL = "special_characters_check"
COUNTRY = "country_check"
STATE = "state_check"
BLANK = "not_null_or_blank_check"
CHECK_NAMES = (SPECIAL, COUNTRY, STATE, BLANK)

# The only country the suite accepts, and the states it allows.
REQUIRED_COUNTRY = "India"
ALLOWED_STATES = ("Haryana", "Karnataka", "Maharashtra")

# Upper bound on address length used by the length check.
ADDRESS_MAX_LENGTH = 400


def suite_rules(schema: T.StructType, columns: Sequence[str] = SUITE_COLUMNS, trim: bool = True) -> list[R.Rule]:
    """The 16 rules of the suite: special characters and null-or-blank on every
    checked column, the country rule and the state rule."""
    cols = list(columns)
    out = R.special_chars_rules(schema, SPECIAL, cols)
    if "COUNTRY" in cols:
        out.append(R.required_value(schema, "COUNTRY", REQUIRED_COUNTRY, COUNTRY))
    if "STATE" in cols:
        out.append(R.allowed_values(schema, "STATE", ALLOWED_STATES, STATE))
    out += R.null_or_blank_rules(schema, BLANK, cols, trim=trim)
    return out


def numbered_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """``employees`` with ``row_number`` 1..n: EMP_ID ascending, nulls first, the other
    columns in table order breaking ties."""
    return number_by_key(load_table(spark, data_dir, EMPLOYEES), "EMP_ID")


@dataclass
class SuiteRun:
    """A suite run over one numbered table: its rules, alerts and summaries."""

    source: DataFrame
    numbered: DataFrame
    rules: list[R.Rule]
    columns: tuple[str, ...] = SUITE_COLUMNS
    check_names: tuple[str, ...] = CHECK_NAMES

    def alerts(self, with_values: bool = False) -> DataFrame:
        return alerts(self.numbered, self.rules, with_values=with_values)

    def row_count(self) -> DataFrame:
        return summary.record_count(self.source)

    def counts(self) -> DataFrame:
        return summary.counts_by_check(self.source, self.rules, self.check_names)

    def sample(self, k: int = 5) -> DataFrame:
        return build_alert_sample(self.alerts(), self.columns, k)

    def report(self, k: int = 5) -> DataFrame:
        """Counts and samples per check from one alert projection (one job)."""
        return build_alert_report(self.alerts(), self.check_names, self.columns, k)

    def observed_alerts(self) -> tuple[DataFrame, Observation]:
        """The alerts, with an observation that records the number of input rows while
        the caller's action computes them (no extra pass)."""
        observation = Observation("suite_input")
        observed = self.numbered.observe(observation, F.count(F.lit(1)).alias("input_rows"))
        return alerts(observed, self.rules), observation

    def counted_alerts(self) -> tuple[DataFrame, Observation, Observation]:
        """The alerts with two observations filled by whatever action computes them: the
        input row count (``input_rows``) and the alerts per check (``c0``, ``c1``, ... in
        ``check_names`` order)."""
        rows_seen = Observation("suite_rows")
        per_check = Observation("suite_checks")
        numbered = self.numbered.observe(rows_seen, F.count(F.lit(1)).alias("input_rows"))
        found = alerts(numbered, self.rules).observe(
            per_check, *[F.count_if(F.col("check_name") == n).alias(f"c{i}") for i, n in enumerate(self.check_names)])
        return found, rows_seen, per_check

    def _assemble(self, counts: dict, sample_rows: list, input_rows: int | None) -> dict:
        sample = sorted(sample_rows, key=lambda r: (r.check_name, r.rank))
        return {
            "input_rows": input_rows,
            "checks": {
                n: {"alert_count": counts[f"c{i}"],
                    "sample": [{"row_number": r.row_number, "COLUMN": r.column_name}
                               for r in sample if r.check_name == n]}
                for i, n in enumerate(self.check_names)},
        }

    def summary(self, k: int = 5) -> dict:
        """Input row count, and per check (all of them, zeros included) its alert count and
        first ``k`` alerts, from a single pass: the counts are observed metrics of the pass
        that takes the bounded top-``k`` sample, so only ``k`` rows per check reach the driver."""
        found, rows_seen, per_check = self.counted_alerts()
        sample = build_alert_sample(found, self.columns, k).collect()
        return self._assemble(per_check.get, sample, rows_seen.get["input_rows"])

    def write_alerts_and_summary(self, alerts_path: str, k: int = 5) -> dict:
        """Write every alert as JSON records (one folder per check) and return the summary:
        the counts are observed during that write, the sample is one bounded top-k pass."""
        found, rows_seen, per_check = self.counted_alerts()
        write_alerts_json(found, alerts_path)
        sample = build_alert_sample(self.alerts(), self.columns, k).collect()
        return self._assemble(per_check.get, sample, rows_seen.get["input_rows"])

    def store_alerts(self, path: str, k: int = 5) -> tuple[DataFrame, dict]:
        """Write the alerts to a new table at ``path``; returns that table and the summary."""
        found, rows_seen, per_check = self.counted_alerts()
        found.write.parquet(path)
        stored = self.numbered.sparkSession.read.parquet(path)
        sample = build_alert_sample(stored, self.columns, k).collect()
        return stored, self._assemble(per_check.get, sample, rows_seen.get["input_rows"])

    def write_summary(self, path: str, k: int = 5) -> None:
        """The summary as one JSON document at ``path``."""
        write_small_text(self.numbered.sparkSession, path, json.dumps(self.summary(k)))


def employee_suite_run(spark: SparkSession, data_dir: str) -> SuiteRun:
    source = load_table(spark, data_dir, EMPLOYEES)
    numbered = number_by_key(source, "EMP_ID")
    return SuiteRun(source, numbered, suite_rules(source.schema))


# ---------------------------------------------------------------- the suite

def employee_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per failing (row, check, column) of the four checks.

    Rows are numbered once and checked once: the alerts are written to a new table, whose rows are
    returned. The summary (input row count, alert count of each of the four checks, zeros included,
    and their first five alerts) is counted in that write and kept as a document in the job's folder.
    """
    run = employee_suite_run(spark, data_dir)
    found, summary = run.store_alerts(scratch_path(spark, "employee_quality_suite"))
    write_small_text(spark, f"{stable_path(spark, 'employee_quality_suite', data_dir)}/summary.json", json.dumps(summary))
    return found


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The suite's alerts with the failing cell's text (null for a null cell)."""
    return employee_suite_run(spark, data_dir).alerts(with_values=True)


def failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full source rows with at least one alert, each with its row number."""
    run = employee_suite_run(spark, data_dir)
    return run.numbered.where(any_failure(run.rules))


def quarantine_frame(run: SuiteRun) -> DataFrame:
    return (run.numbered
            .withColumn("failed_checks", failed_checks(run.rules))
            .withColumn("quarantined", F.size("failed_checks") > 0))


QUARANTINE_COLUMNS = ["row_number", "EMP_ID", "FIRST_NAME", "LAST_NAME", "ADDRESS", "CITY", "STATE", "COUNTRY",
                      "DEPT_ID", "SALARY", "HIRE_DATE", "EMAIL", "UPDATED_AT", "quarantined", "failed_checks"]


def write_quarantine_split(run: SuiteRun, path: str) -> None:
    """Write two tables: ``clean`` with the numbered rows as they are, ``quarantine`` with the
    failing rows and the checks that each failed."""
    rows = quarantine_frame(run)
    rows.where(~F.col("quarantined")).drop("quarantined", "failed_checks").write.parquet(f"{path}/clean")
    rows.where(F.col("quarantined")).drop("quarantined").write.parquet(f"{path}/quarantine")


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source row with its number, whether it is quarantined and the checks it failed."""
    run = employee_suite_run(spark, data_dir)
    path = scratch_path(spark, "quarantine_split")
    write_quarantine_split(run, path)
    clean = spark.read.parquet(f"{path}/clean").withColumn("failed_checks", F.array().cast("array<string>"))
    failing = spark.read.parquet(f"{path}/quarantine")
    return (clean.withColumn("quarantined", F.lit(False)).unionByName(failing.withColumn("quarantined", F.lit(True)))
            .select(*QUARANTINE_COLUMNS))


def top_failing_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null failing values per check and column."""
    values = employee_suite_run(spark, data_dir).alerts(with_values=True).where(F.col("value").isNotNull())
    counted = values.groupBy("check_name", "column_name", "value").agg(F.count(F.lit(1)).alias("value_count"))
    order = Window.partitionBy("check_name", "column_name").orderBy(F.col("value_count").desc(), F.col("value").asc())
    return (counted.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("check_name", "column_name", F.col("rank").cast("int"), "value",
                    F.col("value_count").cast("bigint")))


# ----------------------------------------------------------- single checks

def _single_check(spark: SparkSession, data_dir: str, build) -> DataFrame:
    source = load_table(spark, data_dir, EMPLOYEES)
    numbered = number_by_key(source, "EMP_ID")
    return alerts(numbered, build(source.schema)).select("row_number", "column_name")


def check_not_match_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """EMAIL values holding white space or a second @ sign."""
    from tablecheck.functions.text import EMAIL_FORBIDDEN_PATTERN
    return _single_check(spark, data_dir,
                         lambda s: [R.not_match_regex(s, "EMAIL", EMAIL_FORBIDDEN_PATTERN, "email_check")])


def check_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null STATE values outside the allowed states; nulls pass."""
    return _single_check(spark, data_dir, lambda s: [R.in_set(s, "STATE", ALLOWED_STATES, STATE)])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every null cell of every column."""
    return _single_check(spark, data_dir, lambda s: R.not_null_rules(s, "not_null_check"))


def check_length_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values shorter than 1 character, or addresses longer than the address bound."""
    return _single_check(spark, data_dir, lambda s: R.length_rules(
        s, "length_check", min_value=1, max_by_column={"ADDRESS": ADDRESS_MAX_LENGTH}))


def check_special_chars_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADDRESS values with a forbidden special character (commas allowed)."""
    return _single_check(spark, data_dir, lambda s: [R.no_special_chars(s, "ADDRESS", SPECIAL)])


def check_special_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Special characters in the text of every column, numbers and dates included."""
    return _single_check(spark, data_dir, lambda s: R.special_chars_rules(s, SPECIAL))


def check_required_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """COUNTRY null or not exactly the required country."""
    return _single_check(spark, data_dir, lambda s: [R.required_value(s, "COUNTRY", REQUIRED_COUNTRY, COUNTRY)])


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """STATE null or outside the allowed states."""
    return _single_check(spark, data_dir, lambda s: [R.allowed_values(s, "STATE", ALLOWED_STATES, STATE)])


def check_null_or_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, empty or all-space cells in every column."""
    return _single_check(spark, data_dir, lambda s: R.null_or_blank_rules(s, BLANK))


def check_null_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or empty-string cells in every column (spaces pass)."""
    return _single_check(spark, data_dir, lambda s: R.null_or_blank_rules(s, BLANK, trim=False))


def row_number_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staff row unchanged plus a consecutive row number in EMP_ID order."""
    return numbered_employees(spark, data_dir)


# ------------------------------------------------------------------ counts

def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of staff rows, repeated rows and null ids included."""
    return summary.record_count(load_table(spark, data_dir, EMPLOYEES))


def counts_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing cells per check and checked column (16 rows, zeros included)."""
    source = load_table(spark, data_dir, EMPLOYEES)
    return summary.counts_by_column(source, suite_rules(source.schema))


def counts_by_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per check (four rows); cells are counted, so totals may exceed the row count."""
    source = load_table(spark, data_dir, EMPLOYEES)
    return summary.counts_by_check(source, suite_rules(source.schema), CHECK_NAMES)


def domain_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and state failures split into wrong non-null values and nulls."""
    source = load_table(spark, data_dir, EMPLOYEES)
    return summary.domain_breakdown(source, {"COUNTRY": [REQUIRED_COUNTRY], "STATE": list(ALLOWED_STATES)})


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column and empty strings per text column."""
    return summary.completeness_profile(load_table(spark, data_dir, EMPLOYEES))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures counted from the rules beside the alert rows the suite produced."""
    run = employee_suite_run(spark, data_dir)
    return summary.reconcile_counts(run.source, run.rules, run.alerts(), CHECK_NAMES)


# Expectation names of the expectation-style suite.
EXPECT_NOT_MATCH_REGEX = "not_match_regex"
EXPECT_IN_SET = "in_set"
EXPECT_NOT_NULL = "not_null"
EXPECT_LENGTH_BETWEEN = "length_between"


def expectation_rules(schema: T.StructType) -> list[tuple[str, R.Rule]]:
    """The expectation set: no special characters and not null on all seven columns,
    the country and state sets, and a minimum length of 1 on the text columns."""
    cols = list(SUITE_COLUMNS)
    out = [(EXPECT_NOT_MATCH_REGEX, r) for r in R.special_chars_rules(schema, SPECIAL, cols)]
    out.append((EXPECT_IN_SET, R.in_set(schema, "COUNTRY", [REQUIRED_COUNTRY], COUNTRY)))
    out.append((EXPECT_IN_SET, R.in_set(schema, "STATE", ALLOWED_STATES, STATE)))
    out += [(EXPECT_NOT_NULL, r) for r in R.not_null_rules(schema, BLANK, cols)]
    text_cols = [c for c in cols if c in summary.text_columns(schema)]
    out += [(EXPECT_LENGTH_BETWEEN, r) for r in R.length_rules(schema, BLANK, text_cols, min_value=1)]
    return out


def expectation_suite_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per expectation and column: element, missing and unexpected counts.

    Beside the outcomes, the failing rows of every expectation are located by row
    number (the suite's numbering) and the suite's alert count per check is taken in
    the same pass; both go into a reconciliation document next to the job's outputs.
    """
    run = employee_suite_run(spark, data_dir)
    path = scratch_path(spark, "expectation_suite_outcomes")
    located = locate_expectation_failures(run, f"{path}/located_rows")
    write_small_text(spark, f"{path}/reconciliation.json", json.dumps(located))
    return summary.expectation_outcomes(run.source, expectation_rules(run.source.schema))


def expectation_failures(run: SuiteRun) -> DataFrame:
    """Failing rows of each expectation located by row number, as the suite numbers them."""
    pairs = expectation_rules(run.source.schema)
    tagged = [R.Rule(name, r.column_name, r.fails, r.value) for name, r in pairs]
    return alerts(run.numbered, tagged).withColumnRenamed("check_name", "expectation")


def locate_expectation_failures(run: SuiteRun, path: str | None = None) -> dict:
    """Writes the failing rows of every expectation to the table ``path`` (default: a new one). Returns the number of
    located failing rows per expectation and column, and the suite's alerts per check,
    counted as observed metrics of one pass over the numbered table (nothing but the
    counts reaches the driver)."""
    pairs = expectation_rules(run.source.schema)
    tagged = [R.Rule(f"{name}:{r.column_name}", r.column_name, r.fails, r.value) for name, r in pairs]
    tagged += [R.Rule(f"check:{r.check_name}", r.column_name, r.fails, r.value) for r in run.rules]
    names = sorted({r.check_name for r in tagged})
    observed = Observation("located_failures")
    found = alerts(run.numbered, tagged).observe(
        observed, *[F.count_if(F.col("check_name") == n).alias(f"n{i}") for i, n in enumerate(names)])
    found.write.parquet(path or scratch_path(run.source.sparkSession, "located_rows"))
    counts = {n: observed.get[f"n{i}"] for i, n in enumerate(names)}
    return {
        "located_rows": {n: c for n, c in counts.items() if not n.startswith("check:")},
        "check_alerts": {n[len("check:"):]: counts.get(n, 0) for n in names if n.startswith("check:")},
    }


# ----------------------------------------------------------------- reports

def alert_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five alerts per check by column position, then row number."""
    return employee_suite_run(spark, data_dir).sample(5)


REPORT_ENTRY = "struct<row_number:bigint,COLUMN:string>"


def report_frame(spark: SparkSession, summary: dict) -> DataFrame:
    """The report rows (check_name, alert_count, sample) of a summary, as a small constant table."""
    rows = []
    for name, entry in summary["checks"].items():
        sample = F.array(*[F.struct(F.lit(e["row_number"]).cast("bigint").alias("row_number"),
                                    F.lit(e["COLUMN"]).alias("COLUMN")) for e in entry["sample"]])
        rows.append(F.struct(F.lit(name).alias("check_name"),
                             F.lit(entry["alert_count"]).cast("bigint").alias("alert_count"),
                             sample.cast(f"array<{REPORT_ENTRY}>").alias("sample")))
    return spark.range(1).select(F.inline(F.array(*rows)))


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per check (always all four): alert count and first five alerts. Writes all alerts
    as JSON records, one folder per check, and the report as one JSON document keyed
    by check name; the returned rows are that report."""
    run = employee_suite_run(spark, data_dir)
    base = stable_path(spark, "alert_report", data_dir)
    summary = run.write_alerts_and_summary(f"{base}/alerts")
    document = {name: entry for name, entry in summary["checks"].items()}
    write_small_text(spark, f"{base}/report.json", json.dumps(document))
    return report_frame(spark, summary)


def alerts_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state and null-or-blank checks assembled from their parts under one name each:
    wrong values plus nulls for the state, nulls plus blanks per column."""
    source = load_table(spark, data_dir, EMPLOYEES)
    numbered = number_by_key(source, "EMP_ID")
    s = source.schema
    state_col = F.col("STATE")
    state_parts = [
        R.in_set(s, "STATE", ALLOWED_STATES, STATE),
        R.Rule(STATE, "STATE", state_col.isNull(), state_col),
    ]
    blank_parts = []
    for c in SUITE_COLUMNS:
        col = F.col(c)
        blank_parts.append(R.Rule(BLANK, c, col.isNull(), col))
        if isinstance(s[c].dataType, T.StringType):
            blank_parts.append(R.Rule(BLANK, c, col.isNotNull() & (F.trim(col) == ""), col))
    return union_alerts([alerts(numbered, state_parts), alerts(numbered, blank_parts)])


# ------------------------------------------------------------ equivalent SQL
# DuckDB statements over the same tables (registered as views by name) that
# state what the jobs above return; the tests compare both.

_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in (
    "EMP_ID", "FIRST_NAME", "LAST_NAME", "ADDRESS", "CITY", "STATE", "COUNTRY",
    "DEPT_ID", "SALARY", "HIRE_DATE", "EMAIL", "UPDATED_AT"))
NUMBERED_EMPLOYEES_SQL = f"SELECT row_number() OVER (ORDER BY {_ORDER}) AS row_number, * FROM employees"
ALL_COLUMNS = ("EMP_ID", "FIRST_NAME", "LAST_NAME", "ADDRESS", "CITY", "STATE", "COUNTRY",
               "DEPT_ID", "SALARY", "HIRE_DATE", "EMAIL", "UPDATED_AT")
_TEXT_COLUMNS = ("FIRST_NAME", "LAST_NAME", "ADDRESS", "CITY", "STATE", "COUNTRY", "EMAIL")
_STATES_SQL = ", ".join(f"'{v}'" for v in ALLOWED_STATES)


def _sql_class(column: str) -> str:
    chars = SPECIAL_CHARACTERS.replace(",", "") if column == "ADDRESS" else SPECIAL_CHARACTERS
    return "[" + "".join("\\" + c for c in chars) + "]"


def _special_sql(c: str) -> str:
    return f"regexp_matches(CAST({c} AS VARCHAR), '{_sql_class(c)}')"


def _blank_sql(c: str) -> str:
    if c in _TEXT_COLUMNS:
        return f"({c} IS NULL OR trim({c}, ' ') = '')"
    return f"{c} IS NULL"


def _empty_sql(c: str) -> str:
    if c in _TEXT_COLUMNS:
        return f"({c} IS NULL OR {c} = '')"
    return f"{c} IS NULL"


def suite_conditions_sql(columns=SUITE_COLUMNS) -> list[tuple[str, str, str]]:
    parts = [(SPECIAL, c, _special_sql(c)) for c in columns]
    parts.append((COUNTRY, "COUNTRY", f"(COUNTRY IS NULL OR COUNTRY <> '{REQUIRED_COUNTRY}')"))
    parts.append((STATE, "STATE", f"(STATE IS NULL OR STATE NOT IN ({_STATES_SQL}))"))
    parts += [(BLANK, c, _blank_sql(c)) for c in columns]
    return parts


def _alerts_sql(parts, select="row_number, '{check}' AS check_name, '{col}' AS column_name") -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {select.format(check=k, col=c)} FROM numbered WHERE {cond}" for k, c, cond in parts)


SUITE_ALERTS_SQL = f"WITH numbered AS ({NUMBERED_EMPLOYEES_SQL})\n" + _alerts_sql(suite_conditions_sql())

UNEXPECTED_VALUES_SQL = f"WITH numbered AS ({NUMBERED_EMPLOYEES_SQL})\n" + _alerts_sql(
    suite_conditions_sql(),
    "row_number, '{check}' AS check_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value")


def _single_sql(parts) -> str:
    return f"WITH numbered AS ({NUMBERED_EMPLOYEES_SQL})\n" + _alerts_sql(
        parts, "row_number, '{col}' AS column_name")


CHECK_NOT_MATCH_REGEX_SQL = _single_sql(
    [("email_check", "EMAIL", "regexp_matches(EMAIL, '(?s)[ \\t\\n\\x0B\\f\\r]|@.*@')")])
CHECK_IN_SET_SQL = _single_sql([(STATE, "STATE", f"STATE IS NOT NULL AND STATE NOT IN ({_STATES_SQL})")])
CHECK_NOT_NULL_SQL = _single_sql([("n", c, f"{c} IS NULL") for c in ALL_COLUMNS])
CHECK_LENGTH_BETWEEN_SQL = _single_sql(
    [("l", c, f"length({c}) < 1" + (f" OR length({c}) > {ADDRESS_MAX_LENGTH}" if c == "ADDRESS" else ""))
     for c in _TEXT_COLUMNS])
CHECK_SPECIAL_CHARS_COLUMN_SQL = _single_sql([(SPECIAL, "ADDRESS", _special_sql("ADDRESS"))])
CHECK_SPECIAL_CHARS_SQL = _single_sql([(SPECIAL, c, _special_sql(c)) for c in ALL_COLUMNS])
CHECK_REQUIRED_VALUE_SQL = _single_sql(
    [(COUNTRY, "COUNTRY", f"COUNTRY IS NULL OR COUNTRY <> '{REQUIRED_COUNTRY}'")])
CHECK_ALLOWED_VALUES_SQL = _single_sql([(STATE, "STATE", f"STATE IS NULL OR STATE NOT IN ({_STATES_SQL})")])
CHECK_NULL_OR_BLANK_SQL = _single_sql([(BLANK, c, _blank_sql(c)) for c in ALL_COLUMNS])
CHECK_NULL_OR_EMPTY_SQL = _single_sql([(BLANK, c, _empty_sql(c)) for c in ALL_COLUMNS])

RECORD_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS record_count FROM employees"

COUNTS_BY_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS check_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS alert_count FROM employees"
    for k, c, cond in suite_conditions_sql())

COUNTS_BY_CHECK_SQL = (
    "SELECT check_name, CAST(sum(alert_count) AS BIGINT) AS alert_count FROM (\n"
    + COUNTS_BY_COLUMN_SQL + "\n) GROUP BY check_name")

DOMAIN_BREAKDOWN_SQL = f"""
SELECT 'COUNTRY' AS column_name,
  CAST(count(*) FILTER (WHERE COUNTRY IS NOT NULL AND COUNTRY <> '{REQUIRED_COUNTRY}') AS BIGINT) AS unexpected_count,
  CAST(count(*) FILTER (WHERE COUNTRY IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE COUNTRY IS NULL OR COUNTRY <> '{REQUIRED_COUNTRY}') AS BIGINT) AS alert_count
FROM employees
UNION ALL
SELECT 'STATE',
  CAST(count(*) FILTER (WHERE STATE IS NOT NULL AND STATE NOT IN ({_STATES_SQL})) AS BIGINT),
  CAST(count(*) FILTER (WHERE STATE IS NULL) AS BIGINT),
  CAST(count(*) FILTER (WHERE STATE IS NULL OR STATE NOT IN ({_STATES_SQL})) AS BIGINT)
FROM employees
"""

COMPLETENESS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    + (f"CAST(count(*) FILTER (WHERE length({c}) < 1) AS BIGINT)" if c in _TEXT_COLUMNS else "CAST(NULL AS BIGINT)")
    + " AS empty_count FROM employees"
    for c in ALL_COLUMNS)

RECONCILE_COUNTS_SQL = (
    "SELECT check_name, alert_count AS rule_count, alert_count, true AS agrees FROM (\n"
    + COUNTS_BY_CHECK_SQL + "\n)")

FAILING_ROWS_SQL = (
    f"WITH numbered AS ({NUMBERED_EMPLOYEES_SQL})\n"
    "SELECT * FROM numbered WHERE " + " OR ".join(f"({cond})" for _, _, cond in suite_conditions_sql()))

ROW_NUMBER_BY_KEY_SQL = NUMBERED_EMPLOYEES_SQL

_POSITION_SQL = "CASE column_name " + " ".join(
    f"WHEN '{c}' THEN {i + 1}" for i, c in enumerate(SUITE_COLUMNS)) + " END"

ALERT_SAMPLE_SQL = f"""
WITH alerts AS ({SUITE_ALERTS_SQL}),
ranked AS (
  SELECT check_name, row_number, column_name,
         row_number() OVER (PARTITION BY check_name ORDER BY {_POSITION_SQL}, row_number) AS rank
  FROM alerts)
SELECT check_name, CAST(rank AS INTEGER) AS rank, row_number, column_name FROM ranked WHERE rank <= 5
"""

ALERTS_UNION_SQL = f"""
WITH alerts AS ({SUITE_ALERTS_SQL})
SELECT * FROM alerts WHERE check_name IN ('{STATE}', '{BLANK}')
"""

TOP_FAILING_VALUES_SQL = f"""
WITH v AS ({UNEXPECTED_VALUES_SQL}),
c AS (SELECT check_name, column_name, value, count(*) AS value_count FROM v
      WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY check_name, column_name
                                   ORDER BY value_count DESC, value ASC) AS rank FROM c)
SELECT check_name, column_name, CAST(rank AS INTEGER) AS rank, value, CAST(value_count AS BIGINT) AS value_count
FROM r WHERE rank <= 10
"""

QUARANTINE_SPLIT_SQL = f"""
WITH numbered AS ({NUMBERED_EMPLOYEES_SQL}),
alerts AS ({_alerts_sql(suite_conditions_sql())}),
per_row AS (SELECT row_number, list_sort(list_distinct(list(check_name))) AS failed_checks
            FROM alerts GROUP BY row_number)
SELECT n.*, p.row_number IS NOT NULL AS quarantined,
       coalesce(p.failed_checks, CAST([] AS VARCHAR[])) AS failed_checks
FROM numbered n LEFT JOIN per_row p USING (row_number)
"""


def _expectation_sql() -> str:
    rows = []
    for c in SUITE_COLUMNS:
        rows.append((EXPECT_NOT_MATCH_REGEX, c, _special_sql(c)))
    rows.append((EXPECT_IN_SET, "COUNTRY", f"COUNTRY IS NOT NULL AND COUNTRY <> '{REQUIRED_COUNTRY}'"))
    rows.append((EXPECT_IN_SET, "STATE", f"STATE IS NOT NULL AND STATE NOT IN ({_STATES_SQL})"))
    for c in SUITE_COLUMNS:
        rows.append((EXPECT_NOT_NULL, c, f"{c} IS NULL"))
    for c in SUITE_COLUMNS:
        if c in _TEXT_COLUMNS:
            rows.append((EXPECT_LENGTH_BETWEEN, c, f"length({c}) < 1"))
    return "\nUNION ALL\n".join(
        f"SELECT '{e}' AS expectation, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS element_count, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing_count, "
        f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS unexpected_count, "
        f"count(*) FILTER (WHERE {cond}) = 0 AS success FROM employees"
        for e, c, cond in rows)


EXPECTATION_SUITE_OUTCOMES_SQL = _expectation_sql()
