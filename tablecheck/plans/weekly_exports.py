"""Jobs over the series of staff exports (``employee_exports``): whether an export may be published, which
alerts come and go between exports, and how far the values of a column shift."""

from __future__ import annotations

import datetime
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.operators.alerts import alerts, any_failure
from tablecheck.plans.employee_suite import CHECK_NAMES, SUITE_COLUMNS, suite_conditions_sql, suite_rules
from tablecheck.session import path_exists, stable_path
from tablecheck.sources.tables import load_table

EXPORTS = "employee_exports"
# An export with fewer rows than this part of the last published one is held back,
LEAST_ROWS = Fraction(9, 10)
# and so is one in which a check fails on a share of rows that is higher by more than this.
MOST_ADDED = Fraction(5, 100)
ROW_COUNT = "row_count"
DRIFT_COLUMNS = ("FIRST_NAME", "LAST_NAME", "ADDRESS", "CITY", "STATE", "COUNTRY")
# The alerts of all runs, and for each run a row without a check that tells which rows it has seen.
RUNS_SCHEMA = "EMP_ID bigint, check_name string, column_name string, seen string, run_id string"


@dataclass(frozen=True)
class Export:
    """Rows of an export, and on how many of them each check has an alert."""

    date: datetime.date
    rows: int
    failing: dict[str, int]

    def share(self, check: str) -> Fraction:
        return Fraction(self.failing[check], self.rows)


@dataclass(frozen=True)
class Decision:
    EXPORT_DATE: datetime.date
    row_count: int
    compared_with: datetime.date | None
    published: bool
    failed_conditions: list[str]


def judge_exports(exports: Iterable[Export]) -> list[Decision]:
    """Decides in date order. The first export is published; each later one is compared with the last
    published before it, so a bad export never becomes the measure of the next."""
    decisions, last = [], None
    for export in sorted(exports, key=lambda e: e.date):
        failed = []
        if last:
            failed = [check for check in export.failing if export.share(check) - last.share(check) > MOST_ADDED]
            if export.rows < LEAST_ROWS * last.rows:
                failed.append(ROW_COUNT)
        decisions.append(Decision(export.date, export.rows, last.date if last else None, not failed, sorted(failed)))
        if not failed:
            last = export
    return decisions


def export_publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decision per export: published, or held back with the conditions it failed.

    The rows of published exports go to the table ``published``, those of the others to ``held`` with their failed
    conditions, both partitioned by date. Every run writes both tables anew, so none holds an export twice
    and a corrected export moves from one to the other.
    """
    exports = load_table(spark, data_dir, EXPORTS)
    rules = suite_rules(exports.schema)
    measured = exports.groupBy("EXPORT_DATE").agg(F.count(F.lit(1)).alias(ROW_COUNT), *(
        F.count_if(any_failure([r for r in rules if r.check_name == check])).alias(check) for check in CHECK_NAMES))
    # One row per export, however many rows the exports have.
    found = [Export(r.EXPORT_DATE, r[ROW_COUNT], {check: r[check] for check in CHECK_NAMES}) for r in measured.collect()]
    decisions = spark.createDataFrame(judge_exports(found), "EXPORT_DATE date, row_count bigint, compared_with date, "
                                                            "published boolean, failed_conditions array<string>")
    path = stable_path(spark, "export_publish_gate", data_dir)
    judged = exports.join(F.broadcast(decisions.select("EXPORT_DATE", "published", "failed_conditions")), "EXPORT_DATE")
    for name, rows in (("published", judged.where("published").drop("failed_conditions")), ("held", judged.where("not published"))):
        rows.drop("published").write.mode("overwrite").partitionBy("EXPORT_DATE").parquet(f"{path}/{name}")
    return decisions


def numbered_exports(exports: DataFrame) -> DataFrame:
    """One row per export: EXPORT_DATE, number (from 1, by date), run_id, previous_run_id and row_count."""
    by_date = Window.orderBy("EXPORT_DATE")  # over one row per export
    run = F.col("EXPORT_DATE").cast("string")
    return (exports.groupBy("EXPORT_DATE").agg(F.count(F.lit(1)).alias("row_count"))
            .select("EXPORT_DATE", F.row_number().over(by_date).alias("number"), run.alias("run_id"),
                    F.lag(run).over(by_date).alias("previous_run_id"), "row_count"))


def beside_previous(df: DataFrame, key: list[str], value: Column) -> DataFrame:
    """``df`` has a row per export ``number`` and ``key``. Gives ``now`` and ``before``, the values in an export and in
    the previous one (null where absent), for every key found in either. Exports are not joined: each
    row is counted for its own export and for the next."""
    sides = df.select(*key, value.alias("_value"), "number", F.explode(F.array(F.lit(0), F.lit(1))).alias("_later"))
    return (sides.groupBy((F.col("number") + F.col("_later")).alias("number"), *key)
            .agg(F.max(F.when(F.col("_later") == 0, F.col("_value"))).alias("now"), F.max(F.when(F.col("_later") == 1, F.col("_value"))).alias("before")))


def check_new_exports(exports: DataFrame, path: str) -> None:
    """Store the alerts of the exports that the table at ``path`` lacks or has seen with other rows. All
    alerts of such a run are replaced, those of other runs stay and their exports aren't checked."""
    spark = exports.sparkSession
    runs = exports.withColumn("run_id", F.col("EXPORT_DATE").cast("string"))
    row = F.xxhash64(F.to_json(F.struct(*exports.columns))).cast("decimal(38,0)")
    seen = runs.groupBy("run_id").agg(F.concat_ws(" ", F.count(F.lit(1)), F.sum(row)).alias("seen"))
    if path_exists(spark, path):
        known = spark.read.schema(RUNS_SCHEMA).parquet(path).where("check_name is null")
        seen = seen.join(known, ["run_id", "seen"], "left_anti")
    due = seen.collect()  # one row per export
    if not due:
        return
    found = alerts(runs.where(F.col("run_id").isin([r.run_id for r in due])), suite_rules(exports.schema), id_cols=("run_id", "EMP_ID")).distinct()
    (found.unionByName(spark.createDataFrame(due, "run_id string, seen string"), allowMissingColumns=True)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))


def alert_trend_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export and check: its alerts, and how many were added and cleared since the previous export. An alert is a
    staff id, check and column. Only new or changed exports are checked; the others' alerts are stored."""
    exports = load_table(spark, data_dir, EXPORTS)
    path = stable_path(spark, "alert_trend_by_run", data_dir)
    check_new_exports(exports, path)
    runs = numbered_exports(exports)
    stored = spark.read.schema(RUNS_SCHEMA).parquet(path).where("check_name is not null").join(runs.select("run_id", "number"), "run_id")
    both = beside_previous(stored, ["EMP_ID", "check_name", "column_name"], F.lit(True))
    counts = both.groupBy("number", "check_name").agg(
        F.count("now").alias("alert_count"), F.count_if(F.col("now") & F.col("before").isNull()).alias("added"),
        F.count_if(F.col("before") & F.col("now").isNull()).alias("cleared"))
    every = runs.select("number", "run_id", "previous_run_id", F.explode(F.array(*map(F.lit, CHECK_NAMES))).alias("check_name"))
    return (every.join(counts, ["number", "check_name"], "left")
            .select("run_id", "previous_run_id", "check_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("alert_count", "added", "cleared"))))


def column_drift_by_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export (but the first) and column: half the summed difference of the values' shares from the previous export,
    from 0 for equal distributions to 1 for disjoint ones, and the distinct values that came and went."""
    exports = load_table(spark, data_dir, EXPORTS)
    runs = numbered_exports(exports)
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in DRIFT_COLUMNS))
    counts = exports.select("EXPORT_DATE", F.inline(cells)).groupBy("EXPORT_DATE", "column_name", "value").count()
    both = beside_previous(counts.join(runs, "EXPORT_DATE"), ["column_name", "value"], F.col("count") / F.col("row_count"))
    now, before = (F.coalesce(c, F.lit(0.0)) for c in ("now", "before"))
    known = F.col("value").isNotNull()
    drift = both.groupBy("number", "column_name").agg(
        (F.sum(F.abs(now - before)) / 2).alias("drift"), F.count_if(known & F.col("before").isNull()).alias("new_values"),
        F.count_if(known & F.col("now").isNull()).alias("gone_values"))
    return drift.join(runs.where("number > 1"), "number").select("EXPORT_DATE", "column_name", "drift", "new_values", "gone_values")


# ------------------------------------------------------------ equivalent SQL

_RUNS_SQL = """runs AS (SELECT EXPORT_DATE, lag(EXPORT_DATE) OVER (ORDER BY EXPORT_DATE) AS previous, count(*) AS row_count
         FROM employee_exports GROUP BY EXPORT_DATE)"""
_RUN_ALERTS_SQL = "\nUNION\n".join(f"SELECT EXPORT_DATE, EMP_ID, '{check}' AS check_name, '{c}' AS column_name FROM employee_exports WHERE {cond}"
                                   for check, c, cond in suite_conditions_sql(SUITE_COLUMNS))

ALERT_TREND_BY_RUN_SQL = f"""
WITH {_RUNS_SQL}, found AS ({_RUN_ALERTS_SQL}),
checks AS (SELECT unnest({list(CHECK_NAMES)}) AS check_name),
missing AS (SELECT *, EXISTS (FROM found b WHERE b.EXPORT_DATE = r.previous AND b.EMP_ID IS NOT DISTINCT FROM a.EMP_ID
                              AND b.check_name = a.check_name AND b.column_name = a.column_name) AS old
            FROM found a JOIN runs r USING (EXPORT_DATE)),
counts AS (SELECT EXPORT_DATE, check_name, count(*) AS n, count(*) FILTER (NOT old) AS added FROM missing GROUP BY ALL),
every AS (SELECT r.EXPORT_DATE, r.previous, check_name, coalesce(n, 0) AS n, coalesce(added, 0) AS added
          FROM runs r CROSS JOIN checks LEFT JOIN counts USING (EXPORT_DATE, check_name))
SELECT CAST(e.EXPORT_DATE AS VARCHAR), CAST(e.previous AS VARCHAR), e.check_name, e.n, e.added,
       CASE WHEN e.previous IS NULL THEN 0 ELSE p.n + e.added - e.n END
FROM every e LEFT JOIN every p ON p.EXPORT_DATE = e.previous AND p.check_name = e.check_name"""

COLUMN_DRIFT_BY_EXPORT_SQL = f"WITH {_RUNS_SQL}\n" + "\nUNION ALL\n".join(f"""
SELECT r.EXPORT_DATE, '{c}' AS column_name, sum(abs(v.now / r.row_count - v.before / p.row_count)) / 2 AS drift,
       count(*) FILTER (value IS NOT NULL AND v.before = 0), count(*) FILTER (value IS NOT NULL AND v.now = 0)
FROM runs r JOIN runs p ON p.EXPORT_DATE = r.previous,
     LATERAL (SELECT {c} AS value, count(*) FILTER (e.EXPORT_DATE = r.EXPORT_DATE) AS now, count(*) FILTER (e.EXPORT_DATE = r.previous) AS before
              FROM employee_exports e WHERE e.EXPORT_DATE IN (r.EXPORT_DATE, r.previous) GROUP BY {c}) v
GROUP BY r.EXPORT_DATE""" for c in DRIFT_COLUMNS)
