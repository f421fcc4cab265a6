"""Jobs over the staff change feed (CDC): replay removal, timeliness, latest
records, upsert merges (plain and validated), orphan changes, alert drift
after a merge and daily failure-rate anomalies.

A change is validated by the change rules: ``op_check`` on OP, and for
inserts and updates the country, state and name-blank checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.operators import rules as R
from tablecheck.operators.alerts import alerts, failed_checks
from tablecheck.operators.merge import DELETE, INSERT, MERGE_OPS, UPDATE, dedupe_by_key, latest_per_key, \
    merge_events
from tablecheck.plans.employee_suite import (
    ALLOWED_STATES,
    BLANK,
    COUNTRY,
    EMPLOYEES,
    REQUIRED_COUNTRY,
    STATE,
    suite_rules,
)
from tablecheck.session import scratch_path
from tablecheck.sources.tables import load_table

CHANGES = "employee_changes"
OP_CHECK = "op_check"
CHANGE_CHECK_NAMES = (OP_CHECK, COUNTRY, STATE, BLANK)
# Columns a change carries for the record it inserts or updates.
PAYLOAD = ("FIRST_NAME", "LAST_NAME", "ADDRESS", "CITY", "STATE", "COUNTRY", "DEPT_ID", "SALARY", "EMAIL")
STAFF_COLUMNS = ("EMP_ID", "FIRST_NAME", "LAST_NAME", "ADDRESS", "CITY", "STATE", "COUNTRY", "DEPT_ID",
                 "SALARY", "HIRE_DATE", "EMAIL", "UPDATED_AT")
# A change sent more than this long after it happened is late.
LATE_AFTER_HOURS = 24
# Trailing window and limits of the daily failure-rate baseline.
BASELINE_DAYS = 28
BASELINE_MIN_DAYS = 7
BASELINE_SIGMAS = 3.0


def change_rules(schema: T.StructType) -> list[R.Rule]:
    """op_check on OP; for OP exactly insert or update, the country, state and
    FIRST_NAME/LAST_NAME null-or-blank checks."""
    op = F.col("OP")
    upsert = op.isin([INSERT, UPDATE])
    out = [R.allowed_values(schema, "OP", list(MERGE_OPS), OP_CHECK)]
    conditional = [
        R.required_value(schema, "COUNTRY", REQUIRED_COUNTRY, COUNTRY),
        R.allowed_values(schema, "STATE", ALLOWED_STATES, STATE),
        R.null_or_blank(schema, "FIRST_NAME", BLANK),
        R.null_or_blank(schema, "LAST_NAME", BLANK),
    ]
    for r in conditional:
        out.append(R.Rule(r.check_name, r.column_name, F.coalesce(upsert, F.lit(False)) & r.failing(), r.value,
                          kind=r.kind))
    return out


def load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, CHANGES)


def deduped_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_by_key(load_changes(spark, data_dir), "CHANGE_ID")


def change_alerts(changes: DataFrame) -> DataFrame:
    """One row per failing (change, check, column)."""
    return alerts(changes, change_rules(changes.schema), id_cols=("CHANGE_ID",))


def change_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per CHANGE_ID, all columns unchanged (replays are exact copies)."""
    return deduped_changes(spark, data_dir)


def late_change_rows(spark: SparkSession, data_dir: str, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Changes sent more than ``hours`` after they happened, with the whole-second delay."""
    changes = deduped_changes(spark, data_dir)
    late = F.col("EMITTED_AT") > F.col("CHANGED_AT") + F.expr(f"INTERVAL {int(hours)} HOURS")
    return changes.where(late).select(
        "CHANGE_ID", "EMP_ID", "CHANGED_AT", "EMITTED_AT",
        F.timestamp_diff("SECOND", F.col("CHANGED_AT"), F.col("EMITTED_AT")).cast("bigint").alias("delay_seconds"))


# Rank accuracy of the delay quantiles: rank error at most n / accuracy.
DELAY_QUANTILE_ACCURACY = 10000


def change_feed_latency_profile(spark: SparkSession, data_dir: str, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per delivery batch (replays removed): changes, changes sent more than ``hours`` late,
    and the delay from CHANGED_AT to EMITTED_AT in whole seconds: approximate median and
    99th percentile (bounded sketches per batch) and exact maximum."""
    changes = deduped_changes(spark, data_dir)
    delay = F.timestamp_diff("SECOND", F.col("CHANGED_AT"), F.col("EMITTED_AT"))
    late = F.col("EMITTED_AT") > F.col("CHANGED_AT") + F.expr(f"INTERVAL {int(hours)} HOURS")
    return (changes.groupBy("BATCH_ID")
            .agg(F.count(F.lit(1)).cast("bigint").alias("change_count"),
                 F.count_if(late).cast("bigint").alias("late_changes"),
                 F.percentile_approx(delay, [0.5, 0.99], DELAY_QUANTILE_ACCURACY).alias("_q"),
                 F.max(delay).cast("bigint").alias("max_delay_seconds"))
            .select("BATCH_ID", "change_count", "late_changes",
                    F.col("_q")[0].cast("bigint").alias("p50_delay_seconds"),
                    F.col("_q")[1].cast("bigint").alias("p99_delay_seconds"),
                    "max_delay_seconds"))


def latest_records(employees: DataFrame) -> DataFrame:
    """One current row per staff id: latest UPDATED_AT, ties by the other columns ascending."""
    ties = [c for c in employees.columns if c not in ("EMP_ID", "UPDATED_AT")] + ["UPDATED_AT"]
    return latest_per_key(employees, "EMP_ID", "UPDATED_AT", ties)


def employee_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current staff row per non-null EMP_ID: the most recently updated one."""
    return latest_records(load_table(spark, data_dir, EMPLOYEES))


def upsert_merge(start: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply deduplicated changes to current records; latest event per staff id wins."""
    return merge_events(start, changes, "EMP_ID", "UPDATED_AT", "CHANGED_AT", "CHANGE_ID", "OP",
                        PAYLOAD, ["HIRE_DATE"])


def merged_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_merge(employee_latest_records(spark, data_dir), deduped_changes(spark, data_dir))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def employee_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff table after the change feed: written as the new staff table (a rerun
    with the same changes rewrites the same rows)."""
    return write_table(merged_staff(spark, data_dir), scratch_path(spark, "employee_upsert_merge"))


def validate_changes(changes: DataFrame) -> DataFrame:
    """Changes with ``failed_checks`` (distinct check names) and whether the merge accepts them:
    inserts and updates without alerts, and every delete."""
    rules = change_rules(changes.schema)
    checked = changes.withColumn("failed_checks", failed_checks(rules))
    accepted = (F.col("OP") == DELETE) | (F.col("OP").isin([INSERT, UPDATE]) & (F.size("failed_checks") == 0))
    return checked.withColumn("accepted", F.coalesce(accepted, F.lit(False)))


def validated_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only changes that pass validation; rejected changes go to a quarantine table
    with their failed checks. Both tables are rewritten, so a rerun leaves them unchanged."""
    base = scratch_path(spark, "validated_upsert_merge")
    checked = validate_changes(deduped_changes(spark, data_dir))
    write_table(checked.where(~F.col("accepted")).drop("accepted"), f"{base}/quarantine")
    accepted = checked.where(F.col("accepted")).drop("accepted", "failed_checks")
    merged = upsert_merge(employee_latest_records(spark, data_dir), accepted)
    return write_table(merged, f"{base}/staff")


def change_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates and deletes naming a staff id found neither in the export nor in an insert
    at or before the change."""
    changes = deduped_changes(spark, data_dir)
    known = load_table(spark, data_dir, EMPLOYEES).where(F.col("EMP_ID").isNotNull()).select("EMP_ID").distinct()
    # The earliest insert per id does not change with replays, so it reads the raw feed.
    first_insert = (load_changes(spark, data_dir).where(F.col("OP") == INSERT)
                    .groupBy("EMP_ID").agg(F.min("CHANGED_AT").alias("_first_insert")))
    targets = changes.where(F.col("OP").isin([UPDATE, DELETE])).select("CHANGE_ID", "EMP_ID", "OP", "CHANGED_AT")
    return (targets.join(known, "EMP_ID", "left_anti")
            .join(first_insert, "EMP_ID", "left")
            .where(F.col("_first_insert").isNull() | (F.col("_first_insert") > F.col("CHANGED_AT")))
            .select("CHANGE_ID", "EMP_ID", "OP", "CHANGED_AT"))


def keyed_suite_alerts(staff: DataFrame) -> DataFrame:
    """The four suite checks on the seven columns, keyed by EMP_ID."""
    return alerts(staff, suite_rules(staff.schema), id_cols=("EMP_ID",))


def alert_diff_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suite alerts per staff id before and after the merge: new, resolved or persisting."""
    key = ["EMP_ID", "check_name", "column_name"]
    before = keyed_suite_alerts(employee_latest_records(spark, data_dir)).withColumn("_b", F.lit(True))
    after = keyed_suite_alerts(merged_staff(spark, data_dir)).withColumn("_a", F.lit(True))
    status = (F.when(F.col("_b").isNull(), F.lit("new"))
              .when(F.col("_a").isNull(), F.lit("resolved"))
              .otherwise(F.lit("persisting")))
    return before.join(after, key, "full_outer").select(*key, status.alias("status"))


def daily_failure_rates(changes: DataFrame) -> DataFrame:
    """Per day of CHANGED_AT: changes, failing changes and their rate."""
    rules = change_rules(changes.schema)
    fails = F.lit(False)
    for r in rules:
        fails = fails | r.failing()
    return (changes.groupBy(F.to_date("CHANGED_AT").alias("day"))
            .agg(F.count(F.lit(1)).alias("change_count"), F.count_if(fails).alias("failing_changes"))
            .withColumn("rate", F.col("failing_changes") / F.col("change_count")))


def daily_alert_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose failure rate exceeds the trailing 28-day mean by more than three
    population standard deviations (with at least 7 baseline days)."""
    daily = daily_failure_rates(deduped_changes(spark, data_dir))
    # One row per calendar day: the baseline window is small whatever the data volume.
    day_number = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    trailing = Window.orderBy(day_number).rangeBetween(-BASELINE_DAYS, -1)
    scored = daily.select(
        "day", "change_count", "failing_changes", "rate",
        F.avg("rate").over(trailing).alias("baseline_mean"),
        F.stddev_pop("rate").over(trailing).alias("baseline_sd"),
        F.count("rate").over(trailing).alias("_days"),
    )
    return (scored.where((F.col("_days") >= BASELINE_MIN_DAYS)
                         & (F.col("rate") > F.col("baseline_mean") + BASELINE_SIGMAS * F.col("baseline_sd")))
            .select("day", F.col("change_count").cast("bigint"), F.col("failing_changes").cast("bigint"),
                    "rate", "baseline_mean", "baseline_sd"))


# ------------------------------------------------------------ equivalent SQL

_STAFF = ", ".join(STAFF_COLUMNS)
_STATES_SQL = ", ".join(f"'{v}'" for v in ALLOWED_STATES)
DEDUP_CHANGES_SQL = "SELECT DISTINCT * FROM employee_changes"
CHANGE_FEED_DEDUP_SQL = DEDUP_CHANGES_SQL

LATE_CHANGE_ROWS_SQL = f"""
SELECT CHANGE_ID, EMP_ID, CHANGED_AT, EMITTED_AT,
       CAST((epoch_us(EMITTED_AT) - epoch_us(CHANGED_AT)) // 1000000 AS BIGINT) AS delay_seconds
FROM ({DEDUP_CHANGES_SQL}) WHERE EMITTED_AT > CHANGED_AT + INTERVAL {LATE_AFTER_HOURS} HOURS"""

_TIES = ", ".join(f"{c} ASC NULLS FIRST" for c in STAFF_COLUMNS[1:])
LATEST_RECORDS_SQL = f"""
SELECT {_STAFF} FROM (
  SELECT *, row_number() OVER (PARTITION BY EMP_ID ORDER BY UPDATED_AT DESC, {_TIES}) AS rn
  FROM employees WHERE EMP_ID IS NOT NULL) WHERE rn = 1"""
EMPLOYEE_LATEST_RECORDS_SQL = LATEST_RECORDS_SQL

_CHANGE_FAILS_SQL = f"""(OP IS NULL OR OP NOT IN ('insert', 'update', 'delete')
  OR (OP IN ('insert', 'update') AND (COUNTRY IS NULL OR COUNTRY <> '{REQUIRED_COUNTRY}'
      OR STATE IS NULL OR STATE NOT IN ({_STATES_SQL})
      OR FIRST_NAME IS NULL OR trim(FIRST_NAME, ' ') = '' OR LAST_NAME IS NULL OR trim(LAST_NAME, ' ') = '')))"""


def _merge_sql(change_filter: str) -> str:
    payload = ", ".join(PAYLOAD)
    return f"""
WITH start AS ({LATEST_RECORDS_SQL}),
ch AS (SELECT * FROM ({DEDUP_CHANGES_SQL}) WHERE OP IN ('insert', 'update', 'delete') AND {change_filter}),
ev AS (
  SELECT EMP_ID, UPDATED_AT AS t, 0 AS prio, CAST(NULL AS BIGINT) AS cid, CAST(NULL AS VARCHAR) AS op,
         {payload}, HIRE_DATE AS keep_hire FROM start
  UNION ALL
  SELECT EMP_ID, CHANGED_AT, 1, CHANGE_ID, OP, {payload}, CAST(NULL AS DATE) FROM ch),
ranked AS (SELECT *, row_number() OVER (PARTITION BY EMP_ID ORDER BY t DESC, prio DESC, cid DESC NULLS LAST) AS rn,
                  max(keep_hire) OVER (PARTITION BY EMP_ID) AS hire FROM ev)
SELECT EMP_ID, FIRST_NAME, LAST_NAME, ADDRESS, CITY, STATE, COUNTRY, DEPT_ID, SALARY, hire AS HIRE_DATE, EMAIL,
       t AS UPDATED_AT
FROM ranked WHERE rn = 1 AND coalesce(op, '') <> 'delete'"""


EMPLOYEE_UPSERT_MERGE_SQL = _merge_sql("true")
VALIDATED_UPSERT_MERGE_SQL = _merge_sql(f"(OP = 'delete' OR NOT {_CHANGE_FAILS_SQL})")

CHANGE_ORPHANS_SQL = f"""
WITH ch AS ({DEDUP_CHANGES_SQL})
SELECT c.CHANGE_ID, c.EMP_ID, c.OP, c.CHANGED_AT FROM ch c
WHERE c.OP IN ('update', 'delete')
  AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.EMP_ID = c.EMP_ID)
  AND NOT EXISTS (SELECT 1 FROM ch i WHERE i.OP = 'insert' AND i.EMP_ID = c.EMP_ID AND i.CHANGED_AT <= c.CHANGED_AT)"""


def _keyed_alerts_sql(table: str) -> str:
    from tablecheck.plans.employee_suite import suite_conditions_sql
    return "\nUNION ALL\n".join(
        f"SELECT EMP_ID, '{k}' AS check_name, '{c}' AS column_name FROM {table} WHERE {cond}"
        for k, c, cond in suite_conditions_sql())


ALERT_DIFF_AFTER_CHANGES_SQL = f"""
WITH before_t AS ({LATEST_RECORDS_SQL}),
after_t AS ({EMPLOYEE_UPSERT_MERGE_SQL}),
b AS ({_keyed_alerts_sql('before_t')}),
a AS ({_keyed_alerts_sql('after_t')})
SELECT coalesce(b.EMP_ID, a.EMP_ID) AS EMP_ID, coalesce(b.check_name, a.check_name) AS check_name,
       coalesce(b.column_name, a.column_name) AS column_name,
       CASE WHEN b.EMP_ID IS NULL THEN 'new' WHEN a.EMP_ID IS NULL THEN 'resolved' ELSE 'persisting' END AS status
FROM b FULL OUTER JOIN a ON a.EMP_ID = b.EMP_ID AND a.check_name = b.check_name AND a.column_name = b.column_name"""

DAILY_ALERT_RATE_ANOMALIES_SQL = f"""
WITH ch AS ({DEDUP_CHANGES_SQL}),
d AS (SELECT CAST(CHANGED_AT AS DATE) AS day, count(*) AS change_count,
             count(*) FILTER (WHERE {_CHANGE_FAILS_SQL}) AS failing_changes FROM ch GROUP BY 1),
r AS (SELECT *, failing_changes / change_count AS rate FROM d),
s AS (SELECT r.*, (SELECT avg(p.rate) FROM r p WHERE p.day BETWEEN r.day - {BASELINE_DAYS} AND r.day - 1) AS baseline_mean,
             (SELECT stddev_pop(p.rate) FROM r p WHERE p.day BETWEEN r.day - {BASELINE_DAYS} AND r.day - 1) AS baseline_sd,
             (SELECT count(*) FROM r p WHERE p.day BETWEEN r.day - {BASELINE_DAYS} AND r.day - 1) AS n
      FROM r)
SELECT day, CAST(change_count AS BIGINT) AS change_count, CAST(failing_changes AS BIGINT) AS failing_changes,
       rate, baseline_mean, baseline_sd
FROM s WHERE n >= {BASELINE_MIN_DAYS} AND rate > baseline_mean + {BASELINE_SIGMAS} * baseline_sd"""

CHANGE_ALERTS_SQL = f"""
WITH ch AS ({DEDUP_CHANGES_SQL})
SELECT CHANGE_ID, 'op_check' AS check_name, 'OP' AS column_name FROM ch
  WHERE OP IS NULL OR OP NOT IN ('insert', 'update', 'delete')
UNION ALL SELECT CHANGE_ID, '{COUNTRY}', 'COUNTRY' FROM ch
  WHERE OP IN ('insert', 'update') AND (COUNTRY IS NULL OR COUNTRY <> '{REQUIRED_COUNTRY}')
UNION ALL SELECT CHANGE_ID, '{STATE}', 'STATE' FROM ch
  WHERE OP IN ('insert', 'update') AND (STATE IS NULL OR STATE NOT IN ({_STATES_SQL}))
UNION ALL SELECT CHANGE_ID, '{BLANK}', 'FIRST_NAME' FROM ch
  WHERE OP IN ('insert', 'update') AND (FIRST_NAME IS NULL OR trim(FIRST_NAME, ' ') = '')
UNION ALL SELECT CHANGE_ID, '{BLANK}', 'LAST_NAME' FROM ch
  WHERE OP IN ('insert', 'update') AND (LAST_NAME IS NULL OR trim(LAST_NAME, ' ') = '')"""
