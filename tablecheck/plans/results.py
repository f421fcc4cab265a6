"""Storing suite results under a run id.

Alerts go to a results table partitioned by run_id and check name. The write
replaces the whole folder of its own run, checks without alerts included:
a rerun of the same run, or a restart after a run stopped midway, leaves
exactly one copy of that run's alerts, and other runs stay untouched. Spark
stages the new files and moves them into place at commit, so readers never
see a half-written run.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.plans.employee_suite import SUITE_ALERTS_SQL, employee_suite_run
from tablecheck.session import stable_path

RESULTS_SCHEMA = "row_number bigint, column_name string, run_id string, check_name string"
DEFAULT_RUN_ID = "2026-12-31"


def persist_alerts(alerts_df: DataFrame, path: str, run_id: str) -> None:
    """Write ``alerts_df`` (row_number, check_name, column_name) as run ``run_id``."""
    (alerts_df.select("row_number", "column_name", "check_name")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy("check_name")
     .parquet(f"{path}/run_id={quote(run_id, safe='')}"))


def read_run(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """The stored alerts of one run (partition values read as text, not as dates)."""
    return (spark.read.schema(RESULTS_SCHEMA).parquet(path)
            .where(F.col("run_id") == run_id)
            .select("run_id", "row_number", "check_name", "column_name"))


def persist_alerts_idempotent(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Compute the suite's alerts, store them under ``run_id`` and return that run's rows."""
    path = stable_path(spark, "persist_alerts_idempotent", data_dir)
    persist_alerts(employee_suite_run(spark, data_dir).alerts(), path, run_id)
    return read_run(spark, path, run_id)


PERSIST_ALERTS_IDEMPOTENT_SQL = (
    f"SELECT '{DEFAULT_RUN_ID}' AS run_id, row_number, check_name, column_name FROM ({SUITE_ALERTS_SQL})")
