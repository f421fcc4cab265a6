"""Streaming jobs: final results equal the batch statements, also across restarts."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablecheck.plans import change_feed as cf
from tablecheck.streaming import change_feed as sc
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

JOBS = [
    (sc.change_feed_validation_stream, sc.CHANGE_FEED_VALIDATION_STREAM_SQL),
    (sc.change_feed_hourly_alerts, sc.CHANGE_FEED_HOURLY_ALERTS_SQL),
    (sc.batch_quality_summary, sc.BATCH_QUALITY_SUMMARY_SQL),
    (sc.streaming_upsert_merge, sc.STREAMING_UPSERT_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_stream_matches_batch(spark, job, sql):
    d = data_dir("sf0.01")
    assert_same(job(spark, d), duck(d), sql)
    # A second run finds nothing new and leaves the result unchanged.
    assert_same(job(spark, d), duck(d), sql)


def _deliveries(spark, source_dir, target, pieces):
    """Split the change feed into delivery files in EMITTED_AT order (replays stay where they are)."""
    changes = spark.read.parquet(os.path.join(source_dir, "employee_changes.parquet"))
    ordered = changes.withColumn("_piece", F.ntile(pieces).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("EMITTED_AT", "CHANGE_ID")))
    for i in range(1, pieces + 1):
        (ordered.where(F.col("_piece") == i).drop("_piece").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(target, f"part{i:03d}")))
    return [os.path.join(target, f"part{i:03d}") for i in range(1, pieces + 1)]


@pytest.mark.parametrize("kind", ["validation", "hourly", "summary", "upsert"])
def test_restart_in_the_middle(spark, kind):
    """Deliver the feed in pieces, stop after some, restart: the final result matches batch."""
    d = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-restart-")
    pieces = _deliveries(spark, d, os.path.join(work, "pieces"), 6)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    paths = sc.StreamPaths(os.path.join(work, "out"), os.path.join(work, "ck"))
    start = cf.employee_latest_records(spark, d)
    starters = {
        "validation": lambda: sc.start_validation_stream(spark, landing, paths, max_files_per_trigger=1),
        "hourly": lambda: sc.start_hourly_alerts_stream(spark, landing, paths, max_files_per_trigger=1),
        "summary": lambda: sc.start_batch_summary_stream(spark, landing, paths, max_files_per_trigger=1),
        "upsert": lambda: sc.start_upsert_stream(spark, start, landing, paths, max_files_per_trigger=1),
    }
    for batch in (pieces[:2], pieces[2:5], pieces[5:]):
        for p in batch:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.link(os.path.join(p, f), os.path.join(landing, f"{os.path.basename(p)}-{f}"))
        starters[kind]()
    if kind == "validation":
        result, sql = spark.read.schema(sc.ALERT_SCHEMA).parquet(paths.output), sc.CHANGE_FEED_VALIDATION_STREAM_SQL
    elif kind == "hourly":
        result, sql = sc.read_latest(spark, paths.output, sc.HOURLY_SCHEMA, ["hour_start"]), \
            sc.CHANGE_FEED_HOURLY_ALERTS_SQL
    elif kind == "summary":
        result, sql = sc.read_latest(spark, paths.output, sc.BATCH_SUMMARY_SCHEMA, ["BATCH_ID"]), \
            sc.BATCH_QUALITY_SUMMARY_SQL
    else:
        result, sql = sc.current_staff(spark, paths).select(*start.columns), sc.STREAMING_UPSERT_MERGE_SQL
    assert_same(result, duck(d), sql)


def test_validation_stream_with_bounded_replay_state(spark):
    d = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-horizon-")
    paths = sc.StreamPaths(os.path.join(work, "out"), os.path.join(work, "ck"))
    sc.start_validation_stream(spark, os.path.join(d, "employee_changes.parquet"), paths, dedup_horizon="3650 days")
    assert_same(spark.read.schema(sc.ALERT_SCHEMA).parquet(paths.output), duck(d),
                sc.CHANGE_FEED_VALIDATION_STREAM_SQL)


def test_stored_staff_equals_the_merge_after_each_batch(spark, tmp_path):
    """Made-up changes: an older one arrives after a delete, the id returns, and a batch runs again."""
    staff = ("EMP_ID bigint, FIRST_NAME string, LAST_NAME string, ADDRESS string, CITY string, STATE string, COUNTRY string, "
             "DEPT_ID bigint, SALARY double, HIRE_DATE date, EMAIL string, UPDATED_AT timestamp_ntz")
    hired = datetime.date(2020, 1, 1)

    def at(hour):
        return datetime.datetime(2026, 1, 1, hour)

    def change(number, op, emp_id, name, hour):
        return number, op, emp_id, name, *["x"] * 5, 1, 1.0, "m", at(hour)

    start = spark.createDataFrame([(i, "old", *["x"] * 5, 1, 1.0, hired, "m", at(5)) for i in (1, 2)], staff)
    feed = ("CHANGE_ID bigint, OP string, EMP_ID bigint, FIRST_NAME string, LAST_NAME string, ADDRESS string, CITY string, STATE string, "
            "COUNTRY string, DEPT_ID bigint, SALARY double, EMAIL string, CHANGED_AT timestamp_ntz")
    paths = sc.StreamPaths(str(tmp_path / "out"), str(tmp_path / "progress"))
    batches = [([change(1, "delete", 1, None, 8), change(2, "update", 2, "early", 4)], {2: "old"}),
               ([change(3, "update", 1, "late", 7), change(4, "insert", 3, "new", 7)], {2: "old", 3: "new"}),
               ([change(5, "insert", 1, "back", 9), change(5, "insert", 1, "back", 9)], {1: "back", 2: "old", 3: "new"})]
    for number, (rows, expected) in enumerate(batches):
        spark.createDataFrame(rows, feed).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        sc.start_upsert_stream(spark, start, str(tmp_path / "feed"), paths)
        found = sc.current_staff(spark, paths).collect()
        assert {r.EMP_ID: r.FIRST_NAME for r in found} == expected
        assert {r.EMP_ID: r.HIRE_DATE for r in found} == {i: hired if i < 3 else None for i in expected}
        if number == 1:  # stopped after the write, before progress was stored
            for name in (f"{number}", f".{number}.crc"):
                (tmp_path / "progress" / "commits" / name).unlink(missing_ok=True)
