"""Run-id results table: reruns replace their own run, other runs stay."""

from __future__ import annotations

import os
import tempfile

from tablecheck.plans import results as rs
from tablecheck.plans.employee_suite import employee_suite_run
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, rows_of_spark


def test_rerun_replaces_only_its_run(spark):
    d = data_dir("odd")
    path = os.path.join(tempfile.mkdtemp(prefix="results-"), "alerts")
    alerts = employee_suite_run(spark, d).alerts()
    rs.persist_alerts(alerts.limit(10), path, "2026-12-30")
    rs.persist_alerts(alerts, path, "2026-12-31")
    rs.persist_alerts(alerts, path, "2026-12-31")
    assert_same(rs.read_run(spark, path, "2026-12-31"), duck(d), rs.PERSIST_ALERTS_IDEMPOTENT_SQL)
    assert len(rows_of_spark(rs.read_run(spark, path, "2026-12-30"))) == 10


def test_job_matches_sql(spark):
    d = data_dir("sf0.01")
    rs.persist_alerts_idempotent(spark, d)
    assert_same(rs.persist_alerts_idempotent(spark, d), duck(d), rs.PERSIST_ALERTS_IDEMPOTENT_SQL)
