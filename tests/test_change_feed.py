"""Change-feed jobs against DuckDB statements."""

from __future__ import annotations

import pytest

from tablecheck.plans import change_feed as cf
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (cf.change_feed_dedup, cf.CHANGE_FEED_DEDUP_SQL),
    (cf.late_change_rows, cf.LATE_CHANGE_ROWS_SQL),
    (cf.employee_latest_records, cf.EMPLOYEE_LATEST_RECORDS_SQL),
    (cf.employee_upsert_merge, cf.EMPLOYEE_UPSERT_MERGE_SQL),
    (cf.validated_upsert_merge, cf.VALIDATED_UPSERT_MERGE_SQL),
    (cf.change_orphans, cf.CHANGE_ORPHANS_SQL),
    (cf.alert_diff_after_changes, cf.ALERT_DIFF_AFTER_CHANGES_SQL),
    (cf.daily_alert_rate_anomalies, cf.DAILY_ALERT_RATE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_change_alerts_match_sql(spark):
    d = data_dir("odd")
    changes = cf.deduped_changes(spark, d)
    assert_same(cf.change_alerts(changes), duck(d), cf.CHANGE_ALERTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_profile_against_exact_delays(spark, folder):
    d = data_dir(folder)
    con = duck(d)
    got = {r.BATCH_ID: r for r in cf.change_feed_latency_profile(spark, d).collect()}
    rows = con.execute(f"""SELECT BATCH_ID, (epoch_us(EMITTED_AT) - epoch_us(CHANGED_AT)) // 1000000 AS delay,
                                  EMITTED_AT > CHANGED_AT + INTERVAL 24 HOURS AS late
                           FROM ({cf.DEDUP_CHANGES_SQL})""").fetchall()
    by_batch = {}
    for batch, delay, late in rows:
        by_batch.setdefault(batch, []).append((delay, late))
    assert sorted(got) == sorted(by_batch)
    for batch, items in by_batch.items():
        delays = sorted(x for x, _ in items)
        r, n = got[batch], len(delays)
        assert (r.change_count, r.late_changes, r.max_delay_seconds) == (n, sum(1 for _, x in items if x), delays[-1])
        for q, value in ((0.5, r.p50_delay_seconds), (0.99, r.p99_delay_seconds)):
            ranks = [i + 1 for i, v in enumerate(delays) if v == value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
