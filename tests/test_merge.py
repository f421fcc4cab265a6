"""Latest-record and upsert/delete semantics on small made-up feeds, and
micro-batch changelogs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tablecheck.operators.merge import latest_per_key, merge_events
from tablecheck.streaming import sinks

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def ts(hours: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


START = "k bigint, a string, h date, t timestamp_ntz"
CHANGES = "cid bigint, k bigint, op string, at timestamp_ntz, a string"


def _merge(spark, start_rows, change_rows):
    start = spark.createDataFrame(start_rows, START)
    changes = spark.createDataFrame(change_rows, CHANGES)
    out = merge_events(start, changes, "k", "t", "at", "cid", "op", ["a"], ["h"])
    return {r.k: (r.a, r.h, r.t) for r in out.collect()}


def test_latest_wins_and_ties_go_to_changes_then_larger_ids(spark):
    d = dt.date(2020, 5, 1)
    got = _merge(spark,
                 [(1, "start", d, ts(5)), (2, "start", d, ts(5)), (3, "start", None, ts(1))],
                 [(10, 1, "update", ts(5), "c10"), (11, 1, "update", ts(5), "c11"),   # tie: larger id
                  (12, 2, "update", ts(4), "old"),                                    # older: ignored
                  (13, 3, "update", ts(2), None)])                                    # nulls taken
    assert got == {1: ("c11", d, ts(5)), 2: ("start", d, ts(5)), 3: (None, None, ts(2))}


def test_deletes_inserts_and_unknown_ids(spark):
    got = _merge(spark,
                 [(1, "s", None, ts(0)), (2, "s", None, ts(0))],
                 [(20, 1, "delete", ts(1), None),
                  (21, 2, "delete", ts(1), None), (22, 2, "insert", ts(2), "back"),   # revived
                  (23, 9, "delete", ts(1), None),                                    # unknown: nothing
                  (24, 8, "insert", ts(3), "new"),                                   # new id
                  (25, 8, "UPDATE", ts(4), "ignored"), (26, 8, None, ts(5), "ignored")])
    assert got == {2: ("back", None, ts(2)), 8: ("new", None, ts(3))}


def test_latest_per_key_breaks_ties_by_other_columns(spark):
    df = spark.createDataFrame([(1, "b", ts(1)), (1, "a", ts(1)), (1, "z", ts(0)), (None, "x", ts(9))],
                               "k bigint, v string, t timestamp_ntz")
    assert [tuple(r) for r in latest_per_key(df, "k", "t", ["v"]).collect()] == [(1, "a", ts(1))]


def test_changelog_reads_the_latest_value_per_key(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="changelog-"), "t")
    sinks.write_batch_partition(spark.createDataFrame([(1, 10), (2, 20)], "k int, n int"), path, 0)
    sinks.write_batch_partition(spark.createDataFrame([(2, 21), (3, 30)], "k int, n int"), path, 1)
    sinks.write_batch_partition(spark.createDataFrame([(2, 21), (3, 30)], "k int, n int"), path, 1)   # replayed batch
    got = sinks.latest_per_key(spark.read.parquet(path), ["k"])
    assert sorted(map(tuple, got.collect())) == [(1, 10), (2, 21), (3, 30)]


def test_batch_partitions_replace_only_their_batch(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="batches-"), "t")
    sinks.write_batch_partition(spark.createDataFrame([(1,), (2,)], "x int"), path, 0)
    sinks.write_batch_partition(spark.createDataFrame([(3,)], "x int"), path, 1)
    sinks.write_batch_partition(spark.createDataFrame([(3,)], "x int"), path, 1)
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [1, 2, 3]
