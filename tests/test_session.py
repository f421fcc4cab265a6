"""Work folders, sizing settings and size-checked lookups."""

from __future__ import annotations

import re
import time

from tablecheck.llm.texts import stored
from tablecheck.operators.joins import join_lookup
from tablecheck.session import FREE_SHUFFLES, PARTITION_BYTES, sizing_conf, stable_path, work_root


def test_work_root_is_the_sessions_checkpoint_folder(spark):
    assert work_root(spark).rstrip("/") == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")


def test_stable_paths_depend_only_on_job_and_identity(spark):
    a = stable_path(spark, "job", "/data/x")
    assert a == stable_path(spark, "job", "/data/x")
    assert a != stable_path(spark, "job", "/data/y") and a != stable_path(spark, "other", "/data/x")
    assert a.startswith(work_root(spark))


def test_sizing_for_large_inputs():
    conf = sizing_conf(100 * 1024 ** 4)
    assert conf["spark.sql.shuffle.partitions"] == "409600"
    assert int(sizing_conf(10 * PARTITION_BYTES)["spark.sql.shuffle.partitions"]) == 10
    assert sizing_conf(0)["spark.sql.shuffle.partitions"] == "1"


def test_lookup_join_is_the_same_with_or_without_broadcast(spark):
    big = spark.range(1000).selectExpr("id % 7 AS k", "id")
    small = spark.range(5).selectExpr("id AS k", "id * 10 AS v")
    broadcast = sorted(map(tuple, join_lookup(big, small, "k", "left").collect()))
    shuffled = sorted(map(tuple, join_lookup(big, small, "k", "left", max_rows=2).collect()), key=repr)
    assert sorted(broadcast, key=repr) == shuffled


def test_stored_tables_give_back_the_disk_of_their_shuffles(spark):
    def shuffle_files():
        found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return set(re.findall(r"shuffle_\w+\.data", found.mkString(" ")))

    before = shuffle_files()
    assert len(stored(spark.range(1000).repartition(4, "id"), "numbers").collect()) == 1000
    for _ in range(50):  # the files go soon after the query ends
        if shuffle_files() <= before:
            break
        time.sleep(0.1)
    assert shuffle_files() <= before
    assert spark.conf.get(FREE_SHUFFLES) == "false"
