"""Streaming jobs over the staff change feed.

Each job reads the change-feed table as a stream of its files, keeps its
progress in a checkpoint folder and writes to an output that tolerates a
rerun of any micro-batch, so a stop and restart neither loses nor repeats
work. ``trigger`` defaults to processing everything available and stopping;
a long-running deployment passes a processing-time trigger instead.

Replays (rows repeating a CHANGE_ID) are dropped with Spark's streaming
deduplication, whose state holds one key per change id. ``dedup_horizon``
bounds that state when replays are known to arrive within a horizon of
their EMITTED_AT.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecheck.operators.alerts import alerts
from tablecheck.operators.merge import DELETE, change_events, micros, reduce_events
from tablecheck.plans.change_feed import (
    CHANGE_ALERTS_SQL,
    CHANGES,
    DEDUP_CHANGES_SQL,
    EMPLOYEE_UPSERT_MERGE_SQL,
    PAYLOAD,
    change_rules,
    employee_latest_records,
)
from tablecheck.plans.employee_suite import BLANK, COUNTRY, EMPLOYEES, STATE
from tablecheck.session import file_fingerprint, stable_path, table_path
from tablecheck.streaming.sinks import (
    BATCH_COLUMN,
    is_dir,
    latest_per_key,
    newest_version,
    stream_parquet,
    version_path,
    write_batch_partition,
)

ALERT_SCHEMA = "CHANGE_ID bigint, check_name string, column_name string"
HOURLY_SCHEMA = "hour_start timestamp_ntz, change_count bigint, failing_changes bigint, alert_count bigint"
BATCH_SUMMARY_SCHEMA = ("BATCH_ID bigint, change_count bigint, failing_changes bigint, alert_count bigint, "
                        "op_alerts bigint, country_alerts bigint, state_alerts bigint, blank_alerts bigint")


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output and its progress."""

    output: str
    checkpoint: str

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, source: str) -> "StreamPaths":
        """Stable folders for ``job`` reading ``source``. A source that is a single file
        is identified with its size and modification time, so a replaced file starts a
        new stream; a folder keeps one stream that takes its new files as they come."""
        base = stable_path(spark, job, source, file_fingerprint(spark, source))
        return cls(f"{base}/output", f"{base}/checkpoint")


def _run(writer, trigger: dict | None) -> StreamingQuery:
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if not trigger or trigger.get("availableNow"):
        query.awaitTermination()
    return query


def read_latest(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The current value per key of a changelog of update-mode emissions."""
    full = f"{schema}, {BATCH_COLUMN} bigint"
    log = spark.read.schema(full).parquet(path) if is_dir(spark, path) else spark.createDataFrame([], full)
    return latest_per_key(log, keys).select(*[c.split()[0] for c in schema.split(", ")])


def deduplicated_changes(changes: DataFrame, dedup_horizon: str | None = None) -> DataFrame:
    """Drop replays. With ``dedup_horizon`` (e.g. "30 days") a change id is remembered only
    until the stream's EMITTED_AT has moved that far past it, which bounds the state;
    without it every id is remembered."""
    if dedup_horizon:
        # Watermarks need an instant: the wall-clock EMITTED_AT read as UTC.
        emitted = F.timestamp_micros(micros(F.col("EMITTED_AT")))
        return (changes.withColumn("_emitted", emitted)
                .withWatermark("_emitted", dedup_horizon)
                .dropDuplicatesWithinWatermark(["CHANGE_ID"])
                .drop("_emitted"))
    return changes.dropDuplicates(["CHANGE_ID"])


def per_change_counts(changes: DataFrame) -> DataFrame:
    """Adds _alerts (the change's alert count), _failing and one count column per check."""
    rules = change_rules(changes.schema)
    total = sum((r.failing().cast("int") for r in rules), F.lit(0))
    per_check = {}
    for name in ("op_check", COUNTRY, STATE, BLANK):
        per_check[f"_n_{name}"] = sum((r.failing().cast("int") for r in rules if r.check_name == name), F.lit(0))
    return changes.withColumns({"_alerts": total, "_failing": (total > 0).cast("int"), **per_check})


# ------------------------------------------------------- validation stream

def start_validation_stream(spark: SparkSession, source: str, paths: StreamPaths, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None,
                            dedup_horizon: str | None = None) -> StreamingQuery:
    """Append one alert per failing (change, check, column) to a parquet table, exactly once."""
    changes = deduplicated_changes(stream_parquet(spark, source, max_files_per_trigger), dedup_horizon)
    out = alerts(changes, change_rules(changes.schema), id_cols=("CHANGE_ID",))
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", paths.checkpoint).option("path", paths.output))
    return _run(writer, trigger)


def change_feed_validation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the change feed read as a stream (replays alerted once)."""
    source = table_path(data_dir, CHANGES)
    paths = StreamPaths.for_job(spark, "change_feed_validation_stream", source)
    start_validation_stream(spark, source, paths)
    return spark.read.schema(ALERT_SCHEMA).parquet(paths.output)


# ---------------------------------------------------- hourly alert counts

def start_hourly_alerts_stream(spark: SparkSession, source: str, paths: StreamPaths, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Windowed counts per event hour, kept in the stream's state; every micro-batch
    appends the new totals of the hours it changed. There is no watermark: a change counts
    however late it comes, at the price of one row of state per hour and change id."""
    # Windows need an instant: the wall-clock CHANGED_AT read as UTC.
    changes = (stream_parquet(spark, source, max_files_per_trigger)
               .withColumn("_event_time", F.timestamp_micros(micros(F.col("CHANGED_AT")))))
    counted = per_change_counts(changes.dropDuplicates(["CHANGE_ID"]))
    hourly = (counted.groupBy(F.window("_event_time", "1 hour").alias("w"),
                              F.date_trunc("hour", F.col("CHANGED_AT")).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("change_count"),
                   F.sum("_failing").alias("failing_changes"),
                   F.sum("_alerts").alias("alert_count")))

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("hour_start").cast("timestamp_ntz"),
                            *[F.col(c).cast("bigint") for c in ("change_count", "failing_changes", "alert_count")])
        write_batch_partition(rows, paths.output, batch_id)

    writer = (hourly.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", paths.checkpoint))
    return _run(writer, trigger)


def change_feed_hourly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes, failing changes and alerts per event hour, late changes in their own hour."""
    source = table_path(data_dir, CHANGES)
    paths = StreamPaths.for_job(spark, "change_feed_hourly_alerts", source)
    start_hourly_alerts_stream(spark, source, paths)
    return read_latest(spark, paths.output, HOURLY_SCHEMA, ["hour_start"])


# --------------------------------------------------- delivery batch summary

def start_batch_summary_stream(spark: SparkSession, source: str, paths: StreamPaths, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per delivery batch counts, updated incrementally: each micro-batch only reads new
    files and appends the new totals of the delivery batches it touched."""
    changes = stream_parquet(spark, source, max_files_per_trigger)
    counted = per_change_counts(changes.dropDuplicates(["CHANGE_ID"]))
    summary = counted.groupBy("BATCH_ID").agg(
        F.count(F.lit(1)).alias("change_count"),
        F.sum("_failing").alias("failing_changes"),
        F.sum("_alerts").alias("alert_count"),
        F.sum("_n_op_check").alias("op_alerts"),
        F.sum(f"_n_{COUNTRY}").alias("country_alerts"),
        F.sum(f"_n_{STATE}").alias("state_alerts"),
        F.sum(f"_n_{BLANK}").alias("blank_alerts"),
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.select(*[F.col(c).cast("bigint") for c in batch.columns]), paths.output, batch_id)

    writer = (summary.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", paths.checkpoint))
    return _run(writer, trigger)


def batch_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation results per delivery batch (replays counted once)."""
    source = table_path(data_dir, CHANGES)
    paths = StreamPaths.for_job(spark, "batch_quality_summary", source)
    start_batch_summary_stream(spark, source, paths)
    return read_latest(spark, paths.output, BATCH_SUMMARY_SCHEMA, ["BATCH_ID"])


# --------------------------------------------------------- streaming merge

_KEEP = ("HIRE_DATE",)


def _staff_events(staff: DataFrame) -> DataFrame:
    """Stored staff rows as events again. Rows without a CHANGE_ID stem from the start table."""
    event = F.struct(micros(F.col("UPDATED_AT")).alias("_t"), F.col("CHANGE_ID").isNotNull().cast("int").alias("_prio"),
                     F.col("CHANGE_ID").alias("_cid"), F.col("OP").alias("_op"), *PAYLOAD)
    return staff.select("EMP_ID", event.alias("_e"), *[F.col(c).alias(f"_keep_{c}") for c in _KEEP], F.col("UPDATED_AT").alias("_ts"))


def _write_staff(events: DataFrame, path: str) -> None:
    """Write the winning event of each staff id as its row, with the change that it came from."""
    rows = reduce_events(events, "EMP_ID", _KEEP).select(
        "EMP_ID", *[F.col("_e")[c].alias(c) for c in PAYLOAD], *[F.col(f"_keep_{c}").alias(c) for c in _KEEP],
        F.col("_ts").alias("UPDATED_AT"), F.col("_e._cid").alias("CHANGE_ID"), F.col("_e._op").alias("OP"))
    (rows.withColumn("deleted", F.coalesce(F.col("OP") == DELETE, F.lit(False)))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("deleted").parquet(path))


def start_upsert_stream(spark: SparkSession, start: DataFrame, source: str, paths: StreamPaths,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge every micro-batch into the staff table at ``paths.output``, which begins as ``start``.

    Each micro-batch writes a new version of the table from the one before it, so a batch that runs
    again replaces its own version. Deleted ids stay in the table, in a partition of their own:
    an older change that arrives late can't revive them, a later insert does. The stream itself
    keeps no state. Every version is a full copy; choose a trigger that lets changes gather when the table
    is large, and remove old versions as retention demands.
    """
    if newest_version(spark, paths.output) is None:
        unchanged = start.withColumns({"CHANGE_ID": F.lit(None).cast("bigint"), "OP": F.lit(None).cast("string")})
        _write_staff(_staff_events(unchanged), version_path(paths.output, 0))

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Batches count from 0, as does the version that each starts from.
        before = version_path(paths.output, newest_version(spark, paths.output, at_most=batch_id))
        changes = change_events(batch, start.schema, "EMP_ID", "CHANGED_AT", "CHANGE_ID", "OP", PAYLOAD, _KEEP)
        _write_staff(_staff_events(batch.sparkSession.read.parquet(before)).unionByName(changes),
                     version_path(paths.output, batch_id + 1))

    writer = (stream_parquet(spark, source, max_files_per_trigger).writeStream.foreachBatch(merge)
              .option("checkpointLocation", paths.checkpoint))
    return _run(writer, trigger)


def current_staff(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The newest version of the staff table, without deleted ids."""
    table = spark.read.parquet(version_path(paths.output, newest_version(spark, paths.output)))
    return table.where("not deleted").drop("CHANGE_ID", "OP", "deleted")


def streaming_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff table kept current from the change feed read as a stream."""
    source = table_path(data_dir, CHANGES)
    staff = table_path(data_dir, EMPLOYEES)
    base = stable_path(spark, "streaming_upsert_merge", source, file_fingerprint(spark, source), file_fingerprint(spark, staff))
    paths = StreamPaths(f"{base}/output", f"{base}/checkpoint")
    start = employee_latest_records(spark, data_dir)
    start_upsert_stream(spark, start, source, paths)
    return current_staff(spark, paths).select(*start.columns)


# ------------------------------------------------------------ equivalent SQL
# The streams' final results equal these batch statements over the whole feed.

CHANGE_FEED_VALIDATION_STREAM_SQL = CHANGE_ALERTS_SQL
STREAMING_UPSERT_MERGE_SQL = EMPLOYEE_UPSERT_MERGE_SQL

_PER_CHANGE_SQL = f"""
WITH a AS ({CHANGE_FEED_VALIDATION_STREAM_SQL}),
per AS (SELECT CHANGE_ID, count(*) AS n,
               count(*) FILTER (WHERE check_name = 'op_check') AS n_op,
               count(*) FILTER (WHERE check_name = '{COUNTRY}') AS n_country,
               count(*) FILTER (WHERE check_name = '{STATE}') AS n_state,
               count(*) FILTER (WHERE check_name = '{BLANK}') AS n_blank FROM a GROUP BY CHANGE_ID),
ch AS (SELECT c.*, coalesce(p.n, 0) AS n, coalesce(p.n_op, 0) AS n_op, coalesce(p.n_country, 0) AS n_country,
              coalesce(p.n_state, 0) AS n_state, coalesce(p.n_blank, 0) AS n_blank
       FROM ({DEDUP_CHANGES_SQL}) c LEFT JOIN per p USING (CHANGE_ID))"""

CHANGE_FEED_HOURLY_ALERTS_SQL = _PER_CHANGE_SQL + """
SELECT date_trunc('hour', CHANGED_AT) AS hour_start, CAST(count(*) AS BIGINT) AS change_count,
       CAST(count(*) FILTER (WHERE n > 0) AS BIGINT) AS failing_changes, CAST(sum(n) AS BIGINT) AS alert_count
FROM ch GROUP BY 1"""

BATCH_QUALITY_SUMMARY_SQL = _PER_CHANGE_SQL + """
SELECT BATCH_ID, CAST(count(*) AS BIGINT) AS change_count,
       CAST(count(*) FILTER (WHERE n > 0) AS BIGINT) AS failing_changes, CAST(sum(n) AS BIGINT) AS alert_count,
       CAST(sum(n_op) AS BIGINT) AS op_alerts, CAST(sum(n_country) AS BIGINT) AS country_alerts,
       CAST(sum(n_state) AS BIGINT) AS state_alerts, CAST(sum(n_blank) AS BIGINT) AS blank_alerts
FROM ch GROUP BY BATCH_ID"""
