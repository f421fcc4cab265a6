"""Streaming jobs over a folder where CSV export files arrive.

The folder is read as a stream of new files. Every micro-batch numbers the
lines of its files, parses them against each file's header and writes its
results into its own ``micro_batch`` partition, so a rerun of the batch after a
failure replaces its rows: together with the stream checkpoint (which records
the files already taken) every file is processed exactly once, across stops
and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecheck.operators.alerts import alerts
from tablecheck.plans.employee_suite import suite_rules
from tablecheck.sources.csv_lines import EXPECTED_HEADER, export_date, number_lines, parse_lines, scan_columns
from tablecheck.sources.files import cast_by_name
from tablecheck.streaming.change_feed import StreamPaths, _run
from tablecheck.streaming.sinks import BATCH_COLUMN, write_batch_partition

CSV_ALERT_SCHEMA = "file_name string, line_no bigint, check_name string, column_name string, micro_batch bigint"
FILE_COUNT_SCHEMA = ("file_name string, export_date date, data_lines bigint, loaded_rows bigint, "
                     "quarantined_rows bigint, micro_batch bigint")
STAFF_TYPES = {"EMP_ID": "bigint", **{c: "string" for c in EXPECTED_HEADER[1:]}}


def _file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return scan_columns(reader.load(folder))


def start_csv_alerts_stream(spark: SparkSession, folder: str, paths: StreamPaths, quarantine: str,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Suite alerts per arriving file, keyed by file and line; malformed lines are quarantined."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The batch's lines feed two writes; keep them for the batch's duration (a lost
        # block is recomputed from the same files with the same numbers).
        lines = number_lines(batch).persist()
        try:
            parsed = parse_lines(lines)
            found = alerts(parsed.records, suite_rules(parsed.records.schema), id_cols=("file_name", "line_no"))
            write_batch_partition(found, paths.output, batch_id)
            write_batch_partition(parsed.malformed, quarantine, batch_id)
        finally:
            lines.unpersist()

    writer = (_file_stream(spark, folder, max_files_per_trigger).writeStream
              .foreachBatch(apply).option("checkpointLocation", paths.checkpoint))
    return _run(writer, trigger)


def read_csv_alerts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CSV_ALERT_SCHEMA).parquet(path).drop(BATCH_COLUMN)


def start_csv_ingest_stream(spark: SparkSession, folder: str, table: str, quarantine: str, paths: StreamPaths,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load arriving files into a typed table partitioned by export date; malformed lines go
    to a quarantine table and per-file counts to ``paths.output``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch).persist()
        try:
            _ingest(lines, batch_id)
        finally:
            lines.unpersist()

    def _ingest(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(lines)
        typed = cast_by_name(parsed.records, STAFF_TYPES).withColumn("export_date", export_date(F.col("file_name")))
        write_batch_partition(typed, table, batch_id, partition_by=["export_date"])
        write_batch_partition(parsed.malformed, quarantine, batch_id)
        # Lines are counted before they are parsed, so a line lost in parsing shows in the counts.
        arrived = parsed.data_lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))
        outcomes = (parsed.records.select("file_name", F.lit(1).alias("_ok"))
                    .unionByName(parsed.malformed.select("file_name", F.lit(0).alias("_ok")))
                    .groupBy("file_name")
                    .agg(F.sum("_ok").alias("loaded_rows"), F.sum(1 - F.col("_ok")).alias("quarantined_rows")))
        files = lines.select("file_name").distinct()
        loaded = F.coalesce("loaded_rows", F.lit(0))
        bad = F.coalesce("quarantined_rows", F.lit(0))
        counts = (files.join(arrived, "file_name", "left").join(outcomes, "file_name", "left")
                  .select("file_name", export_date(F.col("file_name")).alias("export_date"),
                          F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
                          loaded.cast("bigint").alias("loaded_rows"), bad.cast("bigint").alias("quarantined_rows")))
        write_batch_partition(counts, paths.output, batch_id)

    writer = (_file_stream(spark, folder, max_files_per_trigger).writeStream
              .foreachBatch(apply).option("checkpointLocation", paths.checkpoint))
    return _run(writer, trigger)


def read_file_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FILE_COUNT_SCHEMA).parquet(path).drop(BATCH_COLUMN)
