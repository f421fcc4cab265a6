"""Stream inputs and micro-batch outputs that tolerate a rerun of any batch.

A micro-batch can run again after a failure (same batch id, same input), so
``write_batch_partition`` writes each micro-batch into its own
``micro_batch=<id>`` partition with dynamic overwrite: a rerun replaces that
batch's rows instead of adding them. For keyed results emitted in update mode
(each row the key's full current value, the running value kept in the
stream's state store), ``latest_per_key`` reads the current table back:
nothing is ever rewritten, each batch only appends what changed. A table that each
micro-batch merges into is written whole, as a new version (``version_path``), so a
rerun starts from the same version as the first try.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Partition column of micro-batch outputs (named apart from data columns such as BATCH_ID).
BATCH_COLUMN = "micro_batch"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a report of bounded size) through Hadoop's file system API."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a parquet table (a file or a folder of files) as a stream of its files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def version_path(path: str, version: int) -> str:
    return f"{path}/version={version}"


def newest_version(spark: SparkSession, path: str, at_most: int | None = None) -> int | None:
    """The newest completely written version of the table at ``path``, up to ``at_most``; None without any."""
    fs, written = _fs(spark, f"{path}/version=*/_SUCCESS")
    found = [int(s.getPath().getParent().getName().partition("=")[2]) for s in fs.globStatus(written) or []]
    return max((v for v in found if at_most is None or v <= at_most), default=None)


def latest_per_key(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """From a changelog written by ``write_batch_partition`` (each row the full current value
    of its key when emitted), the latest row per key, without the batch column. The reduction
    is a partially aggregated ``max_by``, so a key emitted in many batches is combined
    map-side."""
    values = [c for c in changelog.columns if c not in keys and c != BATCH_COLUMN]
    latest = changelog.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def write_batch_partition(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows under ``micro_batch=<id>`` (replacing that batch only)."""
    (df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH_COLUMN)
     .parquet(path))
