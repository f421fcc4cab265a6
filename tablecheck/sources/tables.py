"""Stored tables: one parquet file or folder per table name inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecheck.session import table_path


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``).

    Parquet keeps filters and column selection pushed into the scan, so a query
    reads only the columns and row groups it needs.
    """
    return spark.read.parquet(table_path(data_dir, name))
