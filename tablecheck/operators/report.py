"""Samples and reports over alert sets.

The first alerts per check come from a ranking window with a rank limit, which
Spark plans as a partial top-k before the shuffle (``WindowGroupLimit``), so
only a few rows per task and check move. Full alert sets are never collected:
they are written as partitioned JSON records, and only the bounded sample
enters the single report document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.operators.summary import literal_rows


def column_position(columns: Sequence[str], column: str = "column_name"):
    """1-based position of the alert's column in ``columns``; unknown names sort last."""
    mapping = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i + 1))])
    return F.coalesce(F.element_at(mapping, F.col(column)), F.lit(len(columns) + 1))


def alert_sample(alerts_df: DataFrame, columns: Sequence[str], k: int = 5,
                 row_col: str = "row_number") -> DataFrame:
    """First ``k`` alerts per check by column position, then row number: check_name, rank, row_number, column_name."""
    order = Window.partitionBy("check_name").orderBy(column_position(columns).asc(), F.col(row_col).asc())
    return (alerts_df.select("check_name", row_col, "column_name")
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("check_name", F.col("rank").cast("int"), row_col, "column_name"))


def alert_report(alerts_df: DataFrame, check_names: Sequence[str], columns: Sequence[str],
                 k: int = 5, counts: DataFrame | None = None) -> DataFrame:
    """One row per check name (all of them, also those without alerts): alert_count and the
    first ``k`` alerts as ``array<struct<row_number, COLUMN>>``.

    ``counts`` (check_name, alert_count) may be given when the counts were already
    computed from the input; otherwise they are counted from the alerts.
    """
    spark = alerts_df.sparkSession
    names = literal_rows(spark, [(n, i) for i, n in enumerate(check_names)], ["check_name", "_order"])
    if counts is None:
        counts = alerts_df.groupBy("check_name").agg(F.count(F.lit(1)).alias("alert_count"))
    sample = (alert_sample(alerts_df, columns, k)
              .groupBy("check_name")
              .agg(F.array_sort(F.collect_list(F.struct(
                  F.col("rank"), F.col("row_number"), F.col("column_name").alias("COLUMN")))).alias("_s")))
    entry = "struct<row_number:bigint,COLUMN:string>"
    return (names
            .join(F.broadcast(counts), "check_name", "left")
            .join(sample, "check_name", "left")
            .orderBy("_order")
            .select(
                "check_name",
                F.coalesce("alert_count", F.lit(0)).cast("bigint").alias("alert_count"),
                F.coalesce(
                    F.transform("_s", lambda e: F.struct(e["row_number"].alias("row_number"),
                                                         e["COLUMN"].alias("COLUMN"))),
                    F.array().cast(f"array<{entry}>"),
                ).cast(f"array<{entry}>").alias("sample"),
            ))


def write_alerts_json(alerts_df: DataFrame, path: str) -> None:
    """All alerts as JSON records, one folder per check name (``check_name=<name>``)."""
    (alerts_df.select("row_number", F.col("column_name").alias("COLUMN"), "check_name")
     .write.mode("overwrite").partitionBy("check_name").json(path))
