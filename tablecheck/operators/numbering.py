"""Consecutive row numbers 1..n in a total order, without a single-partition window.

``row_number() OVER (ORDER BY k)`` with no partition moves every row into one
task. Here the rows are range-partitioned and sorted by Spark's global sort,
each row takes its position inside its sorted partition, and the per-partition
row counts (one small row per partition) become offsets. The sorted rows are
written once to the shared work folder: that freezes the partition boundaries
that the offsets refer to and cuts the lineage, so a lost executor cannot
renumber rows on recomputation.

Fully equal rows are told apart by a scan-time unique id, so even a key that
holds a large share of the table spreads over many sort partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.session import scratch_path

_TIE = "__tc_tie"
_POS = "__tc_pos"
_PART = "__tc_part"
_OFFSET = "__tc_offset"
_COUNT = "__tc_count"
_OFFSETS_SUFFIX = "-offsets"
# monotonically_increasing_id() puts the partition index above bit 33.
_PART_SHIFT = 33
_ROW_MASK = (1 << _PART_SHIFT) - 1


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def total_order(df: DataFrame, order_by: Sequence[str] | None = None) -> list[str]:
    """The ordering columns: ``order_by`` (default: the first column), then every
    other orderable column in table order as tie-breaks."""
    first = list(order_by) if order_by else df.columns[:1]
    rest = [f.name for f in df.schema.fields if f.name not in first and _orderable(f.dataType)]
    return first + rest


def sort_keys(columns: Sequence[str]) -> list[Column]:
    """Ascending, nulls first; strings compare by code point (UTF-8 byte order)."""
    return [F.col(f"`{c}`").asc_nulls_first() for c in columns]


def sorted_positions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows range-partitioned and sorted by ``keys`` (then a scan-time unique id), with
    ``__tc_pos``: the sort partition index in the high bits, the position inside it below."""
    return (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .orderBy(*sort_keys(keys), F.col(_TIE))
        .withColumn(_POS, F.monotonically_increasing_id())
        .drop(_TIE)
    )


def number_rows(df: DataFrame, order_by: Sequence[str] | None = None, name: str = "row_number",
                tie_break: bool = True) -> DataFrame:
    """Add ``name`` (BIGINT) numbering the rows 1..n in a total order.

    The order is ``order_by`` ascending with nulls first; with ``tie_break`` the
    remaining columns in table order break ties (as ``total_order``). Rows that
    are still equal take their numbers in an arbitrary order. The result reads
    from a table written under the session's work folder; every call sorts again, so
    numbers always follow what the input holds at that time.
    """
    if name in df.columns:
        raise ValueError(f"input already has a column named {name!r}")
    spark = df.sparkSession
    keys = total_order(df, order_by) if tie_break else list(order_by or df.columns[:1])
    path = scratch_path(spark, "numbered")
    sorted_positions(df, keys).write.parquet(path)
    _write_offsets(spark, path)
    stored = spark.read.parquet(path).withColumn(_PART, F.shiftright(F.col(_POS), _PART_SHIFT))
    # One row per sort partition: bounded by the number of shuffle partitions, not by
    # the data, so it is safe to broadcast.
    offsets = spark.read.parquet(path + _OFFSETS_SUFFIX)
    number = (F.col(_OFFSET) + F.col(_POS).bitwiseAND(F.lit(_ROW_MASK)) + F.lit(1)).cast("bigint")
    return (
        stored.join(F.broadcast(offsets), _PART)
        .select(number.alias(name), *[F.col(f"`{c}`") for c in df.columns])
    )


def _write_offsets(spark, path: str) -> None:
    """Store, next to a sorted table, the number of rows before each of its partitions."""
    part = F.shiftright(F.col(_POS), _PART_SHIFT).alias(_PART)
    counts = spark.read.parquet(path).select(part).groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    (counts.select(_PART, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))
     .coalesce(1).write.parquet(path + _OFFSETS_SUFFIX))


def number_by_key(df: DataFrame, key: str | None = None, name: str = "row_number") -> DataFrame:
    """Number rows by ``key`` (default: the first column), other columns breaking ties."""
    return number_rows(df, [key] if key else None, name=name)


def number_by_position(df: DataFrame, position_columns: Sequence[str], name: str = "row_number") -> DataFrame:
    """Number rows in file order, given columns that locate a record (e.g. file and line)."""
    return number_rows(df, list(position_columns), name=name, tie_break=False)
