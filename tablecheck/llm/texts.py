"""Shared pieces of the text operators: reading Arrow text columns in bounded slices,
learning samples, and small tables kept for the rest of a job."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.session import scratch_path, shuffles_freed

# Bytes of text worked on at once in a task; a longer document is a slice of its own.
SLICE_BYTES = 1 << 18


def array_slices(columns: Iterator[pa.Array], size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """An Arrow column in parts that do not hold much more than ``size`` bytes."""
    for column in columns:
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64).tolist()
        first, before = 0, 0
        for at, end in enumerate(ends, start=1):
            if end - before >= size or at == len(ends):
                yield column.slice(first, at - first)
                first, before = at, end


def text_slices(columns: Iterator[pa.Array], binary: bool = True, size: int = SLICE_BYTES) -> Iterator[list]:
    """The texts of an Arrow column as lists of ``bytes`` (or ``str``), null as empty,
    cut so that no list holds much more than ``size`` bytes."""
    empty = b"" if binary else ""
    for part in array_slices(columns, size):
        yield [empty if t is None else t for t in (part.cast(pa.binary()) if binary else part).to_pylist()]


def struct_of(**fields: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the session's shared work folder and read
    back, so later steps neither repeat its work nor depend on a lost executor, and the disk of
    its shuffles is free again."""
    path = scratch_path(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_crc(column: str) -> Column:
    """The unsigned crc32 of an id written as decimal text."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


# Tasks that a group is dealt to before its sample is drawn from what each of them keeps.
SAMPLE_PARTS = 64


def learning_sample(rows: DataFrame, group: str, size: int, order: Column | None = None) -> DataFrame:
    """At most ``size`` rows of each value of ``group``, chosen by a hash of ``doc_id``:
    the same rows whatever the partitioning. ``rows`` should hold only narrow columns."""
    order = [F.xxhash64("doc_id") if order is None else order, F.col("doc_id")]
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(SAMPLE_PARTS))
    for keys in ([group, part], [group]):
        first = Window.partitionBy(*keys).orderBy(*order)
        rows = rows.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= size).drop("_rank")
    return rows
