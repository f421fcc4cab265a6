"""Token ids as ORC files in document order.

Documents are range-partitioned and sorted by id, encoded, and written one file per
partition. ORC stores the integer columns with run-length encoding, keeps minimum and
maximum ids per stripe and row group, and a Bloom filter on the document id, so a reader
can take stripes in parallel and skip those that cannot hold the ids it looks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.llm.texts import array_slices, struct_of
from tablecheck.llm.word_tokens import LEARNED_BYTES, text_units, word_encoder

SCHEMA = "row_no bigint, doc_id bigint, n_ids int, ids array<int>"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
# monotonically_increasing_id() keeps the partition's number above this bit.
PART_BIT = 33


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int | None = None) -> None:
    """Encode ``text`` of every row and write (row_no, doc_id, n_ids, ids) to a new folder ``path``.

    ``row_no`` rises with the doc_id over all files (null ids first, ties by text). Null and
    empty texts have no ids but ``end_id``, which is appended to each document when given.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(shared.value)
        for texts in array_slices(columns, LEARNED_BYTES):
            ids, lengths = encoder.encode(*text_units(texts))
            ends = np.cumsum(lengths)
            if end_id is not None:
                ids = np.insert(ids, ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids, pa.int32()))

    in_order = docs.select("doc_id", "text").orderBy("doc_id", F.xxhash64("text"))
    (in_order.select(F.monotonically_increasing_id().alias("row_no"), "doc_id",
                     encode.asNondeterministic()("text").alias("ids"))
     .select("row_no", "doc_id", F.size("ids").alias("n_ids"), "ids")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(row_no, doc_id, n_ids, ids); a filter on doc_id skips stripes by their statistics and Bloom filters."""
    return spark.read.schema(SCHEMA).orc(path)


def token_index(tokens: DataFrame) -> DataFrame:
    """Where each document's ids lie in the stream of all ids: doc_id, start, n_tokens, and the
    unsigned crc32 of its ids as little-endian 32-bit integers."""

    @F.arrow_udf("struct<n_tokens: bigint, ids_crc32: bigint>")
    def measure(ids: pa.Array) -> pa.Array:
        ends = ids.offsets.to_numpy()
        raw = ids.values.to_numpy().astype("<u4").tobytes()
        sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return struct_of(n_tokens=pa.array(np.diff(ends), pa.int64()), ids_crc32=pa.array(sums, pa.int64()))

    rows = (tokens.withColumn("_m", measure.asNondeterministic()("ids"))
            .select("row_no", F.shiftright("row_no", PART_BIT).alias("part"), "doc_id", "_m.n_tokens", "_m.ids_crc32"))
    # One file's rows are numbered together, and one row per file gives what came before it.
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (tokens.groupBy(F.shiftright("row_no", PART_BIT).alias("part")).agg(F.sum("n_ids").alias("held"))
              .select("part", F.coalesce(F.sum("held").over(earlier_parts), F.lit(0)).alias("before")))
    earlier_rows = Window.partitionBy("part").orderBy("row_no").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(F.broadcast(before), "part")
            .select("doc_id", (F.col("before") + F.coalesce(F.sum("n_tokens").over(earlier_rows), F.lit(0))).alias("start"),
                    "n_tokens", "ids_crc32"))
