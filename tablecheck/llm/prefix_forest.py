"""Approximate nearest neighbours with a forest of hash prefixes.

Vectors are dealt into blocks. In each block every tree gives a vector a long string of bits,
the sides of random hyperplanes it lies on, and keeps the strings as a sorted array: all
strings that share a prefix are neighbours in it. A query starts at its longest match and goes
up in all trees at once, one bit at a time, until the shared prefixes hold enough candidates;
these are compared exactly. Each block reports its best, and the best of all blocks remain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES, BITS = 64, 32
# Candidates (counted once per tree) at which a query stops going up, as a share of the block.
# Vectors without structure need this many for nine in ten true neighbours; fewer do for clustered ones.
SHARE = 0.6
BLOCK_ROWS, QUERY_ROWS = 4096, 8192
RESULT = "query_id bigint, vec_id bigint, score double"


def hash_strings(vectors: np.ndarray, trees: int, seed: int = 0) -> np.ndarray:
    """(trees, rows) strings of ``BITS`` bits."""
    planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], trees * BITS))
    sides = (vectors @ planes > 0).reshape(len(vectors), trees, BITS)
    return (sides @ (1 << np.arange(BITS, dtype=np.uint64)[::-1])).T.copy()


def ascend(arrays: np.ndarray, strings: np.ndarray, enough: float) -> tuple[np.ndarray, np.ndarray]:
    """Where each query's prefix begins and ends in each sorted array, at the greatest depth at
    which the prefixes of all trees together hold ``enough`` rows."""
    begin, end = np.zeros(strings.shape, np.int64), np.zeros(strings.shape, np.int64)
    waiting = np.arange(strings.shape[1])
    for depth in range(BITS, -1, -1):
        rest = np.uint64((1 << (BITS - depth)) - 1)
        low = strings[:, waiting] & ~rest
        first = np.stack([np.searchsorted(a, s) for a, s in zip(arrays, low, strict=True)])
        last = np.stack([np.searchsorted(a, s, "right") for a, s in zip(arrays, low | rest, strict=True)])
        done = (last - first).sum(axis=0) >= (enough if depth else 0)
        begin[:, waiting[done]], end[:, waiting[done]] = first[:, done], last[:, done]
        waiting = waiting[~done]
        if not len(waiting):
            break
    return begin, end


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, count: int,
                 trees: int = TREES, share: float = SHARE) -> list[tuple[int, int, float]]:
    """(query id, id, cosine) of the best ``count`` rows found for each query, itself left out."""
    strings = hash_strings(vectors, trees)
    order = np.argsort(strings, axis=1, kind="stable")
    begin, end = ascend(np.take_along_axis(strings, order, axis=1), hash_strings(queries, trees), max(share * len(ids), trees * (count + 1)))
    lengths, found = np.sqrt((vectors * vectors).sum(axis=1)), []
    for at, (own, query) in enumerate(zip(query_ids, queries, strict=True)):
        seen = np.zeros(len(ids), bool)
        for tree in range(trees):
            seen[order[tree, begin[tree, at]:end[tree, at]]] = True
        rows = np.flatnonzero(seen & (ids != own))
        # Summed row by row, so that equal vectors have equal cosines wherever they stand.
        cosine = (vectors[rows] * query).sum(axis=1) / (lengths[rows] * np.sqrt((query * query).sum()))
        best = np.lexsort((ids[rows], -cosine))[:count]
        found.extend(zip([own] * len(best), ids[rows[best]], cosine[best], strict=True))
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """The ids and vectors of the rows that can be compared by cosine."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col("embedding").isNotNull()).where(~broken & F.exists("embedding", lambda x: x != 0))
            .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")))


def one_of(parts: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")


def every(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 5, trees: int = TREES, share: float = SHARE) -> DataFrame:
    """For each row of ``queries`` the ``count`` rows of ``vectors`` found with the highest cosine, ties to
    the smaller id: query_id, rank from 1, vec_id, score. Both have vec_id and embedding.

    Vectors that are null, zero or hold a null or non-finite number take no part; vectors of
    different lengths are not compared. Fewer rows come back where there are fewer candidates.
    """
    rows, asked = usable(vectors), usable(queries)
    blocks, groups = -(-rows.count() // BLOCK_ROWS) or 1, -(-asked.count() // QUERY_ROWS) or 1
    both = (rows.select(F.lit(False).alias("asked"), "*", one_of(blocks).alias("block"), every(groups).alias("group"))
            .unionByName(asked.select(F.lit(True).alias("asked"), "*", one_of(groups).alias("group"), every(blocks).alias("block"))))

    def search(table: pa.Table) -> pa.Table:
        asked_here = table["asked"].to_numpy()
        ids, matrix = table["vec_id"].to_numpy(), table["embedding"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        found = []
        if asked_here.any() and not asked_here.all():
            found = search_block(ids[~asked_here], matrix[~asked_here], ids[asked_here], matrix[asked_here], count, trees, share)
        columns = zip(*found, strict=True) if found else ((), (), ())
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        names=["query_id", "vec_id", "score"])

    found = both.groupBy("block", "group", F.size("embedding")).applyInArrow(search, RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
