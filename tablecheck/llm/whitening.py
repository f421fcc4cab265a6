"""Whitening of embeddings: projection on the main components, each with a variance of one.

The covariance comes from variances alone, by polarisation: the variance of a sum of two dimensions
is that of each plus twice their covariance. So one pass adds up the squared, centred values of every
dimension and of every sum of two. Entries are whole numbers, and each sum is exact: values are
centred as n * x - S, with n vectors and their sum S.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.texts import stored, struct_of

# Steps in which an entry is counted: one is 1/256.
STEPS = 256
# Rows whose squares are added up at once, and the bits of the upper and lower half of a number.
# Products of halves, over as many rows, fit 64 bits.
ROWS, HALF = 256, 26


@dataclass(frozen=True)
class Whitening:
    """``axes`` has one column for each component; ``explained`` is its share of the variance."""

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    explained: tuple[float, ...]


def in_steps(vectors: DataFrame) -> DataFrame:
    """vec_id and ``x``, the entries in whole steps, for the vectors without a null or non-finite entry."""
    broken = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (vectors.where(F.col("embedding").isNotNull()).where(~broken & (F.size("embedding") > 0))
            .select("vec_id", F.transform("embedding", lambda c: F.floor(F.lit(float(STEPS)) * c.cast("double")).cast("bigint")).alias("x")))


def entries(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - sums, as Python numbers where 64 bits could be too few for the result."""
    largest = n * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, sums.tolist()))
    if largest >= 1 << 2 * HALF:
        x, sums = x.astype(object), sums.astype(object)
    return x * n - sums


def sum_of_squares(values: np.ndarray) -> list[int]:
    """The exact sum of squares of each column."""
    if values.dtype == object:
        return (values * values).sum(axis=0).tolist()
    high, low = values >> HALF, values & (1 << HALF) - 1
    parts = ((high * high).sum(axis=0), (high * low).sum(axis=0), (low * low).sum(axis=0))
    return [(h << 2 * HALF) + (m << HALF + 1) + l for h, m, l in zip(*(p.tolist() for p in parts), strict=True)]


def pair_squares(fit: DataFrame, n: int, sums: list[int]) -> dict[tuple[int, int], int]:
    """For each two dimensions the sum of squares of their centred sum, and for each dimension (paired with
    itself) that of its own centred values."""
    total = np.array(sums, object)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [[0] * (len(sums) - i) for i in range(len(sums))]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                x = entries(batch.column("x").slice(at, ROWS))
                for i, held in enumerate(found):
                    both, both_sums = x[:, i:] + x[:, i:i + 1], total[i:] + total[i]
                    both[:, 0], both_sums[0] = x[:, i], total[i]
                    found[i] = [a + b for a, b in zip(held, sum_of_squares(centred(both, n, both_sums)), strict=True)]
        rows = [(i, i + j, Decimal(value)) for i, held in enumerate(found) for j, value in enumerate(held)]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.decimal128(38, 0)), strict=True)],
                                         ["i", "j", "squares"])

    sums_by_pair = fit.mapInArrow(add, "i int, j int, squares decimal(38,0)").groupBy("i", "j").agg(F.sum("squares").alias("squares"))
    return {(row.i, row.j): int(row.squares) for row in sums_by_pair.collect()}  # as many as dimensions squared


def fit_whitening(vectors: DataFrame, components: int = 4) -> tuple[Whitening, DataFrame]:
    """The whitening for the distinct vectors among ``vectors`` (vec_id, x), and those vectors."""
    fit = stored(vectors.select("x").distinct(), "distinct-vectors")
    first = fit.first()
    size = len(first.x) if first else 0
    sums = fit.agg(F.count(F.lit(1)), *(F.sum(F.col("x")[i].cast("decimal(19,0)")) for i in range(size))).first()
    n, sums = sums[0], [int(s) for s in sums[1:]]
    if not n:
        return Whitening(0, (), np.zeros((0, 0)), ()), fit
    squares = pair_squares(fit, n, sums)
    # Python divides whole numbers of any length to the nearest double.
    covariance = np.array([[squares[i, i] / n ** 3 if i == j else (squares[min(i, j), max(i, j)] - squares[i, i] - squares[j, j]) / (2 * n ** 3)
                            for j in range(size)] for i in range(size)])
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > values.max() * size * np.finfo(float).eps]
    return Whitening(n, tuple(sums), axes[:, order] / np.sqrt(values[order]), tuple(float(v) for v in values[order] / np.trace(covariance))), fit


def with_whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` (with ``x``) and a struct ``whitened``: ``values`` on each component, and ``deviation``, the
    exact sum of squares of n * x - S (null if 64 bits can't hold it)."""
    sums = np.array(model.sums, object)

    @F.arrow_udf("struct<deviation: bigint, values: array<double>>")
    def project(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            deviations, values = [], []
            for at in range(0, len(column), ROWS):
                apart = centred(entries(column.slice(at, ROWS)), model.n, sums)
                deviations += sum_of_squares(apart.T)
                values.append((apart / model.n).astype(float) @ model.axes)
            found = np.concatenate(values) if values else np.zeros((0, model.axes.shape[1]))
            yield struct_of(deviation=pa.array([d if d < 1 << 63 else None for d in deviations], pa.int64()),
                            values=pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel())))

    return vectors.withColumn("whitened", project("x"))


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    count = len(model.explained)
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    if not pairs:
        return 0.0
    value = F.col("whitened.values")
    found = with_whitened(fit, model).agg(*(F.covar_pop(value[i], value[j]) for i, j in pairs)).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding) and component, from 1 by falling variance: vec_id,
    component, n, deviation, whitened, explained and identity_error.

    The model is fitted to each distinct vector once. Vectors that are null, empty, or hold a null or
    non-finite entry have no rows, nor have those of another length than most (the longer of two equally
    frequent ones counts). Components without variance are left out, so equal vectors have no rows.
    """
    kept = in_steps(vectors)
    lengths = kept.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    kept = kept.where(F.size("x") == (lengths.size if lengths else 0))
    model, fit = fit_whitening(kept, components)
    error = identity_error(fit, model)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return (with_whitened(kept, model).select("vec_id", "whitened.deviation", F.posexplode("whitened.values").alias("_at", "whitened"))
            .select("vec_id", (F.col("_at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error")))
