"""Mixing sources to target weights by Poisson replication.

A source's target weight gives its rate, the mean number of times one of its documents is
repeated. How often a document really comes is read off a Poisson distribution with that mean at
a point fixed by a hash of the document's id, so no counter or random state is shared between
tasks and a recomputed task draws the same. The copies are then shuffled over all partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.operators.joins import join_lookup

# Without given weights, a source weighs its share of the documents to this power.
TEMPERATURE = 0.7
# A Poisson mean above this is drawn as a sum of several smaller ones: exp(-mean) must not vanish.
MAX_MEAN = 128.0


def uniform(seed: int, *key: Column) -> Column:
    """A number from 0 to below 1 that depends on the seed and the key alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(1 << 53))


def poisson_steps(mean: Column) -> Column:
    """The cumulative probabilities of 0, 1, 2, ... up to where the rest cannot be told from 0."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("steps"))
    return F.aggregate(
        F.sequence(F.lit(1), last), start,
        lambda at, k: F.struct((at["p"] * mean / k).alias("p"),
                               F.concat(at["steps"], F.array(F.element_at(at["steps"], -1) + at["p"] * mean / k)).alias("steps")),
        lambda at: at["steps"])


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, total: int | None = None,
                 temperature: float = TEMPERATURE) -> DataFrame:
    """One row per source: its documents and the rate that gives it its weight among ``total``
    documents (default: as many as there are). Sources missing from ``weights`` weigh 0."""
    sources = docs.groupBy(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("_source")).agg(F.count(F.lit(1)).alias("_docs"))
    if weights is None:
        weighed = sources.withColumn("_weight", F.pow("_docs", F.lit(temperature)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "_source string, _weight double")
        weighed = sources.join(F.broadcast(given), "_source", "left").fillna(0.0, ["_weight"])
    sums = weighed.agg(F.sum("_docs").alias("docs"), F.sum("_weight").alias("weight")).first()
    scale = (total if total is not None else sums["docs"] or 0) / (sums["weight"] or 1.0)
    return weighed.withColumn("_rate", F.col("_weight") * scale / F.col("_docs"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, total: int | None = None,
                temperature: float = TEMPERATURE, seed: int = 0) -> DataFrame:
    """``docs`` in random order, each row as often as drawn, with its ``copy_no`` from 1.

    Rows without a source form one source named "". Texts may be null or empty. Rows with the
    same doc_id are drawn alike. Weights need not add up to 1.
    """
    draws = F.ceil(F.col("_rate") / MAX_MEAN).cast("int")
    rates = (source_rates(docs, weights, total, temperature).where("_rate > 0")
             .select("_source", draws.alias("_draws"), poisson_steps(F.col("_rate") / draws).alias("_steps")))
    keyed = docs.withColumn("_source", F.coalesce(F.col("source").cast("string"), F.lit("")))
    count = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0),
                        lambda n, k: n + F.size(F.filter("_steps", lambda p: p <= uniform(seed, F.col("doc_id"), k))))
    copies = (join_lookup(keyed, rates, "_source").withColumn("_count", count).where("_count > 0")
              .select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col("_count"))).alias("copy_no")))
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "copy_no")
    return copies.repartition(place).sortWithinPartitions(place)
