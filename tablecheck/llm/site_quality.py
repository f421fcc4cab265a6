"""Document quality from a text classifier and the standing of the document's site.

A logistic classifier over cheap text measures gives each document its own evidence. The mean
of that evidence per host, shrunk towards the whole corpus, and per path of a host, shrunk towards
the host, says how good the site's documents usually are: the fewer documents a site has, the
closer it stays to the level above. The posterior joins both on the log-odds scale.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.shrinkage import fit_prior, fit_prior_within
from tablecheck.llm.texts import learning_sample, stored, text_slices
from tablecheck.operators.joins import join_lookup

# Labelled documents of each class that the classifier is fitted to.
SAMPLE_DOCS = 4000
# Documents below this posterior probability of being good are rejected.
MIN_QUALITY = 0.5

# Byte groups whose share of a text is a measure.
GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>^~", b"|", b"!?", b",.;:", b"\n", b"{}[]()=_/\\@")
MEMBERS = np.array([[b in group for group in GROUPS] for b in range(256)], np.float64)


def text_measures(text: bytes) -> np.ndarray:
    """Length, shares of byte groups, word length, and how varied words and lines are."""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = np.sqrt(counts @ MEMBERS / max(1, len(text)))
    n = len(words)
    varied = np.log1p(len(set(words))) / np.log1p(n) if n else 0.0
    return np.concatenate([[np.log1p(n), np.log1p(len(text)) - np.log1p(n), varied, varied**2,
                            len(set(lines)) / len(lines) if lines else 0.0], shares, shares**2])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights (the constant last) by Newton's method, on standardised measures."""
    mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-3)
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w, penalty = np.zeros(z.shape[1]), np.r_[np.full(x.shape[1], ridge), 1e-6]
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty), z.T @ (y - p) - penalty * w)
    slopes = w[:-1] / scale
    return np.r_[slopes, w[-1] - slopes @ mean]


def fit_classifier(docs: DataFrame, labels: DataFrame, good_share: float | None = None) -> np.ndarray | None:
    """Fit to at most ``SAMPLE_DOCS`` documents of each ``labels.quality``; None without both classes."""
    known = (labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    totals = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}  # two classes
    if len(totals) < 2:
        return None
    picked = learning_sample(known, "quality", SAMPLE_DOCS)

    @F.arrow_udf("array<double>")
    def measures(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(columns):
            yield pa.array([text_measures(t) for t in texts], pa.list_(pa.float64()))

    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", measures("text").alias("x")).collect()
    x, y = np.array([r["x"] for r in rows]), np.array([r["quality"] for r in rows], float)
    weights = fit_logistic(x, y)
    # The classes were sampled apart; put the constant back to their shares among all labels.
    weights[-1] += np.log(totals[1] / totals[0]) - np.log(y.sum() / (len(y) - y.sum()))
    return weights


def log_odds(rate: Column) -> Column:
    bounded = F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def with_quality(docs: DataFrame, weights: np.ndarray | None, site: Sequence[str] = ("source", "lang"),
                 columns: Sequence[str] | None = None, name: str = "site_quality") -> DataFrame:
    """The given ``columns`` of every row of ``docs`` (default: all) with a struct ``name``: evidence
    (the classifier's probability that the text is good), host_rate, path_rate, quality (the
    posterior) and kept. ``site`` names the columns with the host and the path in it.

    A null host or path is a site of its own. Texts without words have quality 0 and are not
    kept. Without a classifier (null ``weights``) all other texts count as good.
    """
    columns = list(columns or docs.columns)

    @F.arrow_udf("double")
    def evidence(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in text_slices(texts):
            if weights is None:
                yield pa.array([float(bool(t.split())) for t in part], pa.float64())
                continue
            odds = np.array([text_measures(t) for t in part]) @ weights[:-1] + weights[-1]
            yield pa.array(np.where([not t or t.isspace() for t in part], 0.0, 1 / (1 + np.exp(-np.clip(odds, -30, 30)))))

    host, path = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in site)
    rows = stored(docs.select(*columns, host.alias("_host"), path.alias("_path"),
                              evidence.asNondeterministic()("text").alias("_evidence")), "quality-evidence")
    paths = stored(rows.groupBy("_host", "_path").agg(F.sum("_evidence").alias("_good"), F.count(F.lit(1)).alias("_docs")), "paths")
    hosts = paths.groupBy("_host").agg(F.sum("_good").alias("_host_good"), F.sum("_docs").alias("_host_docs"))
    over_hosts, over_paths = fit_prior(hosts, "_host_good", "_host_docs"), fit_prior_within(paths, "_host", "_good", "_docs")
    sites = (paths.join(hosts, "_host")
             .withColumn("_host_rate", over_hosts.shrink(F.col("_host_good"), F.col("_host_docs")))
             .select("_host", "_path", "_host_rate",
                     over_paths.shrink(F.col("_good"), F.col("_docs"), F.col("_host_rate")).alias("_path_rate")))
    odds = log_odds(F.col("_evidence")) + log_odds(F.col("_path_rate")) - log_odds(F.lit(over_hosts.mean))
    quality = F.when(F.col("_evidence") > 0, 1 / (1 + F.exp(-odds))).otherwise(0.0)
    return join_lookup(rows, sites, ["_host", "_path"]).select(
        *columns, F.struct(F.col("_evidence").alias("evidence"), F.col("_host_rate").alias("host_rate"),
                           F.col("_path_rate").alias("path_rate"), quality.alias("quality"),
                           (quality >= MIN_QUALITY).alias("kept")).alias(name))
