"""Language identification by nearest centroid.

A text becomes a vector of hashed letter trigrams weighted by TF-IDF. Every language is
represented by the centroids of a few clusters of its documents, and a text takes the language
of the centroid with the highest cosine, unless that cosine is far below what the cluster's own
documents of such a length reach.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.texts import learning_sample, struct_of, text_slices

UNKNOWN = "und"
BUCKETS = 4096
# Documents of each language that its centroids are fitted to, and the number of centroids.
SAMPLE_DOCS = 300
CENTROIDS = 3
# A text is rejected when its cosine is below this share of what its cluster's sample reaches: all but
# this quantile of the long texts, and for shorter ones, which vary more, all texts with letters.
REJECT_SHARE = 0.5
LOW_QUANTILE = 0.01
# Bytes of letters from which a text is long.
LONG_LETTERS = 200

# ASCII letters in lower case, bytes of other letters as they are, the rest as spaces.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

NO_LETTERS = bytes(b for b in range(256) if FOLD[b] == 32)


def trigram_counts(text: bytes) -> np.ndarray:
    """How often each bucket of hashed three-byte windows occurs in the text's words."""
    data = np.frombuffer(b" " + text.translate(FOLD) + b" ", np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(BUCKETS, np.int64)
    windows = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])
    return np.bincount((windows * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)


def has_letter(text: bytes) -> bool:
    folded = text.translate(FOLD)
    return any(b in folded for b in b"etaoinsr") or any(c.isalpha() for c in text.decode())


def is_long(text: bytes) -> bool:
    return len(text.translate(None, NO_LETTERS)) >= LONG_LETTERS


def tf_idf(texts: Sequence[bytes], idf: np.ndarray) -> np.ndarray:
    vectors = np.empty((len(texts), BUCKETS), np.float32)
    for row, text in zip(vectors, texts, strict=True):
        counts = trigram_counts(text)
        row[:] = 0
        used = np.flatnonzero(counts)
        row[used] = np.log1p(counts[used]) * idf[used]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, count: int, rounds: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spherical k-means from evenly spaced rows: the centroids, and the nearest of them to each row
    with its cosine."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centroids))])
        filled = np.linalg.norm(sums, axis=1) > 0
        centroids = sums[filled] / np.linalg.norm(sums[filled], axis=1, keepdims=True)
    similar = vectors @ centroids.T
    return centroids, similar.argmax(axis=1), similar.max(axis=1)


def reached_cosines(texts: Sequence[bytes], cosines: np.ndarray) -> tuple[float, float]:
    """What the texts of a cluster reach: the short ones, and the long ones, of which the worst never counts
    alone. Without long texts both are the same."""
    short = cosines[np.array([has_letter(t) for t in texts], bool)].min(initial=1.0)
    long = cosines[np.array([is_long(t) for t in texts], bool)]
    return float(short), float(np.quantile(long, LOW_QUANTILE, method="higher") if len(long) else short)


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    reached: np.ndarray  # by centroid: of short texts, of long texts
    languages: tuple[str, ...]


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many documents each bucket occurs, summed per task before the shuffle; after the
    buckets comes the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)
        for texts in text_slices(batch.column(0) for batch in batches):
            for text in texts:
                found[:-1] += trigram_counts(text) > 0
                found[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(found)], ["bucket", "docs"])

    rows = docs.select("text").mapInArrow(count, "bucket bigint, docs bigint").groupBy("bucket").agg(F.sum("docs").alias("docs"))
    found = np.zeros(BUCKETS + 1, np.int64)
    for row in rows.collect():  # BUCKETS + 1 rows, whatever the corpus
        found[row["bucket"]] = row["docs"]
    return found


def fit_languages(docs: DataFrame, where: Column | None = None) -> LanguageModel:
    """Learn from the rows of ``docs`` (doc_id, text, lang) with a language, and ``where`` if given.
    Document frequencies cover all of them; centroids at most ``SAMPLE_DOCS`` of each language."""
    known = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    known = known if where is None else known.where(where)
    frequencies = document_frequencies(known)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        texts = [t.encode() for t in rows.sort_values(["doc_id", "text"])["text"]]
        found, nearest, cosines = cluster(tf_idf(texts, idf), CENTROIDS)
        reached = [reached_cosines([texts[i] for i in np.flatnonzero(nearest == k)], cosines[nearest == k]) for k in range(len(found))]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "short": [s for s, _ in reached], "long": [n for _, n in reached],
                             "centroid": [c.tobytes() for c in found]})

    picked = learning_sample(known.select("doc_id", "lang"), "lang", SAMPLE_DOCS).select("doc_id").distinct()
    sample = known.join(F.broadcast(picked), "doc_id")
    rows = (sample.groupBy("lang").applyInPandas(centroids, "lang string, short double, long double, centroid binary")
            .orderBy("lang", "centroid").collect())  # a few rows per language
    vectors = [np.frombuffer(r["centroid"], np.float32) for r in rows]
    return LanguageModel(idf, np.stack(vectors) if rows else np.zeros((0, BUCKETS), np.float32),
                         np.array([(r["short"], r["long"]) for r in rows]), tuple(r["lang"] for r in rows))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with a struct ``name``: lang_pred, score (the cosine, 0 to 1) and accepted.

    Null, empty and letterless texts are "und", score 0 and not accepted, as are all texts when the
    model has learnt from no document. Equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, accepted: boolean>")
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in text_slices(columns):
            for at in range(0, len(texts), 256):
                part = texts[at:at + 256]
                lettered = np.array([bool(known.languages) and has_letter(t) for t in part])
                similar = tf_idf(part, known.idf) @ known.centroids.T if known.languages else np.zeros((len(part), 1))
                nearest = similar.argmax(axis=1)
                score = np.where(lettered, np.clip(similar[np.arange(len(part)), nearest], 0, 1), 0.0).astype(float)
                long = np.array([is_long(t) for t in part], int)
                yield struct_of(
                    lang_pred=pa.array([known.languages[k] if ok else UNKNOWN for k, ok in zip(nearest, lettered, strict=True)]),
                    score=pa.array(score),
                    accepted=pa.array(lettered & (score >= REJECT_SHARE * known.reached[nearest, long]) if known.languages else lettered))

    return docs.withColumn(name, identify.asNondeterministic()(F.col(text)))
