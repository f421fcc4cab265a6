"""Corpus operators against plain versions of their arithmetic, on small rows made up for the tests."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tablecheck.llm import language_id, source_mixing, toxicity


def plain_poisson(mean: float, point: float) -> int:
    """The smallest count whose cumulative probability is above ``point``."""
    count, term = 0, math.exp(-mean)
    total = term
    while total <= point:
        count += 1
        term *= mean / count
        total += term
    return count


def test_copies_equal_a_plain_inversion(spark):
    rows = spark.range(600).select(F.col("id").alias("doc_id"), F.element_at(F.array(*map(F.lit, "aab")), F.col("id").cast("int") % 3 + 1).alias("source"))
    weights, total = {"a": 1.0, "b": 4.0}, 1000
    found = Counter(r.doc_id for r in source_mixing.mix_sources(rows, weights, total, seed=5).select("doc_id").collect())
    points = rows.select("doc_id", "source", source_mixing.uniform(5, F.col("doc_id"), F.lit(1)).alias("point")).collect()
    held = Counter(r.source for r in points)
    expected = {r.doc_id: plain_poisson(weights[r.source] / 5 * total / held[r.source], r.point) for r in points}
    assert found == Counter(expected)


def plain_vector(text: str, idf: np.ndarray) -> dict[int, float]:
    folded = "".join(c.lower() if c.isascii() and c.isalpha() else " " for c in f" {text} ").encode()
    counts = Counter(int.from_bytes(folded[i:i + 3], "big") * 2654435761 % 2**32 >> 20 for i in range(len(folded) - 2))
    vector = {bucket: math.log1p(n) * float(idf[bucket]) for bucket, n in counts.items()}
    norm = math.sqrt(sum(v * v for v in vector.values()))
    return {bucket: v / norm for bucket, v in vector.items()}


def test_languages_equal_plain_cosines(spark):
    words = {"x": "alpha beta gamma delta", "y": "uno dos tres cuatro", "z": "ein zwei drei vier"}
    texts = [(i, f"{words[lang]} {words[lang].split()[i % 4]} {'!' * (i % 3)}", lang) for i, lang in enumerate("xyz" * 12)]
    docs = spark.createDataFrame([*texts, (99, "Alpha dos vier gamma", None)], "doc_id bigint, text string, lang string")
    model = language_id.fit_languages(docs)
    seen = Counter(bucket for _, text, _ in texts for bucket in plain_vector(text, np.ones(language_id.BUCKETS)))
    assert all(math.isclose(model.idf[b], math.log((1 + len(texts)) / (1 + seen[b])) + 1) for b in range(language_id.BUCKETS))
    for row in language_id.with_language(docs, model).collect():
        vector = plain_vector(row.text, model.idf)
        cosines = [sum(v * float(centroid[b]) for b, v in vector.items()) for centroid in model.centroids]
        assert math.isclose(row.language.score, max(cosines), abs_tol=1e-5)
        assert row.language.lang_pred == model.languages[int(np.argmax(cosines))]


def test_toxicity_equals_a_plain_network():
    """Each text on its own, one word window at a time."""
    draw = np.random.default_rng(3)
    kinds = toxicity.WIDTHS
    net = toxicity.TextCnn(draw.normal(size=(toxicity.BUCKETS, toxicity.SIZE)).astype(np.float32),
                           [draw.normal(size=(w, toxicity.SIZE, toxicity.FILTERS)).astype(np.float32) for w in kinds],
                           draw.normal(size=toxicity.FILTERS * len(kinds)).astype(np.float32), draw.normal(size=toxicity.FILTERS * len(kinds) + 1) / 50)
    net.embed[toxicity.PAD] = 0
    texts = [b"one", b"some words, in a Row", b"", b"last of them all", b"one"]

    def plain(text: bytes) -> float:
        own = toxicity.word_buckets([text])[0]
        words = [sum(net.embed[b] for b in pair) for pair in own.T]  # ends in as many zeros as the widest filter has
        peaks = [max(sum(words[at + k] @ taps[k][:, f] for k in range(width)) for at in range(len(words) - width + 1))
                 for width, taps in zip(kinds, net.filters, strict=True) for f in range(toxicity.FILTERS)]
        return 1 / (1 + math.exp(-(np.maximum(np.array(peaks) + net.bias, 0) @ net.out[:-1] + net.out[-1])))

    assert np.allclose(net.scores(texts), [plain(t) for t in texts], atol=1e-5)
