"""Quality rules judged by host.

Each document is measured against a few rules. Failures are summed per host, each host's
failure rates are shrunk towards the rate of all hosts by an empirical beta prior, and the
hosts whose shrunk rate of any rule is too high lose all their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.shrinkage import fit_prior
from tablecheck.llm.texts import stored, struct_of, text_slices
from tablecheck.operators.joins import join_lookup

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIX = np.uint64(0x9E3779B97F4A7C15)

# Rules over the measures of a document: true where it fails.
RULES = {
    "few_words": "n_words < 10",
    "repetition": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 5 and 4 * n_dup_lines > n_lines",
}
BASE_RULES = ("few_words", "repetition")
# Highest shrunk failure rate at which a host is still taken.
MAX_RATE = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """Per text, the words that lie in a window of five words found at least twice in that text."""
    counts = np.array([len(w) for w in words], np.int64)
    ends = np.concatenate([[0], np.cumsum(counts)])
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for text in words for w in text), np.uint64, ends[-1])
    if len(hashes) < WINDOW:
        return np.zeros(len(words), np.int64)
    text = np.repeat(np.arange(len(words), dtype=np.uint64), counts)
    windows = text[:1 - WINDOW].copy()
    for at in range(WINDOW):
        windows = windows * MIX + hashes[at:len(hashes) - WINDOW + 1 + at]
    inside = np.flatnonzero(text[:1 - WINDOW] == text[WINDOW - 1:])
    order = inside[np.argsort(windows[inside])]
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    twice = np.zeros(len(windows), bool)
    twice[order[same]] = twice[order[same + 1]] = True
    covered = np.zeros(len(hashes), bool)
    for at in range(WINDOW):
        covered[at:len(hashes) - WINDOW + 1 + at] |= twice
    return np.diff(np.concatenate([[0], np.cumsum(covered)])[ends])


def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in text_slices(columns):
        words = [t.split() for t in texts]  # of bytes: splits at ASCII white space only
        lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
        found = {
            "n_words": [len(w) for w in words],
            "word_chars": [len(b"".join(w).decode()) for w in words],
            "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
            "n_lines": [len(x) for x in lines],
            "n_dup_lines": [len(x) - len(set(x)) for x in lines],
            "n_repeat_words": repeated_words(words),
        }
        yield struct_of(**{m: pa.array(found[m], pa.int64()) for m in MEASURES})


def judge_by_host(docs: DataFrame, host: str = "source", max_rate: float = MAX_RATE) -> DataFrame:
    """One row per row of ``docs``: doc_id, host, the measures, ``base_failed``, ``host_rate`` (the
    highest shrunk failure rate of its host over all rules) and ``kept``.

    Documents without a host form one host of their own, named "". Null and empty texts have
    measures of 0 and fail the base rules. Repeated rows count as often as they come.
    """
    measured = F.arrow_udf(measure, "struct<" + ", ".join(f"{m}: bigint" for m in MEASURES) + ">").asNondeterministic()
    failed = [F.expr(rule).cast("int").alias(name) for name, rule in RULES.items()]
    rows = stored(docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                              measured("text").alias("m"))
                  .select("doc_id", "host", "m.*").select("*", *failed), "host-rules")
    hosts = stored(rows.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), *[F.sum(r).alias(r) for r in RULES]), "hosts")
    rates = [fit_prior(hosts, rule, "n_docs").shrink(F.col(rule), F.col("n_docs")) for rule in RULES]
    verdicts = hosts.select("host", F.greatest(*rates).alias("host_rate"))
    base_failed = F.greatest(*BASE_RULES) > 0
    return (join_lookup(rows, verdicts, "host")
            .select("doc_id", "host", *MEASURES, base_failed.alias("base_failed"), "host_rate",
                    (~base_failed & (F.col("host_rate") <= max_rate)).alias("kept")))
