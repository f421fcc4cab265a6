"""Passage removal, tokenizer alignment and whitening against plain versions, on small rows made up for
the tests, odd ones included."""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tablecheck.llm import jobs, suffix_levels, token_alignment, whitening
from tests.llm.test_operators import made_up_texts


def plain_removal(texts: list[str | None], width: int) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    """Size, removed spans and kept bytes of each text."""
    data = [(t or "").encode() for t in texts]
    first: dict[bytes, int] = {}
    for i, t in enumerate(data):
        for at in range(len(t) - width + 1):
            first.setdefault(t[at:at + width], i)
    found = []
    for i, t in enumerate(data):
        gone = [False] * (len(t) + 1)
        for at in range(len(t) - width + 1):
            if first[t[at:at + width]] < i:
                gone[at:at + width] = [True] * width
        edges = [at for at in range(len(t) + 1) if gone[at] != (at > 0 and gone[at - 1])]
        found.append((len(t), list(zip(edges[::2], edges[1::2], strict=True)), bytes(c for c, g in zip(t, gone, strict=False) if not g)))
    return found


def removal(df, width=50) -> dict:
    rows = suffix_levels.without_repeats(df, width).select("doc_id", "repeats.*").collect()
    return {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in rows}


@pytest.mark.parametrize(("slice_bytes", "gathered"), [(1 << 20, 8 << 20), (700, 5000)])
def test_passages_of_smaller_documents_go(spark, monkeypatch, slice_bytes, gathered):
    """With small slices, long texts are cut and many batches reach each shard."""
    monkeypatch.setattr(suffix_levels, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(suffix_levels, "GATHERED_BYTES", gathered)
    passage = "a passage of more than fifty bytes that several documents share, word for word. "
    texts = made_up_texts() + ["x" + passage, passage + "y", f"one {passage} two {passage} three", "é" * 60, "ab" * 300, "b" + "ab" * 40]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    found = removal(df)
    assert [found[i] for i in range(len(texts))] == plain_removal(texts, 50)


def test_shuffles_of_the_comparison_are_over_before_the_texts_are_cut(spark):
    """Only texts and their spans are exchanged at the end, so the disk that earlier steps took is free by then."""
    df = suffix_levels.without_repeats(spark.createDataFrame([(1, "a" * 60), (2, "b" + "a" * 60)], "doc_id bigint, text string"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 3 and "MapInArrow" not in plan


def test_levels_report_what_repeats_whatever_the_order():
    """Batches in falling order of their documents, so that later ones overrule earlier ones."""
    draw = np.random.default_rng(3)
    levels, held, covered = suffix_levels.SuffixLevels(4), [], set()
    for doc in range(40, 0, -1):
        text = draw.integers(97, 100, 30).astype(np.uint8).tobytes()
        held.append((doc, text))
        suffixes = np.array([text[at:at + 4] for at in range(27)], "S4")
        for spans in levels.add(suffix_levels.Suffixes(suffixes, np.full(27, doc), np.arange(27))):
            covered |= {(int(d), at) for d, a, b in spans.T for at in range(a, b)}
        sizes = [len(level.docs) for level in levels.levels]
        assert sizes == sorted(sizes, reverse=True)
    for spans in levels.close():
        covered |= {(int(d), at) for d, a, b in spans.T for at in range(a, b)}
    assert len(levels.levels) == 1
    assert covered == {(doc, at + i) for doc, text in held for at in range(27) for i in range(4)
                       if any(text[at:at + 4] in other for d, other in held if d < doc)}


def test_rows_with_repeated_or_missing_ids_stay_apart(spark):
    text = "a text of more than fifty bytes that is found in each of these rows"
    df = spark.createDataFrame([(1, text, 7), (1, text, 7), (None, text, 7), (None, None, 7), (2, "short", 7)], "doc_id bigint, text string, repeats int")
    rows = suffix_levels.without_repeats(df).select("doc_id", "text", "repeats.*").collect()
    assert sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in rows) == [(0, 0, 0), (0, len(text), len(text)), (1, len(text), 0), (1, len(text), 0), (2, 5, 5)]
    assert suffix_levels.without_repeats(df.where("false")).count() == 0


def library_tokens() -> tuple[Tokenizer, dict[int, bytes], sentencepiece.SentencePieceProcessor]:
    """The byte-level tokenizer from its JSON definition with the bytes of its ids, and that of pieces."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
    signs = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    spelled = {i: bytes(signs[c] for c in token) for token, i in vocabulary.items() if all(c in signs for c in token)}
    return tokenizer, spelled, sentencepiece.SentencePieceProcessor(model_proto=jobs.tokenizer_file(jobs.PIECE_BPE))


def plain_groups(text: str | None, tokens) -> list[tuple[list[int], list[int]]]:
    tokenizer, spelled, pieces = tokens
    a = tokenizer.encode(f" {text or ''}", add_special_tokens=False).ids
    b = pieces.encode(text or "")
    spell = [pieces.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, spell, strict=True)]
    a_bytes = [spelled[i] for i in a]
    if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
        return []
    a_ends, b_ends = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist()
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append((a[i:k], b[j:m]))
        i, j = k, m
    return groups


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_alignment_equals_a_plain_one(spark, monkeypatch, broadcast_rows):
    plain_join = token_alignment.join_lookup
    monkeypatch.setattr(token_alignment, "join_lookup", lambda *args: plain_join(*args, max_rows=broadcast_rows))
    texts = [t[:3000] if t else t for t in made_up_texts()] + ["Ａ full-width letter", "<s> and </s>", "emoji 👩‍👩‍👧 family", "  two  spaces  "]
    tokens = library_tokens()
    groups = [plain_groups(t, tokens) for t in texts]
    counts = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    most: dict[int, int] = defaultdict(int)
    for (_, b), count in counts.items():
        most[b] = max(most[b], count)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    aligned = token_alignment.with_alignment(df, jobs.tokenizer_file(jobs.BYTE_BPE), jobs.tokenizer_file(jobs.PIECE_BPE))
    rows = token_alignment.with_link_strengths(aligned.select("doc_id", "alignment", "alignment.links")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = groups[r.doc_id]
        assert r.alignment.a == [i for a, _ in found for i in a] and r.alignment.b == [i for _, b in found for i in b]
        assert r.alignment.a_sizes == [len(a) for a, _ in found] and r.alignment.b_sizes == [len(b) for _, b in found]
        links = [(a[-1], b[-1]) for a, b in found]
        assert r.count_sum == sum(counts[link] for link in links)
        assert r.n_best == sum(counts[link] == most[link[1]] for link in links)
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        assert r.alignment.digest == (hashlib.sha256(written.encode()).hexdigest() if found else "")
    empty = token_alignment.with_alignment(df.where("false"), jobs.tokenizer_file(jobs.BYTE_BPE), jobs.tokenizer_file(jobs.PIECE_BPE))
    assert token_alignment.with_link_strengths(empty.select("alignment.links")).count() == 0


def test_cuts_far_from_the_middle_are_found():
    draw = np.random.default_rng(5)
    for size in (1, 2, 30, 400):
        a, b = (np.unique(np.r_[draw.integers(1, 3000, size), 3000]) for _ in range(2))
        assert token_alignment.common_ends(a, b, np.array([len(a)])).tolist() == np.flatnonzero(np.isin(a, b)).tolist()
    a, b = np.arange(1, 1001), np.array([1, 2, 1000])  # one long interval without a cut
    assert token_alignment.common_ends(a, b, np.array([len(a)])).tolist() == [0, 1, 999]


def test_byte_level_ranks_split_characters_as_their_json_definition(spark):
    """Around every character, the rank file gives the ids of the JSON file."""
    tokenizer, _, _ = library_tokens()
    pair = token_alignment.TokenPair(jobs.tokenizer_file(jobs.BYTE_BPE), jobs.tokenizer_file(jobs.PIECE_BPE))
    codes = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x3400 or c % 7 == 0)]
    texts = ["".join(f"a{chr(c)}1 {chr(c)}, " for c in codes[at:at + 500]) for at in range(0, len(codes), 500)]
    for text, expected in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
        assert pair.a.encode_ordinary(text) == expected.ids


def plain_whitening(vectors: dict[int, list[float]]) -> tuple[int, dict[int, int], np.ndarray, np.ndarray]:
    """n, each vector's deviation, the covariance's eigenvalues and the entries as whole numbers."""
    x = {k: [int(np.floor(256 * np.float64(c))) for c in v] for k, v in vectors.items()}
    fit = sorted(set(map(tuple, x.values())))
    n, sums = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    covariance = [[float(sum((n * v[i] - sums[i]) * (n * v[j] - sums[j]) for v in fit) / Fraction(n ** 3)) for j in range(len(sums))] for i in range(len(sums))]
    return n, {k: sum((n * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for k, v in x.items()}, np.array(covariance), fit


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_whitening_equals_plain_covariances(spark, scale):
    """The larger entries need more than 64 bits for their squares."""
    draw = np.random.default_rng(11)
    rows = {i: [float(np.float32(c * scale)) for c in draw.normal(size=6) * [5, 3, 2, 1, 1, .5]] for i in range(300)}
    rows |= {300 + i: rows[0] for i in range(200)}
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] + [0.0] * 5), (904, []), (905, [1.0, 2.0])]
    df = spark.createDataFrame([*rows.items(), *odd], "vec_id bigint, embedding array<float>").repartition(4)
    n, deviations, covariance, _ = plain_whitening(rows)
    found = whitening.whiten(df).collect()
    assert {(r.vec_id, r.component) for r in found} == {(i, c) for i in rows for c in range(1, 5)}
    values, axes = np.linalg.eigh(covariance)
    sums = np.array(sorted({tuple(np.floor(256 * np.array(v))) for v in rows.values()})).mean(axis=0)
    for r in found:
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == (deviations[r.vec_id] if deviations[r.vec_id] < 1 << 63 else None)
        value, axis = values[-r.component], axes[:, -r.component]
        assert r.explained == pytest.approx(value / values.sum(), rel=1e-9)
        assert abs(r.whitened) == pytest.approx(abs((np.floor(256 * np.array(rows[r.vec_id])) - sums) @ axis / value ** 0.5), rel=1e-6, abs=1e-9)
    assert whitening.whiten(df.where("vec_id >= 300")).count() == 0  # equal vectors have no variance
    assert whitening.whiten(df.where("false")).count() == 0
