"""Corpus operators against brute force, library encoders and held-out labels, on small rows
made up for the tests, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tablecheck.llm import (
    byte_bpe,
    host_rules,
    jobs,
    language_id,
    prefix_forest,
    shingle_join,
    site_quality,
    source_mixing,
    token_counts,
    token_files,
    toxicity,
    word_tokens,
)
from tests.conftest import data_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, score string, tokens int"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_up_texts() -> list[str | None]:
    draw = random.Random(7)
    vocabulary = ["".join(draw.choice("abdeginorstuéß") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    base = [draw.choice(vocabulary) for _ in range(120)]
    texts: list[str | None] = [" ".join(draw.choice(vocabulary) for _ in range(draw.randint(1, 90))) for _ in range(60)]
    for _ in range(40):  # near copies at all distances from the base text
        copy = list(base)
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
        texts.append(" ".join(copy))
    odd = [None, "", "   ", "\n\n", "a", "A b", "a B", "it's <|endoftext|> here", "x\x1cy\x85z", "ΑΣ é́ 日本語 ½", "###", "123 456",
           "word " * 9000, "x" * 40_000, "same line\nsame line\nsame line\n" * 3, "\x00 nul", "😀 ok"]
    return texts + odd + odd[:4] + texts[:5]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], None, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def word_bpe():
    return jobs.tokenizer_file(jobs.WORD_BPE).decode()


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_token_counts_equal_the_tokenizer(docs, nothing, texts, word_bpe):
    plain = Tokenizer.from_str(word_bpe)
    for chunk, overlap in ((16_384, 256), (200, 8)):
        found = by_id(token_counts.with_token_counts(docs.drop("tokens"), word_bpe, chunk=chunk, overlap=overlap).select("doc_id", "tokens.*"))
        for i, text in enumerate(texts):
            assert found[i]["n_tokens"] == len(plain.encode(text or "", add_special_tokens=False).ids), text
            assert found[i]["n_bytes"] == len((text or "").encode())
    assert token_counts.with_token_counts(nothing, word_bpe).count() == 0


def test_token_files_hold_all_ids_in_order(spark, docs, nothing, texts, word_bpe, tmp_path):
    plain, start = Tokenizer.from_str(word_bpe), 0
    token_files.write_token_files(docs, str(tmp_path / "ids"), word_bpe, end_id=1)
    stored = token_files.read_token_files(spark, str(tmp_path / "ids"))
    found = by_id(token_files.token_index(stored))
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, len(ids))
        assert found[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert stored.where("doc_id = 5").count() == 1
    token_files.write_token_files(nothing, str(tmp_path / "none"), word_bpe)
    assert token_files.token_index(token_files.read_token_files(spark, str(tmp_path / "none"))).count() == 0


def test_byte_bpe_equals_the_library_and_decodes(docs, nothing, texts):
    ranks = jobs.tokenizer_file(jobs.BYTE_BPE)
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    found = by_id(byte_bpe.with_decoded(byte_bpe.with_ids(docs, ranks), ranks))
    for i, text in enumerate(texts):
        if text != "x" * 40_000:  # the library takes minutes for such a word
            assert found[i]["ids"] == library.encode_ordinary(text or ""), text
        assert bytes(found[i]["decoded"]) == (text or "").encode()
    assert byte_bpe.with_decoded(byte_bpe.with_ids(nothing, ranks), ranks).count() == 0


def test_merge_replay_on_random_text():
    ranks = byte_bpe.parse_ranks(jobs.tokenizer_file(jobs.BYTE_BPE))
    library, own, draw = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), byte_bpe.MergeReplay(ranks), random.Random(3)
    texts = ["".join(draw.choice("aabcdeéß .,'\n 12") for _ in range(200)) for _ in range(200)]
    assert own.encode(texts) == [library.encode_ordinary(t) for t in texts]


def test_words_are_encoded_once_whatever_their_case_and_signs(word_bpe):
    texts = ["Words, words. WORDS! (words)", None, "", "l'homme L'Homme; it's IT'S 'tis a1 1a 12.5", "T\u0308 t\u0308 E\u0301t\u00e9. \u00c9T\u00c9 a\u00d7b",
             "<|endoftext|> <|ENDOFTEXT|> x<|endoftext|>Y", "a\u2003b\x1cc \x00 d|e|'s", "!'s 's' ''s \u2019s ''", " \n"]
    plain, encoder = Tokenizer.from_str(word_bpe), word_tokens.WordEncoder(word_bpe)
    for part in (texts, texts[:5], texts[3:], *([t] for t in texts)):
        ids, lengths = encoder.encode(*word_tokens.text_units(pa.array(["left out", *part], pa.string())[1:]))
        expected = [plain.encode(t or "", add_special_tokens=False).ids for t in part]
        assert [p.tolist() for p in np.split(ids, np.cumsum(lengths)[:-1])] == expected
    encoder.forget()
    encoder.encode(*word_tokens.text_units(pa.array(texts[:1])))
    assert sorted(w for w in encoder.numbers if w.isalpha()) == ["words"]


def test_merge_replay_keeps_up_with_new_pieces():
    """Short pieces are merged as rows of a table, whose steps are as many as the longest piece has merges."""
    ranks, draw = byte_bpe.parse_ranks(jobs.tokenizer_file(jobs.BYTE_BPE)), random.Random(5)
    own, looked_up = byte_bpe.MergeReplay(ranks), []
    plain = own.ranks_of
    own.ranks_of = lambda left, right: looked_up.append(len(left)) or plain(left, right)
    words = ["".join(draw.choice("aeinorst") for _ in range(draw.randint(1, 40))) for _ in range(8_000)]
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    assert own.encode([" ".join(words), "", " ".join(words[:9])]) == [library.encode_ordinary(t) for t in (" ".join(words), "", " ".join(words[:9]))]
    assert 0 < len(looked_up) <= 2 * byte_bpe.ROW_BYTES


def shingles(text: str | None, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("percent", "width"), [(85, 4), (80, 5), (60, 2)])
def test_near_copies_equal_brute_force(docs, texts, percent, width, monkeypatch):
    for tile in ("TILE_SHINGLES", "BITMAP_SHINGLES"):
        monkeypatch.setattr(shingle_join, tile, 900)  # several tiles for one group
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = by_id(shingle_join.near_copies(docs, shingle_join.Similarity(percent, width)))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_leaders_are_stored_before_they_are_exchanged(docs, monkeypatch):
    plans, store = [], shingle_join.stored

    def noted(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(shingle_join, "stored", noted)
    shingle_join.near_copies(docs).count()
    assert [plan.splitlines()[0].split()[0] for plan in plans if "join_postings" in plan] == ["MapInArrow"]


def test_near_copies_of_an_empty_table(nothing):
    assert shingle_join.near_copies(nothing).count() == 0


def test_host_rules_equal_brute_force(docs, nothing, texts):
    found = by_id(host_rules.judge_by_host(docs))
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert host_rules.judge_by_host(nothing).count() == 0


def test_host_rules_reject_hosts_that_mostly_fail(spark):
    good = " ".join(f"w{i}" for i in range(40))
    rows = [(i, "spam spam" if i % 10 else good, "bad") for i in range(100)] + [(100 + i, f"{good} {i}", f"host{i % 9}") for i in range(400)]
    found = by_id(host_rules.judge_by_host(spark.createDataFrame(rows, "doc_id bigint, text string, source string")))
    assert not any(found[i]["kept"] for i in range(100))
    assert all(found[i]["kept"] for i in range(100, 500))


def test_languages_on_held_out_documents(spark):
    found = jobs.document_languages(spark, data_dir("sf0.01")).join(spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = found.where("held_out and lang is not null")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()


def test_texts_in_a_language_not_learnt_are_rejected(spark):
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet").where("lang is not null")
    model = language_id.fit_languages(docs, F.col("lang") != "en")
    others = language_id.with_language(docs.where("length(text) >= 400"), model)
    accepted = {r["english"]: r["share"] for r in others.groupBy((F.col("lang") == "en").alias("english"))
                .agg(F.avg(F.col("language.accepted").cast("int")).alias("share")).collect()}
    assert accepted[True] < 0.2
    assert accepted[False] > 0.99


def test_one_odd_text_does_not_set_what_a_language_reaches():
    long = b"several words of a text " * 20
    assert language_id.reached_cosines([long] * 9 + [b"", b"ab"], np.array([0.1] + [0.8] * 8 + [0.0, 0.3])) == (0.1, 0.8)
    assert language_id.reached_cosines([b"ab", b""], np.array([0.3, 0.0])) == (0.3, 0.3)


def test_languages_of_odd_texts(docs, nothing, texts):
    found = by_id(language_id.with_language(docs, language_id.fit_languages(docs)).select("doc_id", "language.*"))
    for i, text in enumerate(texts):
        assert (found[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or "")), text
        assert 0 <= found[i]["score"] <= 1
    empty = language_id.fit_languages(nothing)
    assert {r["lang_pred"] for r in language_id.with_language(docs, empty).select("language.*").collect()} == {"und"}


def test_toxicity_on_held_out_documents(spark):
    found = jobs.toxicity_scores(spark, data_dir("sf0.1")).join(spark.read.parquet(data_dir("sf0.1") + "/labels.parquet"), "doc_id")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in found.where("held_out and toxic is not null").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.05 * counts[0, 0]


def test_toxicity_of_odd_texts(docs, nothing, texts):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    net = toxicity.fit_toxicity(docs, labels)
    scores = by_id(toxicity.with_toxicity(docs, net))
    assert all(0 <= r["toxicity"] <= 1 for r in scores.values())
    assert all(scores[i]["toxicity"] == 0 for i, t in enumerate(texts) if not (t or "").strip(" \n"))
    assert toxicity.fit_toxicity(nothing, labels) is None
    assert toxicity.with_toxicity(docs, None).where("toxicity > 0").count() == 0


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    """Made-up texts: 3,000 of each class, 40 of them in a language of their own."""
    monkeypatch.setattr(toxicity, "SHARE_WORDS", 10_000)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.expr("id % 2").alias("toxic"), F.expr(
        "concat('word', id % 7, if(id % 2 = 1, ' vile', ' kind'), id % 3, ' word', id % 11)").alias("text"),
        F.expr("if(id % 150 = 0, concat('own', id), 'most')").alias("lang"))
    net = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert net.languages.shape[1] == 41
    assert toxicity.with_toxicity(docs, net).where("(toxicity >= 0.5) != (toxic = 1)").count() == 0


def plain_prior_rows(groups: list[list[list[float]]]) -> float:
    """The weight of a beta prior for groups of values, listed by the parent that they are shrunk towards."""
    rows = sum(len(g) for parent in groups for g in parent)
    single = between = 0.0
    for parent in groups:
        values = [v for g in parent for v in g]
        mean = sum(values) / len(values)
        single += len(values) * mean * (1 - mean) / rows
        between += (sum(len(g) * (sum(g) / len(g) - mean) ** 2 for g in parent) - mean * (1 - mean) * (len(parent) - 1)) / rows
    return 1e6 if between <= single / 1e6 else min(1e6, max(2.0, single / between - 1))


def test_quality_equals_a_plain_posterior(spark):
    """Hosts differ much, and paths of the middle host do too; the last host has a single document."""
    good, bad = "A calm text, with several different words {} in it.", "$$$ WIN {} || WIN || WIN $$$"
    plan = [("good", "p", 200, 0), ("good", "q", 90, 10), ("mixed", "p", 90, 10), ("mixed", "q", 10, 90), ("bad", "p", 0, 200), ("tiny", "p", 1, 0)]
    texts = [(host, path, form.format(n)) for host, path, fine, poor in plan for form, count in ((good, fine), (bad, poor)) for n in range(count)]
    frame = spark.createDataFrame([(i, text, host, path) for i, (host, path, text) in enumerate(texts)], "doc_id bigint, text string, source string, lang string")
    labels = frame.select("doc_id", F.col("text").startswith("A").cast("int").alias("quality"))
    found = site_quality.with_quality(frame, site_quality.fit_classifier(frame, labels)).select("source", "lang", "site_quality.*").collect()
    paths: dict[str, dict[str, list[float]]] = {}
    for r in found:
        paths.setdefault(r["source"], {}).setdefault(r["lang"], []).append(r["evidence"])
    hosts = {host: [v for values in held.values() for v in values] for host, held in paths.items()}
    everything = [v for values in hosts.values() for v in values]
    mean = sum(everything) / len(everything)
    within = plain_prior_rows([list(held.values()) for held in paths.values()])
    total = frame.select(F.count("*")).first()[0]
    single = mean * (1 - mean)
    over = single / (sum(sum(v) ** 2 / len(v) for v in hosts.values()) / total - mean ** 2 - single * len(hosts) / total) - 1
    for r in found:
        own_host, own_path = hosts[r["source"]], paths[r["source"]][r["lang"]]
        host_rate = (sum(own_host) + max(2.0, over) * mean) / (len(own_host) + max(2.0, over))
        path_rate = (sum(own_path) + within * host_rate) / (len(own_path) + within)
        assert (r["host_rate"], r["path_rate"]) == pytest.approx((host_rate, path_rate), rel=1e-6)
        odds = [np.log(v / (1 - v)) for v in np.clip([r["evidence"], path_rate, mean], 1e-6, 1 - 1e-6)]
        assert r["quality"] == pytest.approx(1 / (1 + np.exp(-(odds[0] + odds[1] - odds[2]))), rel=1e-6)
    rate = {r["source"]: r["host_rate"] for r in found}
    assert rate["good"] > rate["tiny"] > rate["bad"]


def test_quality_of_odd_texts(docs, nothing, texts):
    found = by_id(site_quality.with_quality(docs, None).select("doc_id", "text", "site_quality.*"))
    assert len(found) == len(texts)
    assert all(found[i]["kept"] == bool((t or "").strip(" \n")) for i, t in enumerate(texts))
    assert site_quality.with_quality(nothing, None).count() == 0


def test_quality_on_labelled_documents(spark):
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet").withColumnRenamed("quality", "label")
    found = jobs.document_quality(spark, data_dir("sf0.1")).join(labels, "doc_id")
    counts = {(r["label"], r["kept"]): r["count"] for r in found.groupBy("label", "kept").count().collect()}
    assert counts[1, True] >= 0.97 * (counts[1, True] + counts.get((1, False), 0))
    assert counts[0, False] >= 0.7 * (counts[0, False] + counts.get((0, True), 0))


def test_mixture_meets_its_weights(spark, docs, nothing):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 97 == 0, None).otherwise("large").alias("source"))
    mixed = source_mixing.mix_sources(rows, {"small": 3.0, "large": 1.0}, total=40_000)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"small", "large"}
    assert abs(counts["small"] - 30_000) < 900
    assert abs(counts["large"] - 10_000) < 500
    repeats = Counter(r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect())
    assert abs(sum(repeats.values()) / 2000 - 1) < 0.02  # a mean of 15 leaves hardly any document out
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, source_mixing.mix_sources(rows, {"small": 3.0, "large": 1.0}, total=40_000).collect()))
    assert source_mixing.mix_sources(nothing).count() == 0
    assert source_mixing.mix_sources(docs).columns == [*docs.columns, "copy_no"]


def test_mixture_with_a_very_high_rate(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id bigint, source string")
    assert abs(source_mixing.mix_sources(rows, {"a": 1.0}, total=5000).count() - 5000) < 500


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    rows = [(i, [float(x) for x in draw.normal(size=16)]) for i in range(600)]
    rows[7:12] = [(i, rows[3][1]) for i in range(7, 12)]  # equal vectors
    odd = [(600, None), (601, [0.0] * 16), (602, [None] + [1.0] * 15), (603, [float("nan")] * 16), (604, [float("inf")] * 16), (605, []), (606, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found: dict[int, list] = {}
    for r in prefix_forest.nearest_vectors(frame, frame.where("vec_id % 3 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    matrix = np.array([v for _, v in rows], np.float32).astype(float)
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for i in range(0, 600, 3):
        near = [j for j in np.lexsort((np.arange(600), -(unit @ unit[i]).round(12))) if j != i][:5]
        hits += len({j for j, _ in found[i]} & set(near))
        assert all(abs(score - unit[i] @ unit[j]) < 1e-12 for j, score in found[i])
    assert hits >= 0.9 * 5 * 200
    assert [j for j, _ in found[3]] == [7, 8, 9, 10, 11]
    assert set(found) == set(range(0, 600, 3))
    assert prefix_forest.nearest_vectors(frame.where("false"), frame).count() == 0


def test_round_trip_digests(spark):
    folder = data_dir("sf0.001")
    found = by_id(jobs.byte_bpe_round_trip(spark, folder))
    ranks = byte_bpe.parse_ranks(jobs.tokenizer_file(jobs.BYTE_BPE))
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect():
        ids = plain.encode_ordinary(r["text"] or "")
        assert found[r["doc_id"]]["n_tokens"] == len(ids)
        assert found[r["doc_id"]]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[r["doc_id"]]["decoded_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()


def test_nine_in_ten_nearest_vectors_are_found(spark, monkeypatch):
    """On the table of embeddings, also when it is searched in several blocks."""
    folder = data_dir("sf0.1")
    rows = [(r.vec_id, r.embedding) for r in prefix_forest.usable(spark.read.parquet(folder + "/embeddings.parquet")).orderBy("vec_id").collect()]
    ids, unit = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    unit /= np.sqrt((unit * unit).sum(axis=1))[:, None]
    for block_rows in (prefix_forest.BLOCK_ROWS, 700):
        monkeypatch.setattr(prefix_forest, "BLOCK_ROWS", block_rows)
        found = {(r.query_id, r.vec_id) for r in jobs.nearest_embeddings(spark, folder).collect()}
        expected = set()
        for at in np.flatnonzero(ids % 50 == 0):
            cosine = unit @ unit[at]
            cosine[at] = -2
            expected |= {(ids[at], ids[near]) for near in np.argsort(-cosine)[:5]}
        recall = len(found & expected) / len(expected)
        assert recall >= 0.9, (block_rows, recall)


def test_very_long_words_are_counted_in_linear_time(word_bpe):
    draw = random.Random(9)
    signs = "abcdeXYZ 0123456789.,;:!?'\"<|>/_-é日\u0301".replace(" ", "")
    mixed = "".join(draw.choice(signs) for _ in range(60_000)) + "it's<|endoftext|>x.y'll" * 2_000
    letters = "".join(draw.choice("abcdefgh") for _ in range(2_000_000))
    plain, encoder = Tokenizer.from_str(word_bpe), token_counts.word_encoder(word_bpe)
    for text in (mixed, f"two {mixed} words {letters[:40_000]} {mixed[:20_000]}", letters):
        assert token_counts.count_huge(encoder, text, 16_384, 256) == len(plain.encode(text, add_special_tokens=False).ids)
    assert not any(len(word) > 16_384 for word in encoder.numbers)
