"""Ready-made jobs over a folder of corpus tables (``documents``, ``labels``, ``embeddings``).

Each takes (spark, data_dir) and covers the whole table. Tokenizer files are read from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm import (
    byte_bpe,
    host_rules,
    language_id,
    prefix_forest,
    shingle_join,
    site_quality,
    source_mixing,
    suffix_levels,
    token_alignment,
    token_counts,
    token_files,
    toxicity,
    whitening,
)
from tablecheck.llm.texts import id_crc
from tablecheck.session import scratch_path
from tablecheck.sources.tables import load_table

WORD_BPE, BYTE_BPE, PIECE_BPE = "word_bpe_49k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
# Ends each document in a token file.
END_ID = 1
# A document longer than this does not fit the context of the model in training.
TOKEN_LIMIT = 2048


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text and the standing of its site."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    weights = site_quality.fit_classifier(docs, labels)
    return (site_quality.with_quality(docs, weights, columns=["doc_id", "source", "lang"])
            .select("doc_id", "source", "lang", "site_quality.*"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by cosine."""
    vectors = load_table(spark, data_dir, "embeddings")
    return prefix_forest.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated so that small sources weigh more than their share, in random order."""
    return source_mixing.mix_sources(load_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and index what the files hold."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(load_table(spark, data_dir, "documents"), path, tokenizer_file(WORD_BPE).decode(), END_ID)
    return token_files.token_index(token_files.read_token_files(spark, path))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one document in five is held out from training."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    held_out = id_crc("doc_id") % 5 == 0
    net = toxicity.fit_toxicity(docs, labels, ~held_out)
    return (toxicity.with_toxicity(docs.select("doc_id", "text"), net)
            .select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return shingle_join.near_copies(load_table(spark, data_dir, "documents"), shingle_join.Similarity(percent=85, words=4))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return (token_counts.with_token_counts(docs, tokenizer_file(WORD_BPE).decode())
            .select("doc_id", "tokens.*").withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one document in four is held out from learning."""
    docs = load_table(spark, data_dir, "documents")
    held_out = id_crc("doc_id") % 4 == 2
    model = language_id.fit_languages(docs, ~held_out)
    return (language_id.with_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "language.*"))


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document and whether it and its host pass."""
    return host_rules.judge_by_host(load_table(spark, data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again: token count and digests."""
    docs, ranks = load_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file(BYTE_BPE)
    tokens = byte_bpe.with_decoded(byte_bpe.with_ids(docs, ranks).drop("text"), ranks)
    return tokens.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one has: sizes and digest."""
    cut = suffix_levels.without_repeats(load_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "repeats.*")
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level tokens of every document line up with its pieces, and how usual its links are."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.with_alignment(docs, tokenizer_file(BYTE_BPE), tokenizer_file(PIECE_BPE))
    sizes = {"n_a": "a", "n_b": "b", "n_groups": "a_sizes", "n_links": "a_sizes"}  # each group ends in one link
    aligned = aligned.select("doc_id", *(F.size(f"alignment.{field}").cast("bigint").alias(name) for name, field in sizes.items()),
                             "alignment.links", F.col("alignment.digest").alias("groups_sha256"))
    return token_alignment.with_link_strengths(aligned).select("doc_id", *sizes, "n_best", "count_sum", "groups_sha256")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four main components of all of them."""
    return whitening.whiten(load_table(spark, data_dir, "embeddings"))
