"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences spell the same bytes, so a byte offset where a token of each ends cuts them
into two pairs of sequences that can be aligned on their own. The alignment divides at such cuts:
it looks for the common end nearest the middle of an interval, by bisection in the other tokenizer's
ends, and goes on with both halves. An interval without a cut inside is one group of tokens.
All texts of a slice are divided side by side.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.byte_bpe import parse_ranks, token_bytes
from tablecheck.llm.texts import stored, struct_of, text_slices
from tablecheck.operators.joins import join_lookup

# Pieces of a text that the byte-level tokenizer merges separately.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = "▁"
# Bytes of text aligned at once; their tokens take some 100 bytes of memory for each.
ALIGNED_BYTES = 1 << 18
ALIGNMENT = ("struct<a: array<int>, b: array<int>, a_sizes: array<int>, b_sizes: array<int>, "
             "links: array<struct<a: int, b: int, times: int>>, digest: string>")


def nearest_cuts(ends_a: np.ndarray, ends_b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval of A tokens, from ``low`` to before ``high``, the token nearest its middle that ends
    where a B token ends, or -1."""
    middle, cuts = (low + high) // 2, np.full(len(low), -1)
    waiting, reach = np.arange(len(low)), 0
    while len(waiting):
        centre = middle[waiting]
        first = np.maximum(low[waiting], centre - reach)
        count = np.minimum(high[waiting], centre + reach + 1) - first
        begins = np.cumsum(count) - count
        tokens = np.arange(count.sum()) + np.repeat(first - begins, count)
        ends = ends_a[tokens]
        away = tokens - np.repeat(centre, count)
        away = np.where(ends_b[np.searchsorted(ends_b, ends)] == ends, 2 * np.abs(away) + (away > 0), np.iinfo(np.int64).max)
        nearest = np.minimum.reduceat(away, begins)
        hit = nearest < np.iinfo(np.int64).max
        cuts[waiting[hit]] = centre[hit] + np.where(nearest[hit] & 1, nearest[hit] >> 1, -(nearest[hit] >> 1))
        waiting = waiting[~hit & (count < (high - low)[waiting])]
        reach = 2 * reach + 1
    return cuts


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The A tokens that end where a B token ends, ascending. ``last`` counts the A tokens up to the end
    of each text, where a B token ends as well."""
    before = np.r_[0, last[:-1]]
    low, high = before[last > before], last[last > before] - 1
    found = [high]
    while len(low):
        low, high = low[high > low], high[high > low]
        cuts = nearest_cuts(ends_a, ends_b, low, high)
        low, high, cuts = low[cuts >= 0], high[cuts >= 0], cuts[cuts >= 0]
        found.append(cuts)
        low, high = np.stack([low, cuts + 1], axis=1).ravel(), np.stack([cuts, high], axis=1).ravel()
    return np.sort(np.concatenate(found))


@functools.cache
def written_ids(bits: int) -> tuple[list[str], int]:
    """All ids of so many bits with a comma after them, then with a bar, then with a semicolon; and their number."""
    return [f"{i}{sign}" for sign in ",|;" for i in range(1 << bits)], 1 << bits


def written_groups(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
    """The groups of a text, as in ``5,6|7;8|9,10``: ids of A, a bar, ids of B, groups parted by semicolons."""
    if not len(a):
        return ""
    a_last, b_last = np.cumsum(a_sizes) - 1, np.cumsum(b_sizes) - 1
    # A token comes after all B tokens of the groups before its own; a B token after all A tokens up to its group's end.
    a_at = np.arange(len(a)) + np.repeat(b_last + 1 - b_sizes, a_sizes)
    b_at = np.arange(len(b)) + np.repeat(a_last + 1, b_sizes)
    written, signs = written_ids(int(max(a.max(), b.max())).bit_length())
    parts = np.empty(len(a) + len(b), np.int64)
    parts[a_at], parts[b_at] = a, b
    parts[a_at[a_last]] += signs
    parts[b_at[b_last]] += 2 * signs
    return "".join(map(written.__getitem__, parts.tolist()))[:-1]


def linked_ids(each: Sequence[tuple[np.ndarray, ...]]) -> pa.ListArray:
    """For each alignment the pairs of ids that end together, and how often they do."""
    found = [np.unique(a[np.cumsum(a_sizes) - 1].astype(np.int64) << 32 | b[np.cumsum(b_sizes) - 1], return_counts=True) for a, b, a_sizes, b_sizes in each]
    pairs, times = (np.concatenate(part) for part in zip(*found, strict=True))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(p) for p, _ in found)]), pa.int32()), struct_of(
        a=pa.array(pairs >> 32, pa.int32()), b=pa.array(pairs & 0xFFFFFFFF, pa.int32()), times=pa.array(times, pa.int32())))


class TokenPair:
    """A byte-level tokenizer (A) given by its ranks, and one of pieces (B)."""

    def __init__(self, rank_file: bytes, piece_model: bytes) -> None:
        self.a = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=parse_ranks(rank_file), special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.b_bytes = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(at) else piece.replace(SPACE, " ").encode()
                        for at, piece in enumerate(self.b.id_to_piece(list(range(len(self.b)))))]
        self.a_size, self.b_size = (np.array([len(t) for t in table]) for table in (token_bytes(rank_file), self.b_bytes))

    def encode(self, texts: Sequence[str]) -> list[tuple[list[int], list[int]]]:
        """The ids of a space and each text; none where either tokenizer changes the text."""
        found = []
        for text, b in zip(texts, self.b.encode(list(texts), num_threads=1), strict=True):
            spaced = f" {text}"
            a, data = self.a.encode_ordinary(spaced), spaced.encode()
            # Byte-level tokens always spell the text.
            found.append((a, b) if text and b"".join(map(self.b_bytes.__getitem__, b)) == data else ([], []))
        return found

    def align(self, texts: Sequence[str]) -> pa.StructArray:
        ids, last, ends = [], [], []
        for found, size in zip(zip(*self.encode(texts), strict=True), (self.a_size, self.b_size), strict=True):
            last.append(np.cumsum([len(f) for f in found]))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32, last[-1][-1]))
            ends.append(np.cumsum(size[ids[-1]]))
        cuts = common_ends(*ends, last[0])
        sizes = [np.diff(cut, prepend=-1).astype(np.int32) for cut in (cuts, np.searchsorted(ends[1], ends[0][cuts]))]
        groups = np.searchsorted(cuts, last[0])
        columns = [(tokens, borders) for tokens, borders in zip(ids, last, strict=True)] + [(size, groups) for size in sizes]
        lists = [pa.ListArray.from_arrays(pa.array(np.r_[0, borders], pa.int32()), pa.array(values)) for values, borders in columns]
        each = list(zip(*(np.split(values, borders[:-1]) for values, borders in columns), strict=True))
        return struct_of(**dict(zip(("a", "b", "a_sizes", "b_sizes"), lists, strict=True)), links=linked_ids(each),
                         digest=pa.array([hashlib.sha256(written_groups(*found).encode()).hexdigest() if len(found[0]) else "" for found in each], pa.string()))


@functools.lru_cache(maxsize=1)
def token_pair(rank_file: bytes, piece_model: bytes) -> TokenPair:
    """One pair per worker, kept between tasks."""
    return TokenPair(rank_file, piece_model)


def with_alignment(docs: DataFrame, rank_file: bytes, piece_model: bytes, text: str = "text", name: str = "alignment") -> DataFrame:
    """``docs`` with a struct: the token ids ``a`` and ``b`` that the two tokenizers give for a space and the text, how many
    of each are in each group (``a_sizes``, ``b_sizes``), the pairs of ids that end together (``links``), and the
    SHA-256 ``digest`` of the written groups, empty without tokens. Groups are as small as common ends allow.

    Without tokens are texts that are null or empty, and those that a tokenizer changes, so that its
    tokens don't spell them. A column called ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((rank_file, piece_model))

    @F.arrow_udf(ALIGNMENT)
    def align(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair = token_pair(*shared.value)
        for texts in text_slices(columns, binary=False, size=ALIGNED_BYTES):
            yield pair.align(texts)

    return docs.withColumn(name, align.asNondeterministic()(F.col(text)))


def with_link_strengths(aligned: DataFrame) -> DataFrame:
    """``aligned`` with its ``links`` (those of an alignment) replaced by two numbers: ``count_sum`` adds up how often the pair
    of each link is linked in all texts, and ``n_best`` counts the links whose pair is the most frequent of its B id.

    The rows are stored once and read from there, so they should hold few other columns.
    """
    rows = stored(aligned.select(F.monotonically_increasing_id().alias("_row"), "*"), "aligned-texts")
    links = rows.select("_row", F.inline("links"))
    counts = stored(links.groupBy("a", "b").agg(F.sum("times").alias("_count")), "linked-ids")
    most = counts.groupBy("b").agg(F.max("_count").alias("_most"))
    counts = counts.join(most, "b").select("a", "b", "_count", (F.col("_count") == F.col("_most")).alias("_best"))
    sums = (join_lookup(links, counts, ["a", "b"]).groupBy("_row")
            .agg(F.sum(F.when(F.col("_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("_count")).alias("count_sum")))
    return (rows.drop("links").join(sums, "_row", "left").drop("_row")
            .withColumns({name: F.coalesce(name, F.lit(0)) for name in ("n_best", "count_sum")}))
