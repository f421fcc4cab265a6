"""Removal of passages that an earlier document already has, with families of suffix arrays.

Only repeats of at least ``width`` bytes count, so a suffix is cut to its first ``width`` bytes.

* Keys. The smallest hashed 16-byte string inside a suffix is its key. Equal suffixes have equal
  keys, and neighbouring suffixes mostly share one. First only keys are exchanged, one for some 17
  bytes of text, to find those that several documents hold. All other suffixes can't repeat.
* Stretches. The rest of the text is dealt to shards by key, in stretches of suffixes with one key. A
  stretch that several documents of a task hold is sent once, for the document with the smallest id.
* Suffix arrays. In each shard a batch of stretches becomes a sorted array of suffixes.
* Levels. A new array is merged with the levels that are no larger than itself; each merge scans both
  sorted arrays side by side. Of equal suffixes only those of the smallest document stay, the others
  are reported. Every suffix therefore takes part in few merges, however many batches arrive.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.texts import SLICE_BYTES, stored, struct_of, text_slices
from tablecheck.operators.numbering import number_by_key

MIX = np.uint64(0x9E3779B97F4A7C15)
GRAM = 16
KEY_BYTES = 6
# Shards for each shuffle partition: a sorted suffix takes over 60 bytes of memory.
SHARDS = 4
# The stretches are compared in so many rounds, each for its part of the keys: only those of one round are on disk.
ROUNDS = 2
# Bytes of text whose stretches a task gathers before it sends them to the shards.
GATHERED_BYTES = 8 << 20
NO_SPANS = np.zeros((3, 0), np.int64)


class Suffixes(NamedTuple):
    """Suffixes in ascending order, each with its document and its offset there."""

    texts: np.ndarray
    docs: np.ndarray
    starts: np.ndarray


def suffix_keys(data: bytes, width: int) -> np.ndarray:
    """The key of the ``width`` bytes from each position on."""
    padded = np.frombuffer(data + bytes(width + GRAM), np.uint8)
    eight = [np.ndarray((len(data) + width - GRAM,), "<u8", padded, at, (1,)) for at in (0, GRAM - 8)]
    least = eight[0] * MIX
    least ^= least >> np.uint64(32)
    least += eight[1]
    least *= MIX
    least ^= least >> np.uint64(29)
    span, wanted = 1, width - GRAM + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    # The smallest of many are all small, but shards need even keys.
    least ^= least >> np.uint64(32)
    return (least * MIX >> np.uint64(64 - 8 * KEY_BYTES)).astype(np.int64)


def stretches(texts: Sequence[bytes], width: int) -> np.ndarray:
    """The longest stretches of suffixes with one key: key, text number, offset in it, number of suffixes."""
    sizes = np.array([len(t) for t in texts], np.int64)
    begins, whole = np.cumsum(sizes) - sizes, np.maximum(sizes - width + 1, 0)
    at = np.arange(whole.sum()) + np.repeat(begins - np.cumsum(whole) + whole, whole)
    if not len(at):
        return np.zeros((4, 0), np.int64)
    keys = suffix_keys(b"".join(texts), width)[at]
    new = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (np.diff(at) != 1)])
    number = np.searchsorted(begins + whole, at[new], "right")
    return np.stack([keys[new], number, at[new] - begins[number], np.diff(np.r_[new, len(at)])])


def pack(numbers: np.ndarray) -> bytes:
    """Rows of integers that change little from one column to the next, compressed."""
    steps = np.diff(numbers, axis=1, prepend=0)
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(len(numbers), -1, 8).transpose(0, 2, 1)).tobytes())


def unpack(data: bytes, rows: int) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(rows, 8, -1).transpose(0, 2, 1)
    return np.cumsum(np.ascontiguousarray(steps).reshape(rows, -1).view(np.int64), axis=1)


def short(keys: np.ndarray) -> bytes:
    return keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def full(keys: bytes) -> np.ndarray:
    held = np.zeros((len(keys) // KEY_BYTES, 8), np.uint8)
    held[:, :KEY_BYTES] = np.frombuffer(keys, np.uint8).reshape(-1, KEY_BYTES)
    return held.view(np.int64).ravel()


def joined_spans(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """(document, start, end) of the spans, those of a document that touch or overlap as one."""
    if not len(docs):
        return NO_SPANS
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], ends[order]
    own = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
    # Ends reached so far, document by document: each is lifted above all ends of the one before.
    lift = np.repeat(np.arange(len(own)), np.diff(np.r_[own, len(docs)])) * (int(ends.max()) + 1)
    reached = np.maximum.accumulate(ends + lift)
    new = np.flatnonzero(np.r_[True, starts[1:] + lift[1:] > reached[:-1]])
    return np.stack([docs[new], starts[new], (reached - lift)[np.r_[new[1:], len(docs)] - 1]])


def settle(suffixes: Suffixes, width: int) -> tuple[Suffixes, np.ndarray]:
    """The suffixes in order, of equal ones those of the smallest document only, and the spans that
    the others cover."""
    order = np.argsort(suffixes.texts, kind="stable")  # scans sorted runs side by side
    texts, docs, starts = (column[order] for column in suffixes)
    first = np.flatnonzero(np.r_[True, texts[1:] != texts[:-1]])
    late = docs > np.repeat(np.minimum.reduceat(docs, first), np.diff(np.r_[first, len(docs)]))
    return Suffixes(texts[~late], docs[~late], starts[~late]), joined_spans(docs[late], starts[late], starts[late] + width)


class SuffixLevels:
    """A logarithmic family of suffix arrays: each level is larger than the next."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.levels: list[Suffixes] = []

    def add(self, batch: Suffixes) -> Iterator[np.ndarray]:
        """Takes in a batch in any order and yields the spans found to repeat a smaller document."""
        level, covered = settle(batch, self.width)
        yield covered
        while self.levels and len(self.levels[-1].docs) <= len(level.docs):
            level, covered = self._merge(self.levels.pop(), level)
            yield covered
        self.levels.append(level)

    def close(self) -> Iterator[np.ndarray]:
        """Merges all levels, so that each suffix has met every other."""
        while len(self.levels) > 1:
            level, covered = self._merge(self.levels.pop(), self.levels.pop())
            self.levels.append(level)
            yield covered

    def _merge(self, one: Suffixes, other: Suffixes) -> tuple[Suffixes, np.ndarray]:
        return settle(Suffixes(*map(np.concatenate, zip(one, other, strict=True))), self.width)


def cut_long(texts: Sequence[bytes], width: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(text number, offset, part of the text) in lists of bounded size. The parts of a long text overlap, so
    each suffix is whole in one of them."""
    held, size = [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) - width + 1, SLICE_BYTES):
            held.append((number, at, text[at:at + SLICE_BYTES + width - 1]))
            size += len(held[-1][2])
            if size >= SLICE_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def parts_of(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value of the first row, which ascends, and the columns that have it."""
    borders = np.flatnonzero(np.r_[rows.shape[1] > 0, rows[0, 1:] != rows[0, :-1]])
    for a, b in zip(borders, np.r_[borders, rows.shape[1]][1:], strict=True):
        yield int(rows[0, a]), rows[:, a:b]


class Gathered:
    """Stretches of many documents, each repeated one only for the smallest document that holds it."""

    def __init__(self, width: int) -> None:
        self.width, self.bytes = width, 0
        self.numbers: dict[bytes, int] = {}
        self.found: list[np.ndarray] = []

    def add(self, docs: np.ndarray, offsets: np.ndarray, texts: Sequence[bytes], wanted: np.ndarray) -> None:
        """Adds the stretches with a wanted key of some texts, given each text's document and its offset there."""
        found = stretches(texts, self.width)
        key, text, at, count = found[:, np.isin(found[0], wanted)]
        numbers = self.numbers
        number = np.fromiter((numbers.setdefault(texts[t][a:b], len(numbers)) for t, a, b in
                              zip(text.tolist(), at.tolist(), (at + count + self.width - 1).tolist(), strict=True)), np.int64, len(key))
        self.found.append(np.stack([key, number, docs[text], at + offsets[text], count]))
        self.bytes += int(count.sum()) + len(count) * self.width

    def by_shard(self, shards: int) -> Iterator[tuple[int, bytes | None, bytes | None, bytes | None]]:
        """(shard, packed stretches, their texts, packed spans that repeat a smaller document)."""
        key, number, doc, at, count = np.concatenate(self.found, axis=1)
        least = np.full(len(self.numbers), np.iinfo(np.int64).max)
        np.minimum.at(least, number, doc)
        late = doc > least[number]
        covered = joined_spans(doc[late], at[late], at[late] + count[late] + self.width - 1)
        parts = list(self.numbers)
        rows = np.stack([key % shards, number, doc, at, count])[:, ~late]
        rows = rows[:, np.lexsort((rows[3], rows[2], rows[0]))]
        for shard, (_, number, *places) in parts_of(rows):
            yield shard, pack(np.stack(places)), zstandard.compress(b"".join(map(parts.__getitem__, number.tolist()))), None
        if covered.size:
            yield int(covered[0, 0]) % shards, None, None, pack(covered)


def shared_keys(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The keys found in several documents, ascending."""
    order = np.argsort(keys)
    keys, docs = keys[order], docs[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    if not len(first):
        return keys
    return keys[first[np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)]]


def suffixes_of(places: np.ndarray, texts: bytes, width: int) -> Suffixes:
    """All suffixes of the stretches, in no order."""
    doc, at, count = places
    begins = np.cumsum(count + width - 1) - (count + width - 1)
    inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    every = np.ndarray((len(texts) - width + 1,), f"S{width}", texts, 0, (1,))
    return Suffixes(every[np.repeat(begins, count) + inner], np.repeat(doc, count), np.repeat(at, count) + inner)


def keys_in_common(docs: DataFrame, width: int, shards: int) -> DataFrame:
    """The documents (doc_id, text) that hold a key which another holds as well, with those ``keys``, one row for
    each ``round`` in which some are compared.

    A key that several documents of a task hold is known at once, and sent on for one of them only, so
    the most frequent keys weigh no more than others."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            doc, key = np.concatenate(found, axis=1)
            known = np.isin(key, shared_keys(key, doc))
            _, first = np.unique(key, return_index=True)
            rows = [(int(doc[0]) % shards, True, pack(doc[None, known]), short(key[known]))] if known.any() else []
            some = np.stack([key[first] % shards, doc[first], key[first]])
            rows += [(shard, False, pack(part[1:2]), short(part[2].copy())) for shard, part in parts_of(some[:, np.lexsort((some[1], some[0]))])]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows, strict=True)) or [()] * 4, (pa.int32(), pa.bool_(), pa.binary(), pa.binary()), strict=True)],
                                              ["shard", "known", "docs", "keys"])

        found, size = [], 0
        for batch in batches:
            ids, before = batch.column("doc_id").to_numpy(), 0
            for texts in text_slices([batch.column("text")]):
                own, before = ids[before:before + len(texts)], before + len(texts)
                for part in cut_long(texts, width):
                    number, _, data = zip(*part, strict=True)
                    key, text, _, _ = stretches(data, width)
                    found.append(np.stack([own[list(number)][text], key]))
                    size += sum(map(len, data))
                    if size >= GATHERED_BYTES:
                        yield sent()
                        found, size = [], 0
        if found:
            yield sent()

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(doc: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(key)], ["doc_id", "key"])

        waiting = []
        for batch in batches:
            for known, docs, keys in zip(*(batch.column(c).to_pylist() for c in ("known", "docs", "keys")), strict=True):
                if known:
                    yield rows(unpack(docs, 1)[0], full(keys))
                else:
                    waiting.append(np.stack([unpack(docs, 1)[0], full(keys)]))
        if waiting:
            doc, key = np.concatenate(waiting, axis=1)
            waiting.clear()
            several = np.isin(key, shared_keys(key, doc))
            yield rows(doc[several], key[several])

    return (docs.mapInArrow(post, "shard int, known boolean, docs binary, keys binary").repartitionById(shards, "shard")
            .select("known", "docs", "keys").mapInArrow(share, "doc_id bigint, key bigint")
            .groupBy("doc_id", F.pmod(F.shiftright("key", 8 * KEY_BYTES - 8), F.lit(ROUNDS)).alias("round"))
            .agg(F.collect_list("key").alias("keys")))


def packed_text(text: str) -> Column:
    """The text in UTF-8, compressed."""

    @F.arrow_udf("binary")
    def compress(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(columns):
            yield pa.array(map(zstandard.compress, texts), pa.binary())

    return compress(text)


def unpacked_texts(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a packed column in bounded lists, and how many came before."""
    held, size, before = [], 0, 0
    for packed in column:
        held.append(zstandard.decompress(packed.as_py()))
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield before, held
            held, size, before = [], 0, before + len(held)
    if held:
        yield before, held


def repeated_spans(docs: DataFrame, keys: DataFrame, width: int, shards: int) -> DataFrame:
    """For each document of ``docs`` (doc_id, packed) that holds ``width`` bytes, with one of its ``keys``, which also
    start in a document with a smaller id: doc_id and ``spans``, an array of (start, end) in bytes, in no order."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(gathered: Gathered) -> pa.RecordBatch:
            columns = list(zip(*gathered.by_shard(shards), strict=True)) or [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                              ["shard", "places", "texts", "covered"])

        gathered = Gathered(width)
        for batch in batches:
            ids, keys = batch.column("doc_id").to_numpy(), batch.column("keys")
            for before, texts in unpacked_texts(batch.column("packed")):
                own = ids[before:before + len(texts)]
                wanted = np.unique(keys.slice(before, len(texts)).flatten().to_numpy())
                for part in cut_long(texts, width):
                    number, at, data = zip(*part, strict=True)
                    gathered.add(own[list(number)], np.array(at), data, wanted)
                    if gathered.bytes >= GATHERED_BYTES:
                        yield sent(gathered)
                        gathered = Gathered(width)
        if gathered.found:
            yield sent(gathered)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(found: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["doc_id", "start", "end"])

        family = SuffixLevels(width)
        for batch in batches:
            for places, texts, covered in zip(*(batch.column(c).to_pylist() for c in ("places", "texts", "covered")), strict=True):
                if covered is not None:
                    yield spans(unpack(covered, 3))
                else:
                    yield from map(spans, family.add(suffixes_of(unpack(places, 3), zstandard.decompress(texts), width)))
        yield from map(spans, family.close())

    return (docs.join(keys, "doc_id").mapInArrow(deal, "shard int, places binary, texts binary, covered binary")
            .repartitionById(shards, "shard").select("places", "texts", "covered")
            .mapInArrow(compare, "doc_id bigint, start bigint, end bigint")
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def without_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """``docs`` (doc_id, text, any other columns) with a struct ``repeats``: n_bytes of the text in UTF-8, the removed
    ``spans`` (start, end) in ascending order, and ``kept``, the bytes that remain.

    A byte is removed when a string of ``width`` bytes around it also starts in a document with a smaller
    id; texts are judged as given, not as cut. Null texts count as empty. Rows that repeat an id, or
    have none, are documents of their own: they follow each other in the order of their columns, so the
    first of several equal rows stays whole. A column named ``repeats`` is replaced.
    """
    rows, key = docs.drop("repeats"), "doc_id"
    names = rows.columns
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not rows.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        rows, key = number_by_key(rows, "doc_id", name="_document"), "_document"
    keys = stored(keys_in_common(rows.select(F.col(key).alias("doc_id"), "text"), width, partitions), "keys-in-common")
    packed = rows.select(F.col(key).alias("doc_id"), packed_text("text").alias("packed")).repartition(partitions, "doc_id")
    rounds = [stored(repeated_spans(packed, keys.where(F.col("round") == at).select("doc_id", "keys"), width, partitions * SHARDS // ROUNDS),
                     f"repeated-spans-{at}") for at in range(ROUNDS)]
    spans = functools.reduce(DataFrame.unionByName, rounds).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))

    @F.arrow_udf("struct<n_bytes: bigint, spans: array<struct<start: bigint, end: bigint>>, kept: binary>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, found in columns:
            before = 0
            for texts in text_slices([column]):
                part, before = found.slice(before, len(texts)), before + len(texts)
                flat, counts = part.flatten(), part.value_lengths().fill_null(0).to_numpy()
                number = np.repeat(np.arange(len(texts)), counts)
                number, start, end = joined_spans(number, *(flat.field(at).to_numpy() for at in (0, 1)))
                borders = np.searchsorted(number, np.arange(len(texts) + 1))
                kept = [b"".join(t[a:b] for a, b in zip([0, *end[i:j]], [*start[i:j], len(t)], strict=True))
                        for t, i, j in zip(texts, borders[:-1], borders[1:], strict=True)]
                yield struct_of(n_bytes=pa.array([len(t) for t in texts], pa.int64()),
                                spans=pa.ListArray.from_arrays(pa.array(borders, pa.int32()), struct_of(start=pa.array(start), end=pa.array(end))),
                                kept=pa.array(kept, pa.binary()))

    return (rows.join(spans.withColumnRenamed("doc_id", "_repeated"), F.col(key) == F.col("_repeated"), "left")
            .select(*names, cut.asNondeterministic()("text", "spans").alias("repeats")))
