"""Token counts of whole documents, huge ones by overlapping chunks.

A document of ordinary length is encoded at once. A huge one is cut into chunks that
overlap; each chunk is encoded on its own with the offsets of its words, and two
neighbours are spliced at an offset where both begin a word after white space. From such
an offset on, both encodings are the same, because no token spans white space and what
follows does not depend on what came before. When an overlap holds no common
offset (one word fills it), the overlap is widened until it does. Words as long as a chunk
are counted apart, so no overlap has to grow beyond one.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.texts import array_slices, struct_of
from tablecheck.llm.word_tokens import LEARNED_BYTES, WHITE, WORD, WordEncoder, word_encoder

# Characters of a chunk, and of the overlap of two chunks before it is widened.
CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256

# Offsets of a chunk's words, and the tokens of each.
Encoded = tuple[np.ndarray, np.ndarray]


def encode_chunk(encoder: WordEncoder, text: str, start: int, end: int) -> Encoded:
    """Offsets in ``text`` of the words of ``text[start:end]``, and the tokens of each."""
    found = [(m.start(), m.group()) for m in WORD.finditer(text, start, end)]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    offsets, words = zip(*found, strict=True)
    return np.array(offsets), encoder.count_words(pa.array(words, pa.string()))


def common_start(text: str, left: Encoded, right: Encoded) -> int | None:
    """The last offset at which both chunks begin a word that follows white space, leaving out
    the left chunk's last word, which its end may have cut."""
    shared = np.intersect1d(left[0][:-1], right[0], assume_unique=True)
    return next((int(at) for at in shared[::-1] if WORD.match(text[at - 1]) is None), None)


def count_by_chunks(text: str, encode: Callable[[int, int], Encoded], chunk: int = CHUNK_CHARS,
                    overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``; ``encode(start, end)`` encodes one chunk of it."""
    total, counted, start, end = 0, 0, 0, min(chunk, len(text))
    left = encode(start, end)
    while end < len(text):
        shared, width = None, overlap
        while shared is None:
            right_start, right_end = max(start, end - width), min(len(text), end + chunk)
            right = encode(right_start, right_end)
            shared = common_start(text, left, right)
            if shared is None and right_start == start:
                break
            width *= 2
        if shared is not None:
            total += int(left[1][(left[0] >= counted) & (left[0] < shared)].sum())
            counted = shared
        # Without a common offset in the whole left chunk, the right one has come to include it.
        left, start, end = right, right_start, right_end
    return total + int(left[1][left[0] >= counted].sum())


@functools.cache
def long_words(length: int) -> re.Pattern:
    return re.compile(f"(?<![^{WHITE}])[^{WHITE}]{{{length},}}")


def count_huge(encoder: WordEncoder, text: str, chunk: int, overlap: int) -> int:
    """Tokens of a text of any length, in time that grows with the length only."""
    total, done = 0, 0
    for long in long_words(chunk).finditer(text):
        before = text[done:long.start()]
        total += count_by_chunks(before, functools.partial(encode_chunk, encoder, before), chunk, overlap) + encoder.count_long(long.group())
        done = long.end()
    rest = text[done:]
    return total + count_by_chunks(rest, functools.partial(encode_chunk, encoder, rest), chunk, overlap)


def with_token_counts(docs: DataFrame, definition: str, text: str = "text", chunk: int = CHUNK_CHARS,
                      overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` with a struct ``tokens`` (n_bytes, n_tokens) for the tokenizer whose JSON
    definition is given. Null and empty texts have 0 of both; a repeated row counts again."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("struct<n_bytes: bigint, n_tokens: bigint>")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(shared.value)
        for texts in array_slices(columns, LEARNED_BYTES):
            texts = texts.fill_null("")
            huge = pc.greater(pc.utf8_length(texts), chunk)
            counts = encoder.count_words(pc.if_else(huge, "", texts))
            for at in np.flatnonzero(huge.to_numpy(zero_copy_only=False)):
                counts[at] = count_huge(encoder, texts[int(at)].as_py(), chunk, overlap)
            yield struct_of(n_bytes=pc.binary_length(texts).cast(pa.int64()), n_tokens=pa.array(counts, pa.int64()))

    return docs.withColumn("tokens", count.asNondeterministic()(F.col(text)))
