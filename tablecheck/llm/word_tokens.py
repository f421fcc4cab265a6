"""Word-level memory in front of a tokenizer whose tokens never span white space.

The tokenizer drops white space before it looks for tokens, ignores case, and begins a new token
wherever letters, digits and signs meet. A text's tokens are therefore those of its units, one
after the other, a unit being such a run in lower case. Each distinct unit is encoded once per
worker and later looked up, which is what makes encoding a corpus affordable.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tablecheck.llm.piece_memory import PieceMemory, put_back, summed

# White space as the tokenizer's normaliser sees it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[^{WHITE}]+")
# A lone control character is a token of its own; it marks where one word ends and the next begins.
MARK = "\x00"
# Words remembered by one worker (about 150 bytes each) before it starts afresh, and the longest of them.
MAX_WORDS = 1_000_000
MAX_LENGTH = 1_000
# Bytes of text looked up at once. Words are looked up once in each, so this shouldn't be small.
LEARNED_BYTES = 1 << 22
# Inside a word, a sign that follows a letter or digit always begins a token. Left out are signs that may
# belong to a contraction or to a special token.
CUT = re.compile(r"""(?<=[A-Za-z0-9])(?=[!"#$%&()*+,./:;=?@\[\]^_{}~-])""")
# Words that the normaliser leaves as they are and that hold nothing but letters.
PLAIN = re.compile("[a-zß-öø-ÿ]+")

# Kinds of bytes. OTHER bytes stay with their neighbours: they may be part of any character, or of a special token.
BLANK, LETTER, DIGIT, SIGN, QUOTE, OTHER = range(6)
KINDS = np.full(256, OTHER, np.uint8)
for _kind, _bytes in ((BLANK, b"\t\n\v\f\r "), (LETTER, bytes([*range(65, 91), *range(97, 123)])), (DIGIT, b"0123456789"),
                      (SIGN, b"""!"#$%&()*+,-./:;<=>?@[\\]^_`{}~"""), (QUOTE, b"'")):
    KINDS[list(_bytes)] = _kind
# Whether a unit begins between two bytes of these kinds. After a quote, letters may belong to a contraction.
BEGINS = np.zeros((8, 8), bool)
BEGINS[BLANK, LETTER:OTHER + 1] = True
for _left, _right in ((LETTER, DIGIT), (LETTER, SIGN), (LETTER, QUOTE), (DIGIT, LETTER), (DIGIT, SIGN), (DIGIT, QUOTE), (SIGN, LETTER), (SIGN, DIGIT)):
    BEGINS[_left, _right] = True
# Lead byte of the accented letters up to U+00FF, and the last bytes of the two signs among them.
ACCENTED, TIMES, DIVIDED = 0xC3, 0x97, 0xB7
# Lead byte of the first characters that may combine with the letter before them.
COMBINING = 0xCC


def text_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The units of all texts one after the other, and how many each text has."""
    texts = texts.fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    kinds = KINDS[data]
    accented = np.flatnonzero(data[:-1] == ACCENTED)
    accented = accented[(data[accented + 1] != TIMES) & (data[accented + 1] != DIVIDED)]
    kinds[accented] = kinds[accented + 1] = LETTER
    begins = np.ones(len(data), bool)
    begins[1:] = BEGINS.ravel()[kinds[:-1] << 3 | kinds[1:]]
    begins[ends[:-1][ends[:-1] < len(data)]] = True
    if b"<|" not in data.tobytes():  # special tokens depend on case
        capital = (data >= 65) & (data <= 90)
        capital[:-1] &= data[1:] < COMBINING
        data = data | capital.view(np.uint8) << 5
    held = kinds != BLANK
    begins &= held
    kept = data[held]
    first = np.append(np.flatnonzero(begins[held]), len(kept)).astype(np.int32)
    units = pa.Array.from_buffers(pa.string(), len(first) - 1, [None, pa.py_buffer(first), pa.py_buffer(kept)])
    before = np.concatenate([[0], np.cumsum(begins)])
    return units, np.diff(before[ends])


class WordEncoder(PieceMemory):
    """Encodes texts as the tokenizer does, without special tokens added around them."""

    def __init__(self, definition: str, max_words: int = MAX_WORDS) -> None:
        super().__init__(self.encode_words, max_words)
        self.tokenizer, self.plain = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        for tokenizer in (self.tokenizer, self.plain):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        # Plain words need neither the normaliser nor the search for contractions.
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(" ", "removed"),
                                                            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        # Whether a token is the last one of a word.
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix := self.tokenizer.model.end_of_word_suffix:
            self.closes[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def count_words(self, words: pa.Array) -> np.ndarray:
        """Tokens of each word (or text)."""
        units, counts = text_units(words)
        return summed(self.lengths(units), counts)

    def count_long(self, word: str) -> int:
        """Tokens of a very long word. Only its short parts are remembered; each part without a cut is encoded in
        one call, as no token boundary in it is certain."""
        parts = CUT.split(word)
        long = [part for part in parts if len(part) > MAX_LENGTH]
        return (int(self.count_words(pa.array([part for part in parts if len(part) <= MAX_LENGTH], pa.string())).sum())
                + sum(len(self.tokenizer.encode_batch_fast([part], add_special_tokens=False)[0].ids) for part in long))

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and how many each has. A few hundred are joined per call, plain ones by spaces,
        others by marks."""
        found, lengths = [], []
        plain = np.fromiter((PLAIN.fullmatch(word) is not None for word in words), bool, len(words)) & self.closes.any()
        order = np.argsort(plain, kind="stable")
        others = len(words) - int(plain.sum())
        for start in range(0, others, 256):
            part = [words[i] for i in order[start:min(others, start + 256)].tolist()]
            if any(MARK in word for word in part):
                each = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
                found.append(np.fromiter(chain.from_iterable(each), np.int32))
                lengths.append(np.array([len(ids) for ids in each], np.int64))
                continue
            ids = np.array(self.tokenizer.encode_batch_fast([f" {MARK} ".join(part)], add_special_tokens=False)[0].ids, np.int32)
            marks = np.flatnonzero(ids == self.mark)
            lengths.append(np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1)
            found.append(ids[ids != self.mark])
        for start in range(others, len(words), 256):
            part = [words[i] for i in order[start:start + 256].tolist()]
            ids = np.array(self.plain.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, np.int32)
            lengths.append(np.diff(np.flatnonzero(self.closes[ids]), prepend=-1))
            found.append(ids)
        return put_back(np.concatenate(found), np.concatenate(lengths), order)


@functools.lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker and tokenizer, kept between tasks."""
    return WordEncoder(definition)
