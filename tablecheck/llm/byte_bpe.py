"""Byte-level BPE by replaying the merges over many distinct pieces at once.

Texts are cut into pieces by the split pattern. Short pieces not met before are the rows of a
table of tokens, in which each step merges one pair in every row. Long ones are laid out side
by side, and an index lists, for every merge rank, the positions where its pair of tokens
stands. The ranks are applied in order, each at all its positions; a merge changes only
the two pairs next to it, which are entered in the index under their own ranks.
"""

from __future__ import annotations

import base64
import functools
import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.piece_memory import PieceMemory, put_back
from tablecheck.llm.texts import text_slices

# Pieces remembered in a task (about 200 bytes each) before it starts afresh.
MAX_PIECES = 700_000
# Bytes of text looked up at once.
LEARNED_BYTES = 1 << 20
# Pieces of at most so many bytes are merged as rows of a table, so many rows at once.
ROW_BYTES, REPLAY_ROWS = 32, 8_192
# Long pieces replayed side by side; each of their bytes takes about 100 bytes of memory meanwhile.
REPLAY_PIECES = 50_000
BORDER, GONE = -1, -2
NO_MERGE = np.iinfo(np.int32).max
SHIFT = 20


BEYOND_BMP = re.compile("[\U00010000-\U0010ffff]")


@functools.cache
def split_pattern(last: int = 0xFFFF) -> re.Pattern:
    """English contractions, letters, numbers or other signs, each run with a space before it,
    and white space (all but the last of it when a word follows). The pattern knows characters
    up to ``last``; the regex engine is several times faster without those beyond 0xFFFF."""
    ranges: dict[str, list[list[int]]] = {"L": [], "N": []}
    for code in range(last + 1):
        runs = ranges.get(unicodedata.category(chr(code))[0])
        if runs is not None:
            if runs and runs[-1][1] == code - 1:
                runs[-1][1] = code
            else:
                runs.append([code, code])
    letters, numbers = ("".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in ranges[k]) for k in "LN")
    # Spelled out, as \s would also match four control characters that are no white space here.
    white = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(f" ?[{letters}]+|'(?:[stmd]|re|ve|ll)| ?[{numbers}]+| ?[^{white}{letters}{numbers}]+"
                      f"|[{white}]+(?![^{white}])|[{white}]+")


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """The tokens of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class MergeReplay:
    def __init__(self, ranks: dict[bytes, int], max_pieces: int = MAX_PIECES) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.merges = {ranks[token[:at]] << SHIFT | ranks[token[at:]]: rank for token, rank in ranks.items()
                       for at in range(1, len(token)) if token[:at] in ranks and token[at:] in ranks}
        self.pairs = np.sort(np.fromiter(self.merges, np.int64, len(self.merges)))
        self.pair_ranks = np.array([*map(self.merges.__getitem__, self.pairs.tolist()), NO_MERGE], np.int32)
        self.first_merge = np.full((256, 256), -1, np.int64)
        for a in range(256):
            for b in range(256):
                self.first_merge[a, b] = ranks.get(bytes([a, b]), -1)
        self.memory = PieceMemory(self.learn, max_pieces)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens, or NO_MERGE."""
        wanted = left.astype(np.int64) << SHIFT | right
        at = np.searchsorted(self.pairs, wanted)
        known = self.pairs[np.minimum(at, len(self.pairs) - 1)] == wanted if len(self.pairs) else np.zeros(len(wanted), bool)
        return self.pair_ranks[np.where(known, at, len(self.pairs))]

    def replay_rows(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids and the number of each piece's, for short pieces of similar length. Each is a row of tokens;
        in every step each row merges its pair of lowest rank, the leftmost of equal ones."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        columns = np.arange(lengths.max() + 1)  # the last one stays empty
        data = np.zeros((len(pieces), len(columns)), np.uint8)
        inner = columns < lengths[:, None]
        data[inner] = np.frombuffer(b"".join(pieces), np.uint8)
        done = np.where(inner, self.of_byte[data], BORDER).astype(np.int32)
        first = self.first_merge[data[:, :-1], data[:, 1:]]
        rank = np.full(done.shape, NO_MERGE, np.int32)
        rank[:, :-1] = np.where(inner[:, 1:] & (first >= 0), first, NO_MERGE)
        token, rows = done, np.arange(len(pieces))
        while len(rows):
            at = rank.argmin(axis=1)
            now = rank[np.arange(len(rows)), at]
            going = now != NO_MERGE
            if not going.all():
                done[rows[~going]] = token[~going]
                token, rank, rows, at, now = token[going], rank[going], rows[going], at[going], now[going]
            each = np.arange(len(rows))
            following = np.minimum(columns + (columns > at[:, None]), columns[-1])
            token, rank = np.take_along_axis(token, following, 1), np.take_along_axis(rank, following, 1)
            token[each, at] = now
            rank[each, at] = self.ranks_of(now, token[each, at + 1])
            each, at, now = each[at > 0], at[at > 0], now[at > 0]
            rank[each, at - 1] = self.ranks_of(token[each, at - 1], now)
        held = done != BORDER
        return done[held], held.sum(axis=1)

    def learn(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of distinct pieces, and how many each has."""
        data = [p.encode() for p in pieces]
        size = np.fromiter(map(len, data), np.int64, len(data))
        order = np.argsort(size, kind="stable")
        short = int((size <= ROW_BYTES).sum())
        ids, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for start in range(0, short, REPLAY_ROWS):
            found, counts = self.replay_rows([data[i] for i in order[start:min(short, start + REPLAY_ROWS)]])
            ids.append(found)
            lengths.append(counts)
        for start in range(short, len(data), REPLAY_PIECES):
            each = self.replay([data[i] for i in order[start:start + REPLAY_PIECES]])
            ids.append(np.fromiter(chain.from_iterable(each), np.int32))
            lengths.append(np.fromiter(map(len, each), np.int64, len(each)))
        return put_back(np.concatenate(ids), np.concatenate(lengths), order)

    def replay(self, pieces: Sequence[bytes]) -> list[tuple[int, ...]]:
        """The ids of each piece, of any length. As in encoding a single piece, its lowest rank goes first and
        equal ranks from left to right."""
        if not pieces:
            return []
        data = np.frombuffer(b"\0".join([b"", *pieces, b""]), np.uint8)
        borders = np.cumsum([0, *(len(p) + 1 for p in pieces)])
        inner = np.ones(len(data), bool)
        inner[borders] = False
        token = np.where(inner, self.of_byte[data], BORDER).tolist()
        rank = np.where(inner[:-1] & inner[1:], self.first_merge[data[:-1], data[1:]], -1)
        at = np.flatnonzero(rank >= 0)
        at = at[np.argsort(rank[at], kind="stable")]
        found, first = np.unique(rank[at], return_index=True)
        index = {int(r): p.tolist() for r, p in zip(found, np.split(at, first[1:]), strict=True)} if len(at) else {}
        after, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))
        merges, due = self.merges, list(index)
        heapify(due)
        while due:
            now = heappop(due)
            positions = sorted(index.pop(now), reverse=True)
            while positions:
                here = positions.pop()
                left = token[here]
                if left < 0 or merges.get(left << SHIFT | token[there := after[here]]) != now:
                    continue  # changed since it was entered
                token[here], token[there] = now, GONE
                after[here] = following = after[there]
                before[following] = here
                for start, other in ((before[here], here), (here, following)):
                    if token[start] >= 0 and token[other] >= 0 and (new := merges.get(token[start] << SHIFT | token[other])) is not None:
                        if new in index:
                            index[new].append(start)
                        else:
                            index[new] = [start]
                            heappush(due, new)
                if due and due[0] < now:  # a lower rank has come up and goes first
                    if positions:
                        index[now] = positions
                        heappush(due, now)
                    break
        left = np.array(token)
        left = left[left != GONE]
        ends = np.flatnonzero(left == BORDER)
        ids = left.tolist()
        return [tuple(ids[a + 1:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def encode_all(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, without special tokens, and how many each text has."""
        pieces = [split_pattern(sys.maxunicode if BEYOND_BMP.search(text) else 0xFFFF).findall(text) for text in texts]
        return self.memory.encode(pa.array(chain.from_iterable(pieces), pa.string()), np.array([len(p) for p in pieces], np.int64))

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """The ids of each text, without special tokens."""
        ids, lengths = self.encode_all(texts)
        return [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] if len(lengths) else []

    def decode(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def token_bytes(rank_file: bytes) -> list[bytes]:
    """The bytes of each token id (unused ids: none)."""
    ranks = parse_ranks(rank_file)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


@functools.lru_cache(maxsize=2)
def merge_replay(rank_file: bytes) -> MergeReplay:
    """One encoder per worker and vocabulary, kept between tasks."""
    return MergeReplay(parse_ranks(rank_file))


def with_ids(docs: DataFrame, rank_file: bytes, text: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` as an array of int (null and empty texts: no ids)."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = merge_replay(shared.value)
        for texts in text_slices(columns, binary=False, size=LEARNED_BYTES):
            ids, lengths = encoder.encode_all(texts)
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(ids, pa.int32()))
        encoder.memory.forget()  # an idle worker should not hold memory that other work needs

    return docs.withColumn(name, encode.asNondeterministic()(F.col(text)))


def with_decoded(tokens: DataFrame, rank_file: bytes, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that the ids stand for (null ids: null)."""
    shared = tokens.sparkSession.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_bytes(shared.value)
        size = np.array([len(token) for token in tokens])
        for column in columns:
            for at in range(0, len(column), 32):
                part = column.slice(at, 32)
                flat = part.flatten().to_numpy(zero_copy_only=False)
                data = b"".join(map(tokens.__getitem__, flat.tolist()))
                lengths = np.nan_to_num(part.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                ends = np.concatenate([[0], np.cumsum(size[flat])])[np.concatenate([[0], np.cumsum(lengths)])]
                yield pa.array([data[a:b] if known else None for a, b, known in
                                zip(ends[:-1], ends[1:], part.is_valid().to_pylist(), strict=True)], pa.binary())

    return tokens.withColumn(name, decode.asNondeterministic()(F.col(ids)))
