"""Memory of encoded pieces of text, in front of tokenizers that encode each piece on its own.

Each distinct piece is encoded once and later looked up, which is what makes encoding a corpus
affordable. Equal pieces of one call are brought together first, so each is looked up once a call.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

# Encodes pieces: all ids one after the other, and how many each piece has.
Learn = Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]]


def gathered(ids: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``ids`` that begin at ``first``, one after the other."""
    ends = np.cumsum(lengths)
    return ids[np.repeat(first - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def put_back(ids: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and lengths of pieces that were encoded in ``order``, as the pieces stood before."""
    place = np.argsort(order)
    return gathered(ids, (np.cumsum(lengths) - lengths)[place], lengths[place]), lengths[place]


class _Numbers(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number


class PieceMemory:
    def __init__(self, learn: Learn, most: int) -> None:
        """Starts afresh when it holds more than ``most`` pieces."""
        self.learn, self.most = learn, most
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.zeros(0, np.int32)
        self.first = np.zeros(1, np.int64)

    def look_up(self, pieces: pa.Array) -> np.ndarray:
        """The number of each piece."""
        if len(self.numbers) > self.most:
            self.forget()
        found = pieces.dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))
        if self.numbers.new:
            new, self.numbers.new = self.numbers.new, []
            ids, lengths = self.learn(new)
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(lengths, dtype=np.int64)])
        return numbers[found.indices.to_numpy()]

    def lengths(self, pieces: pa.Array) -> np.ndarray:
        """How many ids each piece has."""
        numbers = self.look_up(pieces)
        return self.first[numbers + 1] - self.first[numbers]

    def encode(self, pieces: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each text has; ``counts`` says
        how many of the pieces belong to each text."""
        numbers = self.look_up(pieces)
        first, lengths = self.first[numbers], self.first[numbers + 1] - self.first[numbers]
        return gathered(self.ids, first, lengths), summed(lengths, counts)


def summed(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive groups of so many ``lengths``."""
    return np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])])
