"""Toxicity scores from a small convolutional network over words.

Every word has a hashed embedding, the sum of one for the word and one for its beginning.
Filters of several widths slide over the words, each keeps its highest response in the whole
text, and a logistic layer turns those into a score. The labelled texts are dealt to shares that are
trained side by side; after each round the weights of all shares are averaged. The cut-off is
calibrated for each language, which is recognised from the words themselves.
"""

from __future__ import annotations

import copy
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablecheck.llm.texts import stored, text_slices
from tablecheck.session import shuffles_freed

BUCKETS, SIZE, FILTERS = 1 << 15, 12, 12
WIDTHS = (1, 2, 3)
STEM_BYTES = 4
PUNCTUATION = b".,;:!?\"'()[]"
# Words of labelled texts that one task trains on between two averages.
SHARE_WORDS = 2_000_000
# In each round a share goes over all of its texts, and again until it has made so many steps.
LEAST_STEPS = 100
# Rounds before the cut-offs are set, and rounds over all texts after that.
ROUNDS, LAST_ROUNDS = 4, 1
# One labelled text in so many is new to the network when it sets the cut-offs.
CUT_OFF_TEXTS = 5
# Odds are counted in steps of one part in so many.
ODDS_STEPS = 100
# Toxic texts of a language that weigh as much as the cut-off of all languages.
PRIOR_TEXTS = 10
# Bits that mark the ids of labelled documents, and how many of them one bitmap of Spark holds.
BITMAP_BITS, PART_BITS = 1 << 26, 1 << 15
# Padding between documents: a bucket whose embedding stays zero.
PAD = 0
# So many windows at the end of a text's padding would reach into the next text.
OVERHANG = max(WIDTHS) - 1


class _Buckets(dict):
    """Buckets of a word and of its beginning, packed in one number."""

    def __missing__(self, word: bytes) -> int:
        plain = word.lower().strip(PUNCTUATION)
        pair = [1 + zlib.crc32(part) % (BUCKETS - 1) for part in (plain, b"^" + plain[:STEM_BYTES])]
        if len(self) > 1_000_000:
            self.clear()
        packed = self[word] = pair[0] << 16 | pair[1]
        return packed


_BUCKETS = _Buckets()


def word_buckets(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two buckets for each word of all texts, every text followed by padding; where each text begins."""
    words = [t.split() for t in texts]
    lengths = np.array([len(w) + max(WIDTHS) for w in words])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    packed = np.full(starts[-1], PAD, np.int64)
    for start, found in zip(starts, words, strict=False):
        packed[start:start + len(found)] = [_BUCKETS[w] for w in found]
    return np.stack([packed >> 16, packed & 0xFFFF]), starts


@dataclass
class TextCnn:
    """Weights of the network, and what maps its output to a score for each language."""

    embed: np.ndarray
    filters: list[np.ndarray]  # for each width: (width, SIZE, FILTERS)
    bias: np.ndarray
    out: np.ndarray
    languages: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, 1), np.float32))
    cut_offs: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def responses(self, buckets: np.ndarray) -> list[np.ndarray]:
        """For each width, every filter's response at every word."""
        words = self.embed[buckets[0]] + self.embed[buckets[1]]
        n = len(words) - OVERHANG
        return [sum(words[at:at + n] @ tap for at, tap in enumerate(taps)) for taps in self.filters]

    def pooled(self, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The highest response of each filter in each text."""
        edges = np.stack([starts[:-1], starts[1:] - OVERHANG], axis=1).ravel()[:-1]
        found = [np.maximum.reduceat(r, edges)[::2] for r in self.responses(buckets)]
        return np.maximum(np.concatenate(found, axis=1) + self.bias, 0)

    def odds(self, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log odds of each text before its cut-off."""
        return self.pooled(buckets, starts) @ self.out[:-1] + self.out[-1]

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        buckets, starts = word_buckets(texts)
        odds = self.odds(buckets, starts) - self.cut_offs[self.language_of(buckets, starts)]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def language_of(self, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The number of the language whose words fit each text best."""
        return np.add.reduceat(self.languages[buckets[0]], starts[:-1]).argmax(axis=1)

    def weights(self) -> list[np.ndarray]:
        """All that training changes."""
        return [self.embed, *self.filters, self.bias, self.out]


def untrained() -> TextCnn:
    random = np.random.default_rng(0)
    net = TextCnn(random.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32),
                  [random.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
                  np.zeros(FILTERS * len(WIDTHS), np.float32), random.normal(0, 0.1, FILTERS * len(WIDTHS) + 1).astype(np.float32))
    net.embed[PAD] = 0
    return net


def joined(packed: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``word_buckets`` of several texts from the stored buckets of each."""
    parts = [np.frombuffer(p, np.uint16).reshape(2, -1) for p in packed]
    return np.concatenate(parts, axis=1).astype(np.int64), np.concatenate([[0], np.cumsum([p.shape[1] for p in parts])])


def train(net: TextCnn, memory: list[np.ndarray], texts: Sequence[bytes], toxic: np.ndarray, seed: int,
          batch: int = 32, rate: float = 0.05) -> None:
    """Go over all texts (their stored buckets) by Adagrad, each step on as many toxic as other texts. Only the
    word windows that a maximum came from receive a gradient. Changes ``net`` and ``memory``, its squared gradients."""
    random = np.random.default_rng(seed)
    classes = [c for c in (np.flatnonzero(toxic == k) for k in (0, 1)) if len(c)]
    steps = max(LEAST_STEPS, *(-(-len(c) // batch) for c in classes))
    orders = [np.concatenate([random.permutation(c) for _ in range(-(-steps * batch // len(c)))])[:steps * batch] for c in classes]
    for picked in np.concatenate([o.reshape(steps, batch) for o in orders], axis=1):
        buckets, starts = joined([texts[i] for i in picked])
        peaks, values = [], []
        for found in net.responses(buckets):
            where = np.stack([a + found[a:b - OVERHANG].argmax(axis=0) for a, b in zip(starts[:-1], starts[1:], strict=True)])
            peaks.append(where)
            values.append(np.take_along_axis(found, where, axis=0))
        hidden = np.maximum(np.concatenate(values, axis=1) + net.bias, 0)
        odds = hidden @ net.out[:-1] + net.out[-1]
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic[picked]) / len(picked)
        back = error[:, None] * net.out[:-1] * (hidden > 0)
        slopes = [np.zeros_like(net.embed), *[np.zeros_like(f) for f in net.filters], back.sum(axis=0),
                  np.r_[error @ hidden, error.sum()]]
        for k, (taps, where) in enumerate(zip(net.filters, peaks, strict=True)):
            own = back[:, k * FILTERS:(k + 1) * FILTERS].astype(np.float32)
            for place, tap in enumerate(taps):
                for which in buckets:
                    rows = which[where + place]
                    slopes[1 + k][place] += np.einsum("dfs,df->sf", net.embed[rows], own)
                    np.add.at(slopes[0], rows, own[..., None] * tap.T)
        slopes[0][PAD] = 0
        for weights, slope, squares in zip(net.weights(), slopes, memory, strict=True):
            used = slope != 0
            squares[used] += slope[used]**2
            weights[used] -= rate * slope[used] / np.sqrt(squares[used])


def in_rows(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """All numbers of some arrays in one table, the embedding of a bucket being one row."""
    flat = np.concatenate([a.ravel() for a in arrays])
    return np.pad(flat, (0, -flat.size % SIZE)).reshape(-1, SIZE)


def from_rows(rows: np.ndarray, arrays: Sequence[np.ndarray]) -> None:
    """Put what ``in_rows`` made back into the arrays."""
    ends = np.cumsum([a.size for a in arrays])
    for array, part in zip(arrays, np.split(rows.ravel(), ends), strict=False):
        array[...] = part.reshape(array.shape)


def share_trainer(shared: Broadcast, seed: int, names: Sequence[str]) -> Callable[[pa.Table], pa.Table]:
    """What trains one share: returns the rows of weights and squared gradients that it changed."""
    def learn(share: pa.Table) -> pa.Table:
        share = share.sort_by("place")
        net, memory = copy.deepcopy(shared.value)
        before = in_rows(net.weights())
        train(net, memory, share["words"].to_pylist(), share["toxic"].to_numpy(), seed)
        after = in_rows(net.weights())
        changed = np.flatnonzero((after != before).any(axis=1))
        found = np.concatenate([after, in_rows(memory)], axis=1)[changed].astype(float)
        return pa.table([pa.array(changed), *map(pa.array, found.T)], names=["at", *names])

    return learn


def train_shares(net: TextCnn, memory: list[np.ndarray], texts: DataFrame, shares: int, rounds: range) -> None:
    """Train on all ``texts``. In each round every share starts from the same weights; a row of weights becomes
    the average over the shares that changed it."""
    names = [f"c{i}" for i in range(2 * SIZE)]
    dealt = texts.select(F.pmod(F.xxhash64("place"), F.lit(shares)).alias("share"), "place", "toxic", "words")
    for number in rounds:
        shared = texts.sparkSession.sparkContext.broadcast((net, memory))
        with shuffles_freed(texts.sparkSession):
            found = (dealt.groupBy("share").applyInArrow(share_trainer(shared, number, names), f"at bigint, {', '.join(f'{c} double' for c in names)}")
                     .groupBy("at").agg(*(F.avg(c).alias(c) for c in names)).toArrow())  # no more rows than the network has
        rows = np.concatenate([in_rows(net.weights()), in_rows(memory)], axis=1)
        if found.num_rows:
            rows[found["at"].to_numpy()] = np.stack([found[c].to_numpy() for c in names], axis=1)
        from_rows(rows[:, :SIZE], net.weights())
        from_rows(rows[:, SIZE:], memory)


def language_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each bucket occurs in the texts of each language."""
    for batch in batches:
        languages, words = np.array(batch["lang"].to_pylist(), object), batch["words"].to_pylist()
        for language in set(languages):
            counts = np.zeros(BUCKETS, np.int64)
            for at in np.flatnonzero(languages == language):
                counts += np.bincount(joined([words[at]])[0][0], minlength=BUCKETS)
            seen = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([language] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                                  names=["lang", "bucket", "n"])


def calibrate(net: TextCnn, texts: DataFrame, kept_back: DataFrame) -> None:
    """Learn words of each language from all texts, then for each the cut-off with the fewest errors in
    those that the network was not yet trained on."""
    found = (texts.select("lang", "words").mapInArrow(language_words, "lang string, bucket bigint, n bigint")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())  # as large as the table of languages
    names, number = np.unique(np.array(found["lang"].to_pylist(), str), return_inverse=True)
    counts = np.ones((BUCKETS, len(names)), np.float32)
    counts[found["bucket"].to_numpy(), number] += found["n"].to_numpy()
    counts[PAD] = 1
    net.languages = np.log(counts / counts.sum(axis=0))
    net.languages[PAD] = 0
    shared = texts.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def odds(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in text_slices(columns):
            yield pa.array(np.clip(shared.value.odds(*joined(words)), -30, 30).astype(float))

    step = F.round(odds(F.col("words")) * ODDS_STEPS).cast("int")
    rows = (kept_back.select("lang", "toxic", step.alias("step")).groupBy("lang", "step")
            .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other")).collect())  # a few thousand steps a language
    overall, cut_offs = best_cut(rows), []
    for name in names:
        own = [r for r in rows if r["lang"] == name]
        # A language with few toxic texts stays near the cut-off of all languages.
        toxic = sum(r["toxic"] for r in own)
        trust = toxic / (toxic + PRIOR_TEXTS)
        cut_offs.append(trust * best_cut(own) + (1 - trust) * overall)
    net.cut_offs = np.array(cut_offs)


def best_cut(rows: Sequence[Row]) -> float:
    """The middle of the range in which a cut-off makes the fewest errors, from the numbers of toxic and
    other texts at each step of the odds. Without texts, even odds."""
    if not rows:
        return 0.0
    steps, at = np.unique([r["step"] for r in rows], return_inverse=True)
    change = np.bincount(at, [r["toxic"] - r["other"] for r in rows])
    errors = np.concatenate([[0], np.cumsum(change)])  # relative to calling all of them toxic
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[steps[0] - ODDS_STEPS], steps, [steps[-1] + ODDS_STEPS]]) / ODDS_STEPS
    return float((edges[best[0]] + edges[best[-1] + 1]) / 2)


def perhaps_among(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` without most of those whose ``doc_id`` is not in ``known``, so that a join need not exchange their
    texts. Ids are looked up by hash in a bitmap of fixed size; those that share a bit with a known one stay."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_BITS))
    parts = (known.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())  # 8 MB at most
    bitmap = np.zeros((BITMAP_BITS // PART_BITS + 2, PART_BITS // 8), np.uint8)
    for part in parts:
        bitmap[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def is_marked(part: pa.Array, bit: pa.Array) -> pa.Array:
        part, bit = part.to_numpy(zero_copy_only=False), bit.to_numpy(zero_copy_only=False)
        return pa.array(shared.value[part, bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1)

    return docs.where(is_marked(F.bitmap_bucket_number(place), F.bitmap_bit_position(place)))


def labelled_texts(docs: DataFrame, labels: DataFrame, where: Column | None = None) -> DataFrame:
    """Every document that has ``labels.toxic``, as buckets of its words: place (a hash of the id), lang, toxic, words."""
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known if where is None else known.where(where)

    @F.arrow_udf("binary")
    def buckets(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(columns):
            yield pa.array([word_buckets([t])[0].astype(np.uint16).tobytes() for t in texts], pa.binary())

    texts = perhaps_among(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")), known)
    return (texts.join(known, "doc_id")
            .select(F.xxhash64("doc_id").alias("place"), "lang", "toxic", buckets(F.col("text")).alias("words")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, where: Column | None = None) -> TextCnn | None:
    """Learn from all documents that have ``labels.toxic`` (and ``where``, if given).
    None when there are not both classes."""
    texts = stored(labelled_texts(docs, labels, where), "toxicity-texts")
    kept_back = F.pmod("place", F.lit(CUT_OFF_TEXTS)) == 0
    totals = texts.groupBy("toxic").agg(F.sum(F.length("words")).alias("bytes")).collect()  # two classes
    if len(totals) < 2:
        return None
    shares = 1 + sum(r["bytes"] for r in totals) // (4 * SHARE_WORDS)  # four bytes a word
    net = untrained()
    memory = [np.full_like(w, 1e-3) for w in net.weights()]
    train_shares(net, memory, texts.where(~kept_back), shares, range(ROUNDS))
    calibrate(net, texts, texts.where(kept_back))
    train_shares(net, memory, texts, shares, range(ROUNDS, ROUNDS + LAST_ROUNDS))
    return net


def with_toxicity(docs: DataFrame, net: TextCnn | None, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with ``name``: 0 to 1, 0.5 or more where the text counts as toxic. Texts without
    words, and all texts when there is no network, score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(columns):
            worded = np.array([bool(t.strip()) for t in texts])
            yield pa.array(np.where(worded, shared.value.scores(texts) if shared.value else 0.0, 0.0))

    return docs.withColumn(name, score.asNondeterministic()(F.col(text)))
