"""Groups of near copies: an exact join of documents on the overlap of their word shingles.

Documents are compared as sets of hashed shingles; equal sets are one set from the start.

* Size bands. Two sets can only be similar enough when their sizes are close, so a set meets
  others in the band of its own size and, near the band's end, in the next one.
* Segments. In a band similar sets differ in at most ``d`` shingles. Shingles are dealt by hash into
  more than ``d`` segments, so similar sets agree in at least one whole segment. Sets without a
  segment in common are never compared.
* Tiles of bitmaps. Sets with common segments are gathered, by band, in tiles of bounded size,
  each as a bitmap of the parities of its hashed shingles. Two bitmaps differ in no more bits than
  their sets differ in shingles, which bounds the overlap from above. Most sets that merely share
  a passage end here, at a thirtieth of the size of their shingles.
* Tiles of shingles. Sets that the bitmaps leave together have their sorted arrays intersected.
  Pairs already linked are skipped, so a large group of copies costs one intersection for each
  member, not for each pair.
"""

from __future__ import annotations

import functools
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.texts import stored, struct_of, text_slices
from tablecheck.operators.graph import connected_components
from tablecheck.operators.joins import join_lookup

MIX = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)
# Postings (16 bytes each) that a task looks through at once.
CHUNK = 250_000
# Shingles of all sets in a tile of shingles (8 bytes each) and in one of bitmaps (2 to 6 bits each).
TILE_SHINGLES, BITMAP_SHINGLES = 2_000_000, 4_000_000
# A smaller set counts as so many shingles, which bounds the number of sets in a tile.
LEAST_SHINGLES = 100
BAND_GROWTH = 1.5


@dataclass(frozen=True)
class Similarity:
    """Sets are linked when 100 * intersection >= percent * union."""

    percent: int = 80
    words: int = 5

    def most_different(self, sizes: int) -> int:
        """The most shingles that two linked sets with ``sizes`` shingles in all can differ in."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    @functools.cached_property
    def bands(self) -> list[int]:
        """The smallest size in each band; a partner is at most one band away."""
        growth, bounds = max(BAND_GROWTH, 101 / self.percent), [1]
        while bounds[-1] < 1 << 40:
            bounds.append(max(bounds[-1] + 1, int(bounds[-1] * growth) + 1))
        return bounds

    def bands_of(self, size: int) -> set[int]:
        """The bands in which a set meets its partners: its own, and that of its largest partner."""
        return {bisect_right(self.bands, n) - 1 for n in (size, size * 100 // self.percent)}

    def segments(self, band: int) -> tuple[int, int]:
        """The most shingles linked sets of a band differ in, and the number of segments, with some
        to spare for segments that stay empty."""
        most = self.most_different(2 * (self.bands[band + 1] - 1))
        return most, most + most // 20 + 4


def shingle_sets(texts: Sequence[bytes], words: int) -> Iterator[np.ndarray]:
    """The sorted, distinct, hashed shingles of each text; fewer words than a shingle count as one."""
    for text in texts:
        found = text.lower().split()  # of bytes: A-Z and ASCII white space only
        if not found:
            yield np.zeros(0, np.uint64)
            continue
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
        width = min(words, len(hashes))
        total = np.full(len(hashes) - width + 1, width, np.uint64)
        for at in range(width):
            total = (total ^ total >> HALF) * MIX + hashes[at:at + len(total)]
        total = (total ^ total >> HALF) * MIX
        yield np.unique(total ^ total >> HALF)


def segment_keys(shingles: np.ndarray, similarity: Similarity) -> np.ndarray:
    """One key for each segment of a set in each of its bands. Equal keys mean equal segments."""
    keys = []
    for band in similarity.bands_of(len(shingles)):
        most, count = similarity.segments(band)
        if not most:
            continue  # only equal sets are linked
        segment = (shingles >> HALF) * np.uint64(count) >> HALF  # rises with the shingle
        first = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        held = np.add.reduceat((shingles ^ shingles >> HALF) * MIX, first)
        number = segment[first]
        if len(first) <= most:
            # Two such sets may agree in empty segments only.
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), number)
            held, number = np.r_[held, np.zeros(len(empty), np.uint64)], np.r_[number, empty]
        mixed = (held ^ (number + np.uint64(band << 40)) * MIX) * MIX
        keys.append(mixed ^ mixed >> HALF)
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def fingerprint(shingles: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))))


def follow_leaders(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the first set of each key stands, and, for keys with several sets, where the sets and
    beside each the first of its key stand."""
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, keys[order][1:] != keys[order][:-1]]
    leader = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    other = sets[order] != sets[leader]
    return order[new], np.r_[order[other], leader[other]], np.r_[leader[other], leader[other]]


def pack(keys: np.ndarray, sets: np.ndarray, shards: int) -> pa.RecordBatch:
    """One row per shard with the keys that belong there and their sets."""
    shard = (keys >> HALF) * np.uint64(shards) >> HALF
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
    parts = [order[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(range(shards), pa.int32()), pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                                       pa.array([sets[p].tobytes() for p in parts], pa.binary())], ["shard", "keys", "sets"])


def join_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gives every set that shares a segment the leader of that segment, the smallest of the sets seen
    first with it. Only the leader is kept for each key, so a segment shared by very many sets
    takes time but no memory."""
    known, leaders = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def follow() -> pa.RecordBatch:
        nonlocal known, leaders
        keys, sets = (np.concatenate(x) for x in zip(*waiting, strict=True))
        waiting.clear()
        small_first = np.argsort(sets)
        keys, sets = np.r_[known, keys[small_first]], np.r_[leaders, sets[small_first]]
        first, member, leader = follow_leaders(keys, sets)
        known, leaders = keys[first], sets[first]
        members, leads = sets[member], sets[leader]
        order = np.lexsort((leads, members))
        members, leads = members[order], leads[order]
        new = np.r_[len(order) > 0, (members[1:] != members[:-1]) | (leads[1:] != leads[:-1])][:len(order)]
        return pa.RecordBatch.from_arrays([pa.array(members[new]), pa.array(leads[new])], ["set", "leader"])

    for batch in batches:
        for row in zip(batch["keys"], batch["sets"], strict=True):
            keys, sets = (packed.as_buffer() for packed in row)  # not copied
            waiting.append((np.frombuffer(keys, np.uint64), np.frombuffer(sets, np.int64)))
            if sum(len(k) for k, _ in waiting) >= CHUNK:
                yield follow()
    if waiting:
        yield follow()


def bitmap(shingles: np.ndarray, bits: int) -> np.ndarray:
    """The parity of the number of shingles that fall on each of ``bits`` bits (a power of two)."""
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(bool)).view(np.uint64)


def band_bitmaps(shingles: np.ndarray, similarity: Similarity) -> list[dict]:
    """The bitmap of a set in each of its bands, as long as all bitmaps of that band."""
    return [{"band": band, "bits": bitmap(shingles, max(256, 1 << (2 * similarity.bands[band + 1] - 1).bit_length())).tobytes()}
            for band in sorted(similarity.bands_of(len(shingles)))] if len(shingles) else []


def possible_partners(maps: np.ndarray, sizes: np.ndarray, group: np.ndarray, at: int, similarity: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """The sets before ``at``, of other groups, that may be similar to it, and in how many bits they
    differ from it. ``sizes`` rise."""
    start = int(np.searchsorted(sizes, -(-similarity.percent * int(sizes[at]) // 100)))
    others = start + np.flatnonzero(group[start:at] != group[at])
    apart = np.bitwise_count(maps[others] ^ maps[at]).sum(axis=1)
    possible = apart <= (sizes[others] + sizes[at]) * (100 - similarity.percent) // (100 + similarity.percent)
    return others[possible], apart[possible]


def possible_groups(maps: np.ndarray, sizes: np.ndarray, similarity: Similarity) -> np.ndarray:
    """The number of each set's group, when all sets are linked that may be similar by their bitmaps."""
    order = np.argsort(sizes, kind="stable")
    maps, sizes, group = maps[order], sizes[order], np.arange(len(sizes))
    for at in range(1, len(sizes)):
        others, _ = possible_partners(maps, sizes, group, at, similarity)
        if len(others):
            group[np.isin(group, group[others])] = group[at]
    return group[np.argsort(order)]


def linked_groups(sets: Sequence[np.ndarray], similarity: Similarity) -> np.ndarray:
    """The number of each set's group, when all similar sets are linked."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    bits = int(min(1 << 14, max(256, 1 << int(sizes[-1]).bit_length())))
    maps = np.stack([bitmap(sets[i], bits) for i in order])
    group = np.arange(len(sets))
    for at in range(1, len(sets)):
        others, apart = possible_partners(maps, sizes, group, at, similarity)
        for other in others[np.argsort(apart, kind="stable")]:
            if group[other] == group[at]:
                continue
            both = len(np.intersect1d(sets[order[at]], sets[order[other]], assume_unique=True))
            if 100 * both >= similarity.percent * (int(sizes[at]) + int(sizes[other]) - both):
                group[group == group[other]] = group[at]
    return group[np.argsort(order)]


def group_links(ids: np.ndarray, group: np.ndarray) -> pa.Array:
    """One list that links each set with the first of its group; sets alone in theirs are left out."""
    first = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(first, group, ids)
    linked = np.bincount(group, minlength=len(ids))[group] > 1
    links = struct_of(set=pa.array(ids[linked], pa.int64()), first=pa.array(first[group][linked], pa.int64()))
    return pa.ListArray.from_arrays(pa.array([0, len(links)], pa.int32()), links)


def in_tiles(members: DataFrame, clump: Sequence[str], shingles: int) -> DataFrame:
    """``members`` (set, n, and the columns that name a clump) with a ``tile``, once for each tile the set
    is in. A clump with more than ``shingles`` is dealt into parts, and each two parts meet in a tile.
    Sets alone in their clump are left out."""
    sizes = (members.groupBy(*clump).agg(F.count(F.lit(1)).alias("_held"), F.sum(F.greatest("n", F.lit(LEAST_SHINGLES))).alias("_n"))
             .where("_held > 1").select(*clump, F.ceil(F.col("_n") / shingles).alias("_parts")))
    return (members.join(sizes, list(clump)).withColumn("_own", F.pmod(F.xxhash64("set"), F.col("_parts")))
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)))
            .select(*members.columns, F.struct(*clump, F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j")).alias("tile")))


def near_copies(docs: DataFrame, similarity: Similarity | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, and component_id, the smallest
    doc_id that can be reached over links.

    Texts that are null or have no words have no shingles and are linked with nothing. Rows that
    repeat a text, or its shingles, are linked.
    """
    similarity = similarity or Similarity()
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    narrow = docs.select("doc_id", "text")

    @F.arrow_udf("struct<n: bigint, set: bigint, maps: array<struct<band: int, bits: binary>>>")
    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(columns):
            found = [(len(s), fingerprint(s), band_bitmaps(s, similarity)) for s in shingle_sets(texts, similarity.words)]
            yield struct_of(n=pa.array([n for n, _, _ in found], pa.int64()), set=pa.array([s for _, s, _ in found], pa.int64()),
                            maps=pa.array([m for _, _, m in found], pa.list_(pa.struct([("band", pa.int32()), ("bits", pa.binary())]))))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The segment keys of many documents, packed by the shard that will join them."""
        keys, sets, done = [], [], set()
        for texts in text_slices(batch.column(0) for batch in batches):
            for found in shingle_sets(texts, similarity.words):
                if len(found) and (own := fingerprint(found)) not in done:
                    done.add(own)
                    keys.append(segment_keys(found, similarity))
                    sets.append(np.full(len(keys[-1]), own))
            if sum(map(len, keys)) >= CHUNK:
                yield pack(np.concatenate(keys), np.concatenate(sets), shards)
                keys, sets, done = [], [], set()
        if keys:
            yield pack(np.concatenate(keys), np.concatenate(sets), shards)

    @F.arrow_udf("struct<set: bigint, shingles: binary>")
    def shingles(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(columns):
            found = list(shingle_sets(texts, similarity.words))
            yield struct_of(set=pa.array([fingerprint(s) for s in found], pa.int64()),
                            shingles=pa.array([s.tobytes() for s in found], pa.binary()))

    @F.arrow_udf("array<struct<set: bigint, first: bigint>>")
    def compare_bitmaps(tiles: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tile in (column[at].values for column in tiles for at in range(len(column))):
            yield group_links(tile.field("set").to_numpy(), possible_groups(
                np.stack([np.frombuffer(b, np.uint64) for b in tile.field("bits").to_pylist()]), tile.field("n").to_numpy(), similarity))

    @F.arrow_udf("array<struct<set: bigint, first: bigint>>")
    def compare_shingles(tiles: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tile in (column[at].values for column in tiles for at in range(len(column))):
            yield group_links(tile.field("set").to_numpy(), linked_groups(
                [np.frombuffer(s, np.uint64) for s in tile.field("shingles").to_pylist()], similarity))

    def links(tiles: DataFrame, compare: Callable[[str], Column], *held: str) -> DataFrame:
        return (tiles.groupBy("tile").agg(F.collect_list(F.struct(*held)).alias("held"))
                .select(F.explode(compare("held")).alias("link")).select("link.*"))

    measured = stored(narrow.select("doc_id", measure.asNondeterministic()("text").alias("m")).select("doc_id", "m.*"), "shingle-sets")
    sets = measured.where("n > 0").groupBy("set").agg(F.first("n").alias("n"), F.min("doc_id").alias("doc_id"))
    maps = measured.where("n > 0").select("doc_id", "set", "maps").dropDuplicates(["doc_id", "set"])

    postings = narrow.select("text").mapInArrow(post, "shard int, keys binary, sets binary")
    # Which set leads depends on the order in which postings arrive, so leaders are stored before any
    # exchange: a task that ran again after one could name others.
    leaders = stored(postings.repartitionById(shards, "shard").mapInArrow(join_postings, "set bigint, leader bigint"), "leaders")
    clumps = leaders.distinct()
    for step in range(2):
        clumps = merge_clumps(stored(clumps, f"clumps-{step}"))

    members = (clumps.join(sets, "set").join(maps, ["doc_id", "set"])
               .select("set", "n", "leader", F.explode("maps").alias("map")).select("set", "n", "leader", "map.*"))
    bitmap_tiles = in_tiles(stored(members, "tile-members"), ["leader", "band"], BITMAP_SHINGLES)
    possible = links(bitmap_tiles, compare_bitmaps.asNondeterministic(), "set", "n", "bits").select("set", F.col("first").alias("leader"))
    left = stored(merge_clumps(stored(possible.distinct(), "possible-links")).join(sets, "set").select("set", "n", "doc_id", "leader"), "possible-groups")
    places = stored(in_tiles(left, ["leader"], TILE_SHINGLES).groupBy("doc_id", "set").agg(F.collect_list("tile").alias("tiles")), "places")
    # A doc_id may stand for several texts; only the one with the set belongs in its tiles.
    shingle_tiles = (join_lookup(narrow, places, "doc_id").select("set", "tiles", shingles.asNondeterministic()("text").alias("found"))
                     .where("set = found.set").select("set", "found.shingles", F.explode("tiles").alias("tile")))
    similar = stored(links(shingle_tiles, compare_shingles.asNondeterministic(), "set", "shingles"), "similar-sets")
    groups = connected_components(similar, "set", "first")

    grouped = stored(sets.join(groups, "set", "left").select("set", "doc_id", F.coalesce("component", "set").alias("component")), "set-groups")
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    answer = grouped.join(smallest, "component").select("set", "component_id")
    alone = measured.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return (join_lookup(measured.where("n > 0"), answer, "set")
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id").unionByName(alone))


def merge_clumps(clumps: DataFrame) -> DataFrame:
    """Sets (set, leader) that share a segment share a leader. Leaders join the least leader that they
    follow themselves, which keeps such sets together and leaves each set in fewer clumps."""
    least = clumps.groupBy(F.col("set").alias("leader")).agg(F.min("leader").alias("least"))
    return clumps.join(least, "leader").select("set", F.col("least").alias("leader")).distinct()
