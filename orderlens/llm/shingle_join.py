"""Join documents whose sets of word shingles overlap, with signature trees.

Two documents link when `100 * shared >= percent * union` of their distinct
three-word shingles. Every link is found; comparing everything with everything is avoided in
three steps:

1. *Families.* The range of shingle hashes is cut into parts, more parts than a
   linked pair can have differing shingles, so a linked pair agrees on a whole part. Sets
   that agree on a part belong to one family, unless counts of their shingles rule links out.
2. *Trees.* The sets of a family, in order of size, become leaves of signature
   trees. A node holds the OR of the bitmaps below it and their range of sizes.
3. *Dual traversal.* Two trees are walked together. A pair of nodes is dropped
   when the bits they share allow too little overlap, when their sizes differ
   too much, or when all their sets are connected already. What is left at the
   bottom is compared exactly.

Documents with equal sets are one node from the start, so groups of copies cost
one comparison. A large family is dealt out as pairs of bounded blocks, and
links stay spanning trees: no task holds a whole family and no group is expanded into pairs.
Sets are told apart by 64-bit digests of 64-bit shingle hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize
from orderlens.llm.arrow_text import FOLDED_SYMBOLS, mix, segment_hashes, slices, utf8_rows, word_starts
from orderlens.llm.components import connected_components

PERCENT = 90
WORDS = 3
BLOCK = 1 << 22        # shingles in a block of a large family
FANOUT = 16
FEW = 32                # sets with a common key that are compared pair by pair
SPREAD = 256
BITS = 2048

_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, sorted distinct shingle hashes). Shorter texts are one shingle; no words, an empty set."""
    data, offsets = utf8_rows(column)
    for low, high in slices(offsets):
        part, bounds = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        starts = word_starts(part, bounds)
        hashes = segment_hashes(part, starts, FOLDED_SYMBOLS)
        ends = np.searchsorted(starts, bounds)
        joined = hashes.copy()
        for n in range(1, words):
            joined = mix(joined[:len(hashes) - n] * _STEP + hashes[n:]) if len(hashes) > n else joined[:0]
        for row in range(high - low):
            first, last = int(ends[row]), int(ends[row + 1])
            if last - first >= words:
                yield low + row, np.unique(joined[first:last - words + 1])
            elif last > first:
                whole = np.array([last - first], np.uint64)
                for n in range(first, last):
                    whole = mix(whole * _STEP + hashes[n:n + 1])
                yield low + row, whole
            else:
                yield low + row, np.zeros(0, np.uint64)


def digest(shingles: np.ndarray) -> int:
    return int(np.append(mix(shingles ^ _STEP), np.uint64(len(shingles))).sum(dtype=np.uint64).astype(np.int64))


def size_classes(percent: int, most: int = 1 << 40) -> np.ndarray:
    """Lowest sizes of the classes; partners lie in the same or the next class."""
    lows = [1]
    while lows[-1] < most:
        lows.append(max(lows[-1] * 2, -(-100 * lows[-1] // percent) + 1))
    return np.array(lows, np.int64)


def part_keys(shingles: np.ndarray, percent: int, classes: np.ndarray) -> np.ndarray:
    """Keys of a set; two sets that link have a key in common.

    In a class whose linked pairs differ in at most `d` shingles the hash range
    has half as many parts again as `d` + 1. A set of a size whose partners differ in at
    most `e` shingles takes its fullest `e` + 1 parts, ties by key, so that partners agree on
    one of them at least. Parts on which they agree have the same order in both sets, so
    the first of these is taken by both. Full parts are rarely shared by unlike sets.
    """
    size = len(shingles)
    if not size:
        return np.zeros(0, np.int64)
    own = int(np.searchsorted(classes, size, "right")) - 1
    keys = []
    for kind in (own, own + 1):
        if kind > own and 100 * size < percent * classes[kind]:
            break
        most = int(classes[kind + 1]) - 1
        differ = 2 * most * (100 - percent) // (100 + percent)
        own_differ = (size + min(100 * size // percent, most)) * (100 - percent) // (100 + percent)
        parts = differ + 1 + (differ + 1) // 2
        edges = np.searchsorted(shingles >> np.uint64(32), (np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
                                // np.uint64(parts))
        sums = np.append(np.uint64(0), np.cumsum(mix(shingles), dtype=np.uint64))[edges]
        filled = np.diff(edges)
        key = mix((np.diff(sums) + np.uint64(kind)) * _STEP + np.arange(parts, dtype=np.uint64))
        keys.append(key[np.lexsort((key, -filled))[:own_differ + 1]])
    return np.concatenate(keys).astype(np.int64)


def _profile(words: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros(batch.num_rows, np.int64)
            sets = np.zeros(batch.num_rows, np.int64)
            spread = np.zeros((batch.num_rows, SPREAD), np.int8)
            for row, shingles in shingle_sets(batch.column("text"), words):
                sizes[row], sets[row] = len(shingles), digest(shingles)
                where = (shingles % np.uint64(SPREAD)).astype(np.int64)
                spread[row] = np.minimum(np.bincount(where, minlength=SPREAD), 127)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(sets), pa.array(list(spread), pa.list_(pa.int8()))],
                names=["doc_id", "n_shingles", "set", "spread"])
    return profile


def _keys(words: int, percent: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, sent = size_classes(percent), set()
        for batch in batches:
            found, sets, held = [], [], 0
            for _, shingles in shingle_sets(batch.column("text"), words):
                name = digest(shingles)
                if name in sent:  # the keys of copies are the same
                    continue
                if len(sent) > 1 << 20:
                    sent.clear()
                sent.add(name)
                own = part_keys(shingles, percent, classes)
                found.append(own)
                sets.append(np.full(len(own), name))
                held += len(own)
                if held > 1 << 18:
                    yield pa.RecordBatch.from_pydict({"key": np.concatenate(found), "set": np.concatenate(sets)})
                    found, sets, held = [], [], 0
            if held:
                yield pa.RecordBatch.from_pydict({"key": np.concatenate(found), "set": np.concatenate(sets)})
    return keys


def _candidates(keyed: DataFrame, profile: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets whose components are the families.

    Up to `FEW` sets with a common key are compared pair by pair: they stay
    apart when the counts of their shingles in `SPREAD` classes differ too much for a link.
    More sets are all tied to the first of them.
    """
    key = Window.partitionBy("key")
    shared = keyed.select("*", F.min("set").over(key).alias("low"), F.max("set").over(key).alias("high")).where("low < high")
    place = shared.select("key", "set", "low", F.dense_rank().over(key.orderBy("set")).alias("place"))
    first = F.collect_set(F.when(F.col("place") <= FEW + 1, F.col("set"))).over(key)
    pairs = place.select("set", "low", first.alias("first")).select("set", F.explode(F.when(
        F.size("first") <= FEW, F.filter("first", lambda o: o < F.col("set"))).otherwise(F.array("low"))).alias("other"),
        (F.size("first") > FEW).alias("sure"))
    pairs = pairs.where("set <> other").groupBy("set", "other").agg(F.max("sure").alias("sure"))
    known = profile.where("n_shingles > 0").groupBy("set").agg(
        F.min("n_shingles").alias("n"), F.min("spread").alias("spread"))
    mine, other = known.select("set", "n"), known.select(F.col("set").alias("other"), F.col("n").alias("n2"))
    sized = pairs.join(mine, "set").join(other, "other").where(
        f"sure OR (100 * n >= {percent} * n2 AND 100 * n2 >= {percent} * n)")
    far = known.select(F.col("set").alias("other"), F.col("spread").alias("spread2"))
    differ = "aggregate(zip_with(spread, spread2, (x, y) -> abs(int(x) - int(y))), 0, (s, x) -> s + x)"
    spread = sized.where("NOT sure").join(known.select("set", "spread"), "set").join(far, "other").where(
        f"{100 + percent} * {differ} <= {100 - percent} * (n + n2)")
    return spread.select("set", "other").unionByName(sized.where("sure").select("set", "other"))


def _members(words: int):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("set").to_pylist()
            rows, found = [], []
            for row, shingles in shingle_sets(batch.column("text"), words):
                if digest(shingles) == wanted[row]:
                    rows.append(row)
                    found.append(shingles.tobytes())
            kept = batch.select(["family", "set", "block", "pairs"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([len(f) // 8 for f in found], pa.int64()),
                                              pa.array(found, pa.binary())], names=["family", "set", "block", "pairs", "size", "shingles"])
    return members


class SignatureTree:
    """Sets in order of size under nodes with OR-combined bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        bits = np.zeros((len(sets), BITS), bool)
        for row, shingles in enumerate(sets):
            bits[row, (shingles >> np.uint64(20)) % np.uint64(BITS)] = True
        maps = np.packbits(bits, axis=1).view(np.uint64)
        spare = self.sizes - np.bitwise_count(maps).sum(axis=1)
        starts = np.arange(0, len(sets) + 1)
        # Each level: bitmap, lowest and highest size, most shingles that share a bit, first set.
        self.levels = [(maps, self.sizes, self.sizes, spare, starts)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, spare, starts = self.levels[-1]
            at = np.arange(0, len(maps), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at),
                                np.append(starts[at], len(sets))))

    def may_link(self, level: int, node: int, other: SignatureTree, others: np.ndarray, percent: int) -> np.ndarray:
        """Which nodes of `other` at the same level could hold a partner of a set below `node`."""
        maps, low, high, spare, _ = self.levels[level]
        maps2, low2, high2, spare2, _ = other.levels[level]
        shared = np.bitwise_count(maps[node] & maps2[others]).sum(axis=1) + np.minimum(spare[node], spare2[others])
        if not level:  # single sets: each bit that the other lacks is a missing shingle
            lacks = np.bitwise_count(maps[node] & ~maps2[others]).sum(axis=1)
            lacks2 = np.bitwise_count(maps2[others] & ~maps[node]).sum(axis=1)
            shared = np.minimum(shared, np.minimum(low[node] - lacks, low2[others] - lacks2))
        needed = percent * (low[node] + low2[others])
        return ((100 + percent) * shared >= needed) & (100 * high[node] >= percent * low2[others]) & (
            100 * high2[others] >= percent * low[node])


def linked_sets(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which links connect; `right` sets are numbered after those of `left`.

    Without `right`, the sets of `left` are compared with each other.
    """
    tree = SignatureTree(left)
    other, shift = (tree, 0) if right is None else (SignatureTree(right), len(left))
    sets = left + (right or [])
    group = np.arange(len(sets))
    links = []
    while len(other.levels) < len(tree.levels):
        other.levels.append(other.levels[-1])
    while len(tree.levels) < len(other.levels):
        tree.levels.append(tree.levels[-1])
    stack = [(len(tree.levels) - 1, 0, np.zeros(1, np.int64))]
    while stack:
        level, node, others = stack.pop()
        starts, starts2 = tree.levels[level][4], other.levels[level][4]
        mine = group[starts[node]:starts[node + 1]]
        if (mine == mine[0]).all():
            others = others[[not (group[shift + starts2[o]:shift + starts2[o + 1]] == mine[0]).all() for o in others]]
        if right is None:
            others = others[others >= node]
        others = others[tree.may_link(level, node, other, others, percent)] if len(others) else others
        if level:
            lone, lone2 = (len(t.levels[level][0]) == len(t.levels[level - 1][0]) for t in (tree, other))
            below = np.concatenate([[o] if lone2 else np.arange(o * FANOUT, min((o + 1) * FANOUT, len(
                other.levels[level - 1][0]))) for o in others]).astype(np.int64) if len(others) else others
            nodes = [node] if lone else range(node * FANOUT, min((node + 1) * FANOUT, len(tree.levels[level - 1][0])))
            stack += [(level - 1, n, below) for n in reversed(nodes) if len(below)]
            continue
        for o in others + shift:
            if group[node] != group[o]:
                shared = len(np.intersect1d(sets[node], sets[o], assume_unique=True))
                if 100 * shared >= percent * (len(sets[node]) + len(sets[o]) - shared):
                    links.append((node, int(o)))
                    group[group == group[o]] = group[node]
    return links


def _compare(percent: int):
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, first, second = key
        rows = rows.sort_values(["size", "set"])
        blocks = [rows[rows["block"] == b] for b in dict.fromkeys((first, second))]
        sets = [[np.frombuffer(s, np.uint64) for s in b["shingles"]] for b in blocks]
        names = np.concatenate([b["set"].to_numpy() for b in blocks])
        links = linked_sets(sets[0], sets[1] if len(sets) > 1 else None, percent)
        return pd.DataFrame({"a": [names[i] for i, _ in links], "b": [names[j] for _, j in links]}, dtype="int64")
    return compare


def shingle_components(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every row of `docs` (doc_id, text).

    `component_id` is the smallest doc_id that links reach. Only A-Z are
    lower-cased; words end at white space. A text with fewer than `words` words is one shingle.
    A null text, or one without words, has no shingles and links with nothing, not
    even its like. Repeated rows and repeated ids each get a result.
    """
    text = docs.select("doc_id", "text")
    kind = text.schema["doc_id"].dataType.simpleString()
    profile = materialize(text.mapInArrow(
        _profile(words), f"doc_id {kind}, n_shingles long, set long, spread array<tinyint>"))
    keyed = text.select("text").mapInArrow(_keys(words, percent), "key long, set long")
    families = connected_components(_candidates(keyed, profile, percent), "set", "other").select(
        F.col("node").alias("set"), F.col("component").alias("family"))
    sample = profile.groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size"))
    members = families.join(sample, "set")

    # Blocks are dealt out by size before any text is fetched.
    upto = Window.partitionBy("family").orderBy("size", "set").rowsBetween(Window.unboundedPreceding, -1)
    blocks = materialize(members.select("doc_id", "family", "set", "size", F.floor(
        F.coalesce(F.sum("size").over(upto), F.lit(0)) / BLOCK).cast("int").alias("block")))
    ranges = blocks.groupBy("family", "block").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    near = (ranges.alias("a").join(ranges.alias("b"), "family")
            .where(f"100 * a.high >= {percent} * b.low AND 100 * b.high >= {percent} * a.low")
            .select("family", F.col("a.block").alias("block"), F.least("a.block", "b.block").alias("first"),
                    F.greatest("a.block", "b.block").alias("second")))
    pairs = blocks.join(near, ["family", "block"]).groupBy("doc_id", "family", "set", "block").agg(
        F.collect_list(F.struct("first", "second")).alias("pairs"))
    dealt = text.join(pairs, "doc_id").select("family", "set", "block", "pairs", "text").mapInArrow(
        _members(words), "family long, set long, block int, pairs array<struct<first:int,second:int>>, "
                         "size long, shingles binary").select("*", F.explode("pairs").alias("pair")).select(
        "family", "set", "block", "pair.*", "size", "shingles")
    links = dealt.groupBy("family", "first", "second").applyInPandas(_compare(percent), "a long, b long")
    joined = connected_components(links, "a", "b").select(F.col("node").alias("set"), F.col("component").alias("root"))

    rooted = profile.select("doc_id", "n_shingles", "set").join(joined, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set")).alias("root"))
    lowest = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("low"))
    return rooted.join(lowest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("low", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Keep the document with the smallest doc_id of every component; all columns stay.

    Documents without words stay. Rows that repeat both doc_id and text count once.
    Documents whose doc_id is null are told apart by their text and come after all others.
    """
    missing, content = F.col("doc_id").isNull(), F.xxhash64("text")
    name = F.struct(missing.alias("missing"), F.col("doc_id").alias("id"), F.when(missing, content).otherwise(0).alias("content"))
    found = shingle_components(docs.select(name.alias("doc_id"), "text"), percent, words)
    kept = found.where("doc_id <=> component_id").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), name.alias("id"), content.alias("content"))
    return rows.join(kept, "id").dropDuplicates(["id", "content"]).select("row.*")
