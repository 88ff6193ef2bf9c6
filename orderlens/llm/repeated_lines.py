"""Drop lines that many documents share, such as menus, footers and licence texts.

All distinct lines found in enough documents go into an index: shards of a minimal perfect
hash, each with arrays that hold a fingerprint, the number of documents and the last document of
every line. Documents send hashes of their lines past the shard that would hold them; a shard
is loaded once, ahead of its questions, and these stream by. So neither lines nor the documents
of a line are ever gathered, and memory follows the size of a shard.

The most frequent lines would still send most questions to a few shards. They have a shard of
their own that every task holds. It is small whatever the data: at most `MOST_COMMON`
lines can each have that part of all occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize
from orderlens.llm.arrow_text import mix

WHITE = b" \t\n\v\f\r"
MIN_DOCS = 3
MIN_CHARS = 20
MOST_COMMON = 100_000
LINES_PER_SHARD = 1_000_000
COMMON = -1  # number of the shard with the most frequent lines
NO_ID = -(1 << 63)

_SHARD = "shard int, shards int, levels array<binary>, prints binary, docs binary, last binary"


class LineShard:
    """A minimal perfect hash over line hashes, with arrays of what is known of each line.

    Each level is a bit array with room for twice the lines that are left. A line that meets no
    other there sets its bit and is done. The number of bits set before it is its place in the arrays.
    """

    def __init__(self, levels: list[bytes], prints: bytes, docs: bytes, last: bytes):
        self.sizes = [8 * len(bits) for bits in levels]
        self.bits = np.frombuffer(b"".join(levels), np.uint8)
        self.before = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64) - np.bitwise_count(self.bits)
        self.prints = np.frombuffer(prints, np.uint64)
        self.docs, self.last = np.frombuffer(docs, np.int64), np.frombuffer(last, np.int64)

    @staticmethod
    def _spots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(hashes[:, 0] + mix(hashes[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, hashes: np.ndarray, docs: np.ndarray, last: np.ndarray) -> LineShard:
        """An index of distinct hashes, each a pair of 64-bit numbers."""
        levels, left = [], hashes
        while len(left):
            size = -(-2 * len(left) // 8) * 8
            spots = cls._spots(left, len(levels), size)
            alone = np.bincount(spots, minlength=size) == 1
            levels.append(np.packbits(alone).tobytes())
            left = left[~alone[spots]]
        empty = np.zeros(len(hashes), np.int64)
        found = cls(levels, empty.tobytes(), empty.tobytes(), empty.tobytes())
        order = np.argsort(found._places(hashes))
        found.prints, found.docs, found.last = hashes[order, 1], docs[order], last[order]
        found.levels = levels
        return found

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash in the arrays. Hashes of other lines get -1 or the place of any line."""
        places, left, base = np.full(len(hashes), -1, np.int64), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes):
            at = base + self._spots(hashes[left], level, size)
            byte, bit = self.bits[at >> 3].astype(np.int64), 7 - (at & 7)
            here = (byte >> bit) & 1 == 1
            places[left[here]] = (self.before[at >> 3] + np.bitwise_count(byte >> (bit + 1)))[here]
            left, base = left[~here], base + size
        return places

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash in the arrays, -1 for lines that are not in the index."""
        places = self._places(hashes)
        return np.where((places >= 0) & (self.prints[places] == hashes[:, 1]), places, -1) if len(self.prints) else places


def _hashes(lines: list[bytes], min_chars: int) -> list[bytes]:
    """Hash of each line without blanks at its ends and with A-Z in lower case; empty for short lines."""
    found = []
    for line in lines:
        key = line.strip(WHITE).lower()
        size = len(key)
        long = size >= min_chars and (size >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars)
        found.append(xxhash.xxh3_128_digest(key) if long else b"")
    return found


def _numbers(hashes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    text = pc.fill_null(batch.column("text").cast(pa.large_string()), "").cast(pa.large_binary())
    for doc, value in zip(batch.column("doc").to_pylist(), text):
        yield doc, value.as_py()


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "doc_id", "text")


def index_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                most_common: int = MOST_COMMON) -> DataFrame:
    """Index of the lines that occur in `min_docs` documents or more, one row per shard; see `LineShard`.

    `docs` has doc_id (a whole number) and text. Lines are compared without blanks at their ends and without
    the case of A-Z; those with fewer than `min_chars` characters are left out. Without such lines the index has no rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, list[int]] = {}

        def rows() -> pa.RecordBatch:
            numbers, known = _numbers(list(seen)).view(np.int64), np.array(list(seen.values()), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (*numbers.T, *known.T)],
                                              names=["place", "print", "docs", "last"])
        for batch in batches:
            for doc, text in _texts(batch):
                for key in set(_hashes(text.split(b"\n"), min_chars)):
                    known = seen.get(key)
                    if known is None:
                        seen[key] = [1, doc]
                    else:
                        known[0] += 1
                        known[1] = max(known[1], doc)
                if len(seen) > 200_000:
                    seen.pop(b"", None)
                    yield rows()
                    seen.clear()
        seen.pop(b"", None)
        yield rows()

    lines = _keyed(docs).select("doc", "text").mapInArrow(count, "place long, print long, docs long, last long")
    shared = materialize(lines.groupBy("place", "print").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))
                         .where(F.col("docs") >= min_docs))
    found, total = shared.agg(F.count("*"), F.coalesce(F.sum("docs"), F.lit(0))).first()
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-found // LINES_PER_SHARD))

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        place, prints, docs, last = (rows.column(c).to_numpy() for c in ("place", "print", "docs", "last"))
        shard = LineShard.build(np.column_stack([place, prints]).view(np.uint64), docs, last)
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "shards": pa.array([shards], pa.int32()),
                         "levels": pa.array([shard.levels], pa.list_(pa.binary())),
                         "prints": [shard.prints.tobytes()], "docs": [shard.docs.tobytes()],
                         "last": [shard.last.tobytes()]})

    shard = F.when(F.col("docs") * most_common >= total, COMMON).otherwise(F.pmod("place", F.lit(shards)).cast("int"))
    return materialize(shared.withColumn("shard", shard).groupBy("shard").applyInArrow(build, _SHARD))


def _ask(docs: DataFrame, index: DataFrame, shards: int, common: LineShard, min_chars: int) -> DataFrame:
    """Lines that documents lose by the sharded part of the index, as (doc, print)."""
    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for doc, text in _texts(batch):
                own = set(_hashes(text.split(b"\n"), min_chars)) - {b""}
                keys += own
                owners += [doc] * len(own)
            hashes, owner = _numbers(keys), np.array(owners, np.int64)
            rare = common.find(hashes) < 0
            place, prints = hashes[rare].view(np.int64).T
            yield pa.RecordBatch.from_arrays(
                [pa.array((place % shards).astype(np.int32)), pa.array(place), pa.array(prints), pa.array(owner[rare])],
                names=["shard", "place", "print", "doc"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = None, None
        for batch in batches:
            numbers = batch.column("shard").to_numpy()
            for low in np.flatnonzero(np.diff(numbers, prepend=-2)).tolist():
                rows = batch.slice(low, int(np.searchsorted(numbers, numbers[low], "right")) - low)
                if rows.column("doc").null_count:  # the shard itself comes first
                    number = numbers[low]
                    shard = LineShard(*(rows.column(c)[0].as_py() for c in ("levels", "prints", "docs", "last")))
                    rows = rows.slice(1)
                if number != numbers[low] or not len(rows):
                    continue
                place, prints, doc = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("place", "print", "doc"))
                at = shard.find(np.column_stack([place, prints]).astype(np.int64).view(np.uint64))
                lost = (at >= 0) & (shard.last[at] != doc)
                yield pa.RecordBatch.from_arrays([pa.array(doc[lost].astype(np.int64)),
                                                  pa.array(prints[lost].astype(np.int64))], names=["doc", "print"])

    asked = _keyed(docs).select("doc", "text").mapInArrow(questions, "shard int, place long, print long, doc long")
    ordered = (index.unionByName(asked, allowMissingColumns=True).repartition(shards, "shard")
               .sortWithinPartitions("shard", F.col("doc").isNotNull()))
    return ordered.mapInArrow(answer, "doc long, print long")


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                        most_common: int = MOST_COMMON) -> DataFrame:
    """Remove lines found in `min_docs` documents or more from all but the one with the largest doc_id.

    `docs` has doc_id (a whole number) and text. Returns doc_id, n_lines, n_dropped and kept, the other lines as
    they were. How lines are compared: see `index_lines`. Lines end at \\n; a null or empty text is one empty line.
    Each row counts as a document. Rows without doc_id come before all others; rows that share the largest
    one all keep the line. Other columns play no part.
    """
    index = index_lines(docs, min_docs, min_chars, most_common)
    first = index.where(F.col("shard") == COMMON).first()
    common = LineShard(*first[2:]) if first else LineShard([], b"", b"", b"")
    shards = index.agg(F.coalesce(F.max("shards"), F.lit(1))).first()[0]
    lost = _ask(docs, index.where(F.col("shard") != COMMON), shards, common, min_chars)
    lost = lost.groupBy("doc").agg(F.collect_set("print").alias("lost"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes = [], []
            for (doc, text), lost in zip(_texts(batch), batch.column("lost")):
                lines = text.split(b"\n")
                hashes = _hashes(lines, min_chars)
                long = [i for i, h in enumerate(hashes) if h]
                numbers = _numbers([hashes[i] for i in long])
                at = common.find(numbers)
                gone = at >= 0
                gone[gone] = common.last[at[gone]] != doc
                if lost.is_valid:
                    gone |= np.isin(numbers[:, 1].view(np.int64), lost.values.to_numpy())
                drop = {i for i, g in zip(long, gone.tolist()) if g}
                kept.append(b"\n".join([line for i, line in enumerate(lines) if i not in drop]))
                sizes.append((len(lines), len(drop)))
            n_lines, n_dropped = np.array(sizes, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_lines), pa.array(n_dropped),
                                              pa.array(kept, pa.binary()).cast(pa.string())],
                                             names=["doc_id", "n_lines", "n_dropped", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _keyed(docs).join(lost, "doc", "left").mapInArrow(
        keep, f"doc_id {kind}, n_lines long, n_dropped long, kept string")
