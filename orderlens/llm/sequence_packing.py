"""Pack tokenised documents into sequences of fixed length by cutting-stock column generation.

Documents are cut every `capacity` tokens. Only how many pieces have which
length matters for packing them, so a histogram of length classes goes to a
linear program: cover all pieces with the fewest sequences, where a pattern says
how many pieces of each class share one. There are far too many patterns to list.
A knapsack over the current prices of the classes finds the pattern that helps
most, until none does. Patterns are rounded down, what is left is packed greedily,
and pieces take their places by rank within their class.

The program has at most `CLASSES` rows whatever the input; ranks, places and
offsets are computed by joins and small windows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize
from orderlens.llm.arrow_text import SYMBOLS, WHITE, segment_hashes, slices, utf8_rows

CAPACITY = 2048
CLASSES = 256
END = 1
PARTS = 64
MOST_WORDS = 1 << 20

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP = np.zeros(256, bool)
_STOP[[44, 46]] = True


class WordTokens:
    """Token ids of texts, with the ids of each distinct word computed once.

    The tokenizer must drop white space and never join characters across it, or
    across a letter followed by a comma or full stop. At most `MOST_WORDS` words are kept.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        length = np.array([len(x) for x in found], np.int64)
        first = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known = known[order]
        self.first = np.concatenate([self.first, first])[order]
        self.length = np.concatenate([self.length, length])[order]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of a slice, and the bounds of each row among them."""
        solid = ~WHITE[data]
        start = solid.copy()
        start[1:] &= ~solid[:-1] | (_STOP[data[1:]] & _LETTER[data[:-1]])
        edges = bounds[:-1][bounds[:-1] < len(data)]
        start[edges] = solid[edges]
        starts = np.flatnonzero(start)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        distinct, example, of = np.unique(segment_hashes(data, starts, SYMBOLS), return_index=True, return_inverse=True)
        if len(self.known) > MOST_WORDS:
            self._clear()
        at = np.searchsorted(self.known, distinct)
        fresh = at == len(self.known)
        fresh[~fresh] = self.known[at[~fresh]] != distinct[~fresh]
        if fresh.any():
            ends = np.append(starts[1:], len(data))
            raw = data.tobytes()
            self._learn(distinct[fresh], [raw[starts[i]:ends[i]].decode("utf-8", "replace") for i in example[fresh]])
            at = np.searchsorted(self.known, distinct)
        length = self.length[at][of]
        total = np.cumsum(length)
        places = np.arange(total[-1]) + np.repeat(self.first[at][of] - (total - length), length)
        return self.ids[places], np.append(0, total)[np.searchsorted(starts, bounds)]


_TOKENS: dict[str, WordTokens] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise `docs` (doc_id, text) and cut them every `capacity` tokens.

    Returns doc_id, start, length, doc_tokens, ids_crc32 and, if asked for, ids
    (little-endian unsigned 32-bit numbers). Each document ends with the id
    `END`, so a null or empty text is one piece with one token. Repeated rows
    give repeated pieces. The tokenizer file must be readable on all workers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _TOKENS.get(tokenizer_path) or _TOKENS.setdefault(tokenizer_path, WordTokens(tokenizer_path))
        for batch in batches:
            data, offsets = utf8_rows(batch.column("text"))
            for low, high in slices(offsets):
                ids, ends = tokens.encode(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                of, starts, lengths, totals, sums, kept = [], [], [], [], [], []
                for row in range(high - low):
                    own = np.append(ids[ends[row]:ends[row + 1]], np.uint32(END)).astype("<u4")
                    for start in range(0, len(own), capacity):
                        piece = own[start:start + capacity].tobytes()
                        of.append(low + row)
                        starts.append(start)
                        lengths.append(len(piece) // 4)
                        totals.append(len(own))
                        sums.append(zlib.crc32(piece))
                        if with_ids:
                            kept.append(piece)
                columns = [batch.column("doc_id").take(pa.array(of, pa.int64())), pa.array(starts, pa.int64()),
                           pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(sums, pa.int64())]
                names = ["doc_id", "start", "length", "doc_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(kept, pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids_crc32 long" + ", ids binary" * with_ids)


def _best_pattern(prices: np.ndarray, widths: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable set of pieces that fits into `room`, by dynamic programming."""
    value = np.zeros(room + 1)
    last = np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = np.searchsorted(widths, space, "right")
        value[space] = value[space - 1]
        if fits:
            total = value[space - widths[:fits]] + prices[:fits]
            best = int(np.argmax(total))
            if total[best] > value[space] + 1e-12:
                value[space], last[space] = total[best], best
    pattern, space = np.zeros(len(widths)), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= widths[last[space]]
    return float(value[room]), pattern


def cutting_patterns(widths: np.ndarray, demand: np.ndarray, room: int, most_columns: int = 3000) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces per class) and how often to use each, covering `demand` exactly or with spare places.

    `widths` ascend and are at most `room`. Columns enter a revised simplex
    until none lowers the number of sequences; the basis always covers the demand.
    """
    count = len(widths)
    basis = np.diag((room // widths).astype(float))
    inverse = np.diag(1.0 / np.diag(basis))
    use = inverse @ demand
    for _ in range(most_columns):
        worth, pattern = _best_pattern(inverse.sum(axis=0), widths, room)
        if worth <= 1 + 1e-7:
            break
        change = inverse @ pattern
        steps = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        leave = int(np.argmin(steps))
        basis[:, leave] = pattern
        use = np.maximum(use - steps[leave] * change, 0)
        use[leave] = steps[leave]
        inverse[leave] /= change[leave]
        others = np.arange(count) != leave
        inverse[others] -= np.outer(change[others], inverse[leave])
    times = np.floor(use + 1e-9).astype(np.int64)
    chosen = [(basis[:, i].astype(np.int64), int(times[i])) for i in range(count) if times[i]]
    left = demand - sum((p * t for p, t in chosen), np.zeros(count, np.int64))
    left = np.maximum(left, 0)
    while left.any():  # fewer sequences than classes, largest pieces first
        pattern, space = np.zeros(count, np.int64), room
        for i in range(count - 1, -1, -1):
            pattern[i] = min(left[i], space // widths[i])
            space -= pattern[i] * widths[i]
        times = int(min(left[i] // pattern[i] for i in range(count) if pattern[i]))
        chosen.append((pattern, times))
        left = left - pattern * times
    return chosen


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to `pieces` (doc_id, start, length and any others).

    Pieces of a sequence lie side by side from offset 0 and have at most
    `capacity` tokens together. No pieces give no sequences.
    """
    spark = pieces.sparkSession
    step = max(1, capacity // CLASSES)
    stored = materialize(pieces.select(
        F.struct("*").alias("piece"), F.ceil(F.col("length") / step).cast("int").alias("class"),
        F.pmod(F.xxhash64("doc_id", "start"), F.lit(PARTS)).cast("int").alias("part")))
    # At most CLASSES x PARTS counts.
    counts = sorted(map(tuple, stored.groupBy("class", "part").count().collect()))
    widths = np.array(sorted({c for c, _, _ in counts}), np.int64)
    demand = np.zeros(len(widths), np.int64)
    begin = []
    for kind, part, n in counts:
        at = int(np.searchsorted(widths, kind))
        begin.append((kind, part, int(demand[at])))
        demand[at] += n
    places, sequence = [], 0
    taken = np.zeros(len(widths), np.int64)
    for pattern, times in (cutting_patterns(widths, demand, capacity // step) if counts else []):
        for i in np.flatnonzero(pattern):
            places.append((int(widths[i]), int(taken[i]), int(taken[i] + pattern[i] * times), int(pattern[i]), sequence))
            taken[i] += pattern[i] * times
        sequence += times
    begins = spark.createDataFrame(begin, "class int, part int, begin long")
    slots = spark.createDataFrame(places, "of int, low long, high long, each long, first long")
    within = F.row_number().over(Window.partitionBy("class", "part").orderBy("piece.doc_id", "piece.start")) - 1
    ranked = stored.join(F.broadcast(begins), ["class", "part"]).select(
        "piece", "class", (F.col("begin") + within).alias("rank"))
    # Bounded: one row per class in each of the patterns, which are fewer than twice the classes.
    placed = ranked.join(F.broadcast(slots), (F.col("class") == F.col("of")) & (F.col("rank") >= F.col("low"))
                         & (F.col("rank") < F.col("high")))
    placed = placed.select("piece", "class", "rank",
                           (F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("each"))).alias("sequence_id"))
    before = Window.partitionBy("sequence_id").orderBy(F.col("class").desc(), "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.select("piece.*", "sequence_id",
                         F.coalesce(F.sum("piece.length").over(before), F.lit(0)).cast("long").alias("offset"))
