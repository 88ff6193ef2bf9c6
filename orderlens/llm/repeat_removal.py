"""Find byte strings that repeat across documents, with enhanced suffix arrays, and remove them.

Suffixes of all texts can't be sorted in one place, so strings that repeat are
first brought together. Of the `SEED`-byte strings in a window of `least` bytes the one
with the smallest hash is its seed. Equal windows have equal seeds, at equal
places. All windows with a given seed lie in its context: a few bytes before and `least` after.

- A context that a smaller document has as a whole repeats in full.
- Where only the seed is shared, the contexts of one seed form a small text
  collection of their own. Its suffixes are sorted, with the lengths of common
  prefixes of neighbours, and one scan with a stack yields the tree of
  common-prefix intervals. An interval whose occurrences are preceded by
  different bytes is a maximal repeat and lists all its occurrences.

Together these cover every string of `least` bytes that starts in more than one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize, release_shuffles
from orderlens.llm.arrow_text import mix, slices, utf8_rows

LEAST = 50
SEED = 16
RUN = 1 << 16            # suffixes sorted at once, unless more share their first bytes
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(0xFFFFFFFF)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash of `width` values from each position on, built from spans of doubling length."""
    shift = lambda n: np.uint64(pow(int(_BASE), n, 1 << 64))
    total, done, hashes, span = None, 0, values, 1
    while True:
        if width & 1:
            total = hashes if total is None else total[:len(values) - done - span + 1] + hashes[done:] * shift(done)
            done += span
        width >>= 1
        if not width:
            return mix(total)
        hashes = hashes[:len(hashes) - span] + hashes[span:] * shift(span)
        span *= 2


def seeds(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest hash, the leftmost if equal, of every run of `width` hashes."""
    low = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[:span - width], low[width - span:])
    return np.unique(low & _PLACE).astype(np.int64)


def _contexts(least: int, seed: int):
    before = least - seed
    # Places in a context of windows of `seed` bytes that cover all of it, and a weight for each.
    cover = np.append(np.arange(0, 2 * before, seed), 2 * before)
    weights = mix(np.arange(1, len(cover) + 1, dtype=np.uint64)) | np.uint64(1)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_rows(batch.column("text"))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for low, high in slices(offsets, max_bytes=1 << 20):
                found = [np.zeros((0, 4), np.int64)]
                for row in range(low, high):
                    text = data[offsets[row]:offsets[row + 1]]
                    if len(text) < least:
                        continue
                    # Beyond the ends of a text, zeros stand for missing bytes.
                    padded = np.concatenate([np.zeros(before, np.uint64), _VALUES[text], np.zeros(least, np.uint64)])
                    windows = window_hashes(padded, seed)
                    at = seeds(windows[before:before + len(text) - seed + 1], least - seed + 1)
                    sums = mix((windows[at[:, None] + cover] * weights).sum(axis=1, dtype=np.uint64))
                    found.append(np.stack([windows[before + at].astype(np.int64), sums.astype(np.int64),
                                           np.full(len(at), ids[row], np.int64), at], axis=1))
                rows = np.concatenate(found)
                # In this order the bytes that neighbouring rows share lie together, which compresses best.
                yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1]),
                                                  pa.array(rows[:, 3].astype(np.int32)), pa.array(rows[:, 2])],
                                                 names=["seed", "context", "at", "doc_id"])
    return contexts


def _repeated_suffixes(texts: list[bytes], least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Suffixes whose first `least` bytes repeat, sorted, in runs of bounded size that no repeat crosses.

    Yields text, position, the byte before and the length of the prefix shared with the next suffix.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    at = np.flatnonzero(ends[owner] - np.arange(len(data)) >= least)
    if not len(at):
        return
    heads = window_hashes(_VALUES[data], least)[at]
    order = np.argsort(heads, kind="stable")
    heads, at = heads[order], at[order]
    same = heads[1:] == heads[:-1]
    repeats = np.append(False, same) | np.append(same, False)
    heads, at = heads[repeats], at[repeats]
    edges = np.append(np.flatnonzero(np.append(True, heads[1:] != heads[:-1])[:len(heads)]), len(heads))
    tail = np.arange(least, max(sizes.max(), least + 1))
    low = 0
    while low < len(heads):
        high = edges[max(np.searchsorted(edges, low + RUN, "right") - 1, np.searchsorted(edges, low, "right"))]
        own, group = at[low:high], np.searchsorted(edges, np.arange(low, high), "right").astype(">u4")
        # A suffix sorts by its head, then by the bytes that follow; 0 marks the end of a text.
        follow = own[:, None] + tail
        rest = np.where(follow < ends[owner[own]][:, None], data[np.minimum(follow, len(data) - 1)] + np.uint8(1), np.uint8(0))
        keys = np.ascontiguousarray(np.concatenate([group.view(np.uint8).reshape(-1, 4), rest], axis=1))
        order = np.argsort(keys.view(f"S{keys.shape[1]}").ravel(), kind="stable")
        own, keys = own[order], keys[order]
        differ = keys[1:] != keys[:-1]
        first = np.where(differ.any(axis=1), differ.argmax(axis=1), keys.shape[1]) - 4
        shared = np.where(first < 0, 0, least + np.minimum(first, ends[owner[own[:-1]]] - own[:-1] - least))
        start = own - (ends - sizes)[owner[own]]
        yield owner[own], start, np.where(start > 0, data[own - 1].astype(np.int64), -1 - owner[own]), np.append(shared, 0)
        low = high


def repeat_intervals(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Maximal repeats of `least` or more bytes: their length, and text and position of all occurrences.

    Scans the interval tree of the suffix array with common-prefix lengths with a stack.
    """
    for owner, start, previous, common in _repeated_suffixes(texts, least):
        before = previous.tolist()
        stack: list[tuple[int, int]] = []  # open intervals: length of the common prefix, first suffix
        for i, shared in enumerate(common.tolist()):
            first = i
            while stack and stack[-1][0] > shared:
                deep, first = stack.pop()
                if before[first] != before[i] or len(set(before[first:i + 1])) > 1:
                    yield deep, owner[first:i + 1], start[first:i + 1]
            if shared and (not stack or stack[-1][0] < shared):
                stack.append((shared, first))


def _covered(least: int):
    def covered(rows: pd.DataFrame) -> pd.DataFrame:
        docs, starts = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
        found = [np.zeros((0, 3), np.int64)]
        for size, texts, places in repeat_intervals(list(rows["text"]), least):
            owners = docs[texts]
            later = owners > owners.min()
            if later.any():
                start = starts[texts[later]] + places[later]
                found.append(np.stack([owners[later], start, start + size], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["doc_id", "start", "stop"]).drop_duplicates()
    return covered


def _cut(least: int, seed: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text"), batch.column("doc_id")
            for row, places in enumerate(batch.column("open")):
                if places.as_py():
                    raw, at = texts[row].as_py().encode(), places.values.to_numpy()
                    starts = np.maximum(at.astype(np.int64) - (least - seed), 0)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("seeds")[row].values, pa.array(np.full(len(at), ids[row].as_py(), np.int64)),
                         pa.array(starts), pa.array([raw[a:b] for a, b in zip(starts, at + least)], pa.binary())],
                        names=["seed", "doc_id", "start", "text"])
    return cut


def _remove(least: int, seed: int):
    def places(scalar: pa.Scalar) -> np.ndarray:
        return scalar.values.to_numpy().astype(np.int64) if scalar.is_valid else np.zeros(0, np.int64)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, whole, starts, stops in zip(*(batch.column(c) for c in ("text", "whole", "starts", "stops"))):
                raw, at = (text.as_py() or "").encode(), places(whole)
                low = np.concatenate([np.maximum(at - (least - seed), 0), places(starts)])
                high = np.minimum(np.concatenate([at + least, places(stops)]), len(raw))
                order = np.argsort(low)
                low, reach = low[order], np.maximum.accumulate(high[order])
                first = np.flatnonzero(np.append(True, low[1:] > reach[:-1])) if len(low) else np.zeros(0, np.int64)
                low, high = low[first], reach[np.append(first[1:], len(reach)) - 1] if len(first) else low
                kept = b"".join(raw[a:b] for a, b in zip([0, *high.tolist()], [*low.tolist(), len(raw)]))
                rows.append((len(raw), len(raw) - len(kept), len(low), kept))
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return remove


def _shared_seeds(docs: DataFrame, least: int, seed: int) -> DataFrame:
    """Seeds that decide something, one row per document.

    `whole` lists places whose context a smaller document has too, `open` and
    `seeds` those where another document has the seed in a different context.
    """
    found = docs.where("doc_id IS NOT NULL").mapInArrow(_contexts(least, seed), "seed long, context long, at int, doc_id long")
    by_seed = Window.partitionBy("seed")
    lows = found.select("*", F.min("doc_id").over(by_seed).alias("low"), F.max("doc_id").over(by_seed).alias("high")).where(
        "low < high")
    # The same partitioning by seed serves the contexts within it.
    ranked = lows.select("*", F.min("doc_id").over(Window.partitionBy("seed", "context")).alias("twin"))
    shared = ranked.select("seed", "doc_id", "at", (F.col("twin") < F.col("doc_id")).alias("same"),
                           (F.min("context").over(by_seed) < F.max("context").over(by_seed)).alias("mixed"))
    # Dealt out before they are listed: single rows take less room than many short lists.
    rows = shared.where("same OR mixed").select("doc_id", "at", F.expr("if(same, null, seed)").alias("seed")).repartition("doc_id")
    return rows.groupBy("doc_id").agg(F.collect_list(F.expr("if(seed IS NULL, at, null)")).alias("whole"),
                                      F.collect_list(F.expr("if(seed IS NULL, null, at)")).alias("open"),
                                      F.collect_list("seed").alias("seeds"))


def remove_repeats(docs: DataFrame, least: int = LEAST, seed: int = SEED) -> DataFrame:
    """Return doc_id, n_bytes, n_removed, n_spans and kept (the bytes that stay) per row of `docs`.

    Every byte covered by a string of `least` bytes that also starts in a
    document with a smaller doc_id goes, judged on the texts as given.
    Null and empty texts, and those shorter than `least`, stay as they are. doc_id must be
    unique; a text without doc_id stays and takes nothing from others.
    """
    text = docs.select("doc_id", "text")
    marks = materialize(_shared_seeds(text, least, seed))
    release_shuffles(docs.sparkSession)  # the seeds take twice the room of the texts
    # Both joins are left joins of the same columns, so that texts are shuffled once for the two.
    pieces = text.join(marks.select("doc_id", "open", "seeds"), "doc_id", "left").mapInArrow(
        _cut(least, seed), "seed long, doc_id long, start long, text binary")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 8
    spans = pieces.groupBy(F.pmod("seed", F.lit(parts)).alias("part")).applyInPandas(
        _covered(least), "doc_id long, start long, stop long")
    listed = spans.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    return text.join(marks.select("doc_id", "whole"), "doc_id", "left").join(listed, "doc_id", "left").select(
        "doc_id", "text", "whole", "starts", "stops").mapInArrow(
        _remove(least, seed), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
