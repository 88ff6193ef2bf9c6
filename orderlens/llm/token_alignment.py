"""Align the tokens of two tokenizers over the same texts and count which ids end together.

Both tokenizers cover the bytes of a text. Where a token of each ends at the same
byte, the text is cut; between two cuts lies a group, and its last tokens are a link.
Most groups are one token of each side with the same bytes. For these, an array made
once gives the id on the other side, so a task only adds them to a vector as long as the
vocabulary. The ids of all other links are counted as pairs, and only these are
shuffled as such.

In a link, the bytes of one token end those of the other. So the number of different
pairs is at most the number of bytes in both vocabularies, whatever the texts, and the
counts of all pairs fit into every task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrow_text import mix, segment_hashes, slices, utf8_rows

SPACE = 32
MOST_STRETCHES = 1 << 19
_SYMBOLS = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def _byte_level_alphabet() -> dict[str, int]:
    """Bytes by the visible characters that stand for them in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _byte_level_tokens(path: str) -> list[bytes]:
    alphabet = _byte_level_alphabet()
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    found = {i: bytes(alphabet[c] for c in token) for token, i in content["model"]["vocab"].items()}
    found |= {t["id"]: t["content"].encode() for t in content["added_tokens"]}
    return [found.get(i, b"") for i in range(max(found) + 1)]


def _piece_tokens(model) -> list[bytes]:
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]


def _same_bytes(first: list[bytes], second: list[bytes], skip) -> np.ndarray:
    """For every id of `first` the id of `second` with the same bytes, or -1."""
    ids = {token: i for i, token in enumerate(second) if not skip(i)}
    return np.array([ids.get(token, -1) for token in first], np.int64)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the lists, and the length of each list."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of values; `sizes` are the lengths of the runs."""
    total, ends = np.append(0, np.cumsum(values)), np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _shown(ids: np.ndarray) -> pa.Array:
    return pa.array(ids).cast(pa.large_string())


def _joined(texts: pa.Array, ends: np.ndarray, mark: str) -> pa.Array:
    """Texts joined in runs that end before each of `ends`."""
    runs = pa.LargeListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int64)), texts)
    return pc.binary_join(runs, pa.scalar(mark, pa.large_string()))


class AlignedStretches:
    """Tokens and links of stretches of text, computed once for each distinct one.

    A stretch starts at a space after a letter, digit or sign. Neither tokenizer joins
    characters across such a place, so that stretches can be tokenised on their own.
    """

    def __init__(self, byte_level_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_file(byte_level_path)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_path)
        first, second = _byte_level_tokens(byte_level_path), _piece_tokens(self.second)
        self.second_bytes = second
        self.first_length = np.array([len(t) for t in first], np.int64)
        self.second_length = np.array([len(t) for t in second], np.int64)
        self.same = _same_bytes(first, second, lambda i: self.second.is_byte(i) or self.second.is_control(i))
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.number = np.zeros(0, np.int64)
        self.sizes = np.zeros((0, 3), np.int64)
        self.whole = np.zeros(0, bool)
        self.links = np.zeros(0, np.int64)
        self.link_ends = np.zeros(1, np.int64)
        self.groups = pa.array([], pa.large_string())

    def _learn(self, hashes: np.ndarray, stretches: list[bytes]) -> None:
        texts = [s.decode("utf-8", "replace") for s in stretches]
        first = [e.ids for e in self.first.encode_batch(texts, add_special_tokens=False)]
        # The second tokenizer adds a space to every text, but not to an empty one.
        lone = [self.second.piece_to_id("▁")]
        second = [ids or lone for ids in self.second.encode([t[1:] for t in texts], num_threads=1)]
        (a, a_sizes), (b, b_sizes) = _flat(first), _flat(second)
        size = np.fromiter(map(len, stretches), np.int64, len(stretches))
        whole = (_sums(self.first_length[a], a_sizes) == size) & (_sums(self.second_length[b], b_sizes) == size)
        a, b = a[np.repeat(whole, a_sizes)], b[np.repeat(whole, b_sizes)]
        covered = np.frombuffer(b"".join(map(self.second_bytes.__getitem__, b.tolist())), np.uint8)
        other = covered != np.frombuffer(b"".join(compress(stretches, whole)), np.uint8)
        if other.any():
            same = whole.copy()
            same[np.repeat(np.flatnonzero(whole), size[whole])[other]] = False
            a, b = a[np.repeat(same[whole], a_sizes[whole])], b[np.repeat(same[whole], b_sizes[whole])]
            whole = same
        a_ends, b_ends = np.cumsum(self.first_length[a]), np.cumsum(self.second_length[b])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        at_a, at_b = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        last = np.zeros(len(stretches), np.int64)
        last[whole] = np.diff(np.searchsorted(cuts, np.cumsum(size[whole]), "right"), prepend=0)

        group_ends = np.cumsum(last)
        shown = pc.binary_join_element_wise(_joined(_shown(a), at_a + 1, ","), _joined(_shown(b), at_b + 1, ","),
                                            pa.scalar("|", pa.large_string()))
        self.groups = pa.concat_arrays([self.groups, _joined(shown, group_ends, ";")])

        lengths = np.column_stack([a_sizes, b_sizes])
        self.sizes = np.concatenate([self.sizes, np.column_stack([lengths, last])])
        self.whole = np.concatenate([self.whole, whole])
        self.links = np.concatenate([self.links, a[at_a] * len(self.second_length) + b[at_b]])
        self.link_ends = np.concatenate([self.link_ends, self.link_ends[-1] + group_ends])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.number = np.concatenate([self.number, len(self.number) + np.arange(len(hashes))])[order]
        self.known = known[order]

    def stretches(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the distinct stretches of a slice, which of them each stretch is, and the bounds of each row among these."""
        before, earlier = np.roll(data, 1), np.roll(data, 2)
        solid = ((before > SPACE) & (before < 127)) | ((before > 127) & (earlier >= 0xC3) & (earlier <= 0xDF))
        first = (data == SPACE) & solid
        first[bounds[:-1]] = True
        starts = np.flatnonzero(first)
        distinct, example, of = np.unique(segment_hashes(data, starts, _SYMBOLS), return_index=True, return_inverse=True)
        if len(self.known) > MOST_STRETCHES:
            self._clear()
        at = np.searchsorted(self.known, distinct)
        fresh = at == len(self.known)
        fresh[~fresh] = self.known[at[~fresh]] != distinct[~fresh]
        if fresh.any():
            ends = np.append(starts[1:], len(data))
            raw = data.tobytes()
            self._learn(distinct[fresh], [raw[starts[i]:ends[i]] for i in example[fresh]])
            at = np.searchsorted(self.known, distinct)
        return self.number[at], of, np.searchsorted(starts, bounds)

    def links_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links of these stretches, and the place in `numbers` that each belongs to."""
        low, count = self.link_ends[numbers], np.diff(self.link_ends)[numbers]
        total = np.cumsum(count)
        places = np.arange(total[-1] if len(total) else 0) + np.repeat(low - (total - count), count)
        return self.links[places], np.repeat(np.arange(len(numbers)), count)


_ALIGNED: dict[tuple[str, str], AlignedStretches] = {}


def _slices(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]):
    """Per slice of rows: the tokens of its stretches, and which rows have tokens at all."""
    aligned = _ALIGNED.get(paths) or _ALIGNED.setdefault(paths, AlignedStretches(*paths))
    for batch in batches:
        text = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
        filled = pc.greater(pc.binary_length(text), 0).to_numpy(zero_copy_only=False)
        data, offsets = utf8_rows(pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), text,
                                                              pa.scalar("", pa.large_string())))
        for low, high in slices(offsets):
            numbers, of, ends = aligned.stretches(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
            broken = np.add.reduceat(~aligned.whole[numbers][of], ends[:-1]) > 0
            yield aligned, batch, low, high, numbers, of, ends, filled[low:high] & ~broken


def count_links(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """How often each pair of ids ends together in the texts of `docs`.

    Returns first_id, second_id, n. `byte_level_path` names a byte-level tokenizer file and
    `piece_path` a sentence-piece model with identity normalisation, both readable on all workers.
    Rows whose text is null, empty or not covered byte by byte by both tokenizers count for nothing.
    """
    paths = (byte_level_path, piece_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, other, times, width = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        for aligned, _, _, _, numbers, of, ends, used in _slices(batches, paths):
            if not len(same):
                same, width = np.zeros(len(aligned.same), np.int64), len(aligned.second_length)
            seen = np.bincount(of[np.repeat(used, np.diff(ends))], minlength=len(numbers))
            links, place = aligned.links_of(numbers)
            alike = aligned.same[links // width] == links % width
            np.add.at(same, links[alike] // width, seen[place[alike]])
            other, index = np.unique(np.concatenate([other, links[~alike]]), return_inverse=True)
            times = np.bincount(index, np.concatenate([times, seen[place[~alike]]]), len(other)).astype(np.int64)
        ids = np.flatnonzero(same)
        other, times = other[times > 0], times[times > 0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([ids, other // width]), pa.int32()),
             pa.array(np.concatenate([ids * 0 - 1, other % width]), pa.int32()),
             pa.array(np.concatenate([same[ids], times]), pa.int64())], names=["first_id", "second_id", "n"])

    counts = docs.select("text").mapInArrow(count, "first_id int, second_id int, n long")
    return (counts.groupBy("first_id", "second_id").agg(F.sum("n").alias("n"))
            .mapInArrow(_fill_same(paths), "first_id int, second_id int, n long"))


def _fill_same(paths: tuple[str, str]):
    """Replace the mark of one-to-one groups by the id that has the same bytes."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aligned = _ALIGNED.get(paths) or _ALIGNED.setdefault(paths, AlignedStretches(*paths))
            first, second = (batch.column(i).to_numpy() for i in (0, 1))
            second = np.where(second < 0, aligned.same[first], second)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(second, pa.int32()), batch.column(2)],
                                             names=["first_id", "second_id", "n"])
    return fill


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Groups and links of the tokens of every text, for `docs` with doc_id and text.

    Returns doc_id, n_first, n_second (tokens), n_groups, n_links, n_best (links whose pair
    is the most frequent one of its second id over all texts, ties included), count_sum (of the pairs'
    counts over the links) and groups: ids as `1,2|3;4|5,6`, first tokenizer to the left.
    A text that is null, empty, or not covered byte by byte by both tokenizers has no tokens: zeros and ''.
    Repeated rows count again; other columns play no part. Tokenizer files: see `count_links`.
    """
    paths = (byte_level_path, piece_path)
    # At most one row for each byte of the two vocabularies, see above.
    counts = count_links(docs, *paths).toArrow()
    first, second, n = (counts.column(i).to_numpy().astype(np.int64) for i in range(3))
    order = np.lexsort((second, first))
    table = docs.sparkSession.sparkContext.broadcast((first[order], second[order], n[order]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = None
        for aligned, batch, low, high, numbers, of, ends, used in _slices(batches, paths):
            if codes is None:
                width = len(aligned.second_length)
                first, second, n = table.value
                codes, best = first * width + second, np.zeros(width, np.int64)
                np.maximum.at(best, second, n)
            links, place = aligned.links_of(numbers)
            at = np.minimum(np.searchsorted(codes, links), max(len(codes) - 1, 0))
            # Stretches that occur only in texts without tokens may have links that were not counted.
            count = np.where(codes[at] == links, n[at], 0) if len(codes) else np.zeros(len(links), np.int64)
            total, top = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
            np.add.at(total, place, count)
            np.add.at(top, place, count == best[links % width])
            per_stretch = np.column_stack([aligned.sizes[numbers], top, total])
            per_row = np.add.reduceat(per_stretch[of], ends[:-1]) * used[:, None]
            groups = _joined(aligned.groups.take(pa.array(numbers[of])), ends[1:], ";")
            texts = pc.if_else(pa.array(used), groups, pa.scalar("", pa.large_string())).cast(pa.string())
            columns = [pa.array(per_row[:, i], pa.int64()) for i in (0, 1, 2, 2, 3, 4)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(low, high - low), *columns, texts],
                names=["doc_id", "n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, n_first long, n_second long, n_groups long, n_links long, n_best long, "
               "count_sum long, groups string")
