"""Score the quality of texts by attention-based multiple-instance learning.

A document is a bag of passages of which only the bag has a label. Every
passage is encoded: frequencies of pairs of character classes and measures of
repetition go through a small hidden layer. Gated attention, learned from the
document labels alone, weighs the passages, and the weighted sum is classified. So
a few bad passages can decide about a long text.

The fit takes at most `SAMPLE` labelled documents, picked by a hash of their id,
with equal shares of both labels as far as there are enough, and at most `FIT_BYTES`
of text. Scores take in every passage: long texts are read in runs, and the
weighted sum is carried from run to run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.arrow_text import FOLDED_SYMBOLS, mix, segment_hashes, slices, utf8_rows, word_starts

PASSAGE_BYTES = 600
RUN_BYTES = 1 << 20      # longer texts are read in several runs
SAMPLE = 4000
FIT_BYTES = 32 << 20     # the fit holds its passages in memory, at about nine times their size in the worst batch
HIDDEN, GATES = 32, 16
EPOCHS, BATCH, RATE, DECAY = 14, 64, 0.004, 1e-4


def _classes() -> np.ndarray:
    """Classes of bytes: letters by case, digits, white space, others one by one or in groups."""
    groups = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", "\t\r\v\f", ".", ",",
              ";:", "!", "?", "'\"`", "()[]{}", "-_", "/\\", "|", "#", "$", "%", "&", "*", "<>=+~^", "@"]
    table = np.full(256, len(groups))
    for number, group in enumerate(groups):
        table[list(group.encode())] = number
    return table


_CLASS = _classes()
_KINDS = int(_CLASS.max()) + 1
INPUTS = _KINDS * _KINDS + 3


def passages(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, last row, passage counts per row, inputs per passage). Empty texts have one passage.

    A text of more than `RUN_BYTES` comes alone and in several runs, each of whole passages.
    """
    data, offsets = utf8_rows(column)
    for low, high in slices(offsets, max_bytes=RUN_BYTES, max_rows=1024):
        part, bounds = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        size = np.diff(bounds)
        count = np.maximum(-(-size // PASSAGE_BYTES), 1)
        if len(part) > RUN_BYTES:
            run = max(1, RUN_BYTES // PASSAGE_BYTES)
            for first in range(0, int(count[0]), run):
                edges = -(-np.arange(first, min(first + run, int(count[0])) + 1) * len(part) // count[0])
                passage = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
                yield low, high, np.array([len(edges) - 1]), _inputs(
                    part[edges[0]:edges[-1]], np.array([0, edges[-1] - edges[0]]), passage, len(edges) - 1)
            continue
        first = np.cumsum(count) - count
        at = np.arange(len(part)) - np.repeat(bounds[:-1], size)
        passage = np.repeat(first, size) + at * np.repeat(count, size) // np.maximum(np.repeat(size, size), 1)
        yield low, high, count, _inputs(part, bounds, passage, int(count.sum()))


def _inputs(part: np.ndarray, bounds: np.ndarray, passage: np.ndarray, total: int) -> np.ndarray:
    """Inputs of `total` passages; `passage` has the number of each byte's passage."""
    kind = _CLASS[part]
    inside = passage[1:] == passage[:-1]
    pairs = np.bincount((passage[:-1] * _KINDS * _KINDS + kind[:-1] * _KINDS + kind[1:])[inside],
                        minlength=total * _KINDS * _KINDS).reshape(total, -1)
    inputs = np.zeros((total, INPUTS), np.float32)
    inputs[:, :-3] = np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1))

    starts = word_starts(part, bounds)
    words, of = segment_hashes(part, starts, FOLDED_SYMBOLS), passage[starts]
    number = np.maximum(np.bincount(of, minlength=total), 1)
    _, example = np.unique(mix(words + of.astype(np.uint64)), return_index=True)
    inputs[:, -3] = np.bincount(of[example], minlength=total) / number
    same = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    inputs[:, -2] = np.bincount(of[1:][same], minlength=total) / number
    inputs[:, -1] = np.minimum(np.bincount(passage, minlength=total) / number / 20, 2)
    return inputs


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights: encoder (w, b), gates (v, u, g) and classifier (c, d)."""

    weights: dict[str, np.ndarray]

    def forward(self, inputs: np.ndarray, count: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        first = np.cumsum(count) - count
        bag = np.repeat(np.arange(len(count)), count)
        code = np.tanh(inputs @ w["w"] + w["b"])
        content, gate = np.tanh(code @ w["v"]), _sigmoid(code @ w["u"])
        energy = (content * gate) @ w["g"]
        peak = np.maximum.reduceat(energy, first)
        share = np.exp(energy - peak[bag])
        total = np.add.reduceat(share, first)
        share /= total[bag]
        whole = np.add.reduceat(share[:, None] * code, first)
        return {"first": first, "bag": bag, "code": code, "content": content, "gate": gate, "share": share,
                "peak": peak, "total": total, "whole": whole, "score": _sigmoid(whole @ w["c"] + w["d"])}

    def scores(self, column: pa.Array) -> np.ndarray:
        """Scores of texts. Runs of one text are joined by their softmax sums, each relative to its peak."""
        peak, total = np.full(len(column), -np.inf), np.zeros(len(column))
        whole = np.zeros((len(column), HIDDEN))
        for low, high, count, inputs in passages(column):
            run, rows = self.forward(inputs, count), slice(low, high)
            top = np.maximum(peak[rows], run["peak"])
            before, now = total[rows] * np.exp(peak[rows] - top), run["total"] * np.exp(run["peak"] - top)
            peak[rows], total[rows] = top, before + now
            whole[rows] += (now / total[rows])[:, None] * (run["whole"] - whole[rows])
        return _sigmoid(whole @ self.weights["c"] + self.weights["d"])

    def slopes(self, inputs: np.ndarray, count: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss."""
        w, f = self.weights, self.forward(inputs, count)
        error = (f["score"] - labels) / len(labels)
        whole = (error[:, None] * w["c"])[f["bag"]]
        share = (f["code"] * whole).sum(axis=1)
        energy = f["share"] * (share - np.add.reduceat(f["share"] * share, f["first"])[f["bag"]])
        gated = energy[:, None] * w["g"]
        content = gated * f["gate"] * (1 - f["content"] ** 2)
        gate = gated * f["content"] * f["gate"] * (1 - f["gate"])
        code = (f["share"][:, None] * whole + content @ w["v"].T + gate @ w["u"].T) * (1 - f["code"] ** 2)
        return {"w": inputs.T @ code, "b": code.sum(axis=0), "v": f["code"].T @ content, "u": f["code"].T @ gate,
                "g": (f["content"] * f["gate"]).T @ energy, "c": f["whole"].T @ error, "d": error.sum(keepdims=True)}


def train(bags: list[tuple[np.ndarray, int]]) -> AttentionModel:
    """Fit on (inputs of the passages, label) with Adam; the order and the start are seeded."""
    draw = np.random.default_rng(5)
    start = lambda *shape: draw.standard_normal(shape) / np.sqrt(shape[0])
    model = AttentionModel({"w": start(INPUTS, HIDDEN) * 3, "b": np.zeros(HIDDEN), "v": start(HIDDEN, GATES),
                            "u": start(HIDDEN, GATES), "g": start(GATES), "c": start(HIDDEN), "d": np.zeros(1)})
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step = 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(bags))
        for at in range(0, len(order), BATCH):
            batch = [bags[i] for i in order[at:at + BATCH]]
            slopes = model.slopes(np.concatenate([b for b, _ in batch]).astype(np.float64),
                                  np.array([len(b) for b, _ in batch]), np.array([y for _, y in batch], float))
            step += 1
            for k, slope in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope * slope
                model.weights[k] -= RATE * (mean[k] / (1 - 0.9 ** step) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8) + DECAY * model.weights[k])
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AttentionModel:
    """Learn from `docs` (doc_id, text) with a label in `labels` (doc_id, quality of 0 or 1).

    Rows without a label are left out, a null text is empty. Without any label all scores are near one half.
    Where the sample has more than `FIT_BYTES` of text, fewer documents are taken, each of them whole; a single
    text beyond that size is not learned from.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [[] for _ in range(len(batch))]
            for low, _, count, inputs in passages(batch.column("text")):
                for row, own in enumerate(np.split(inputs, np.cumsum(count)[:-1]), low):
                    bags[row].append(own.astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"),
                                              pa.array(map(b"".join, bags), pa.binary())], names=["doc_id", "quality", "bag"])

    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality").cast("int")).alias("quality"))
    place = F.row_number().over(Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").withColumn("place", place)
              .where(F.col("place") <= sample).orderBy("place").limit(sample).select("doc_id", "quality", "place"))
    # Bounded: at most `sample` ids, here and in the window.
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")).join(
        F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality", "place").agg(F.sum("size").alias("size"))
    before = Window.orderBy("place", "quality").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chosen = sizes.where(F.col("size") <= FIT_BYTES).withColumn("sum", F.sum("size").over(before)).where(
        F.col("sum") <= FIT_BYTES).select("doc_id", "quality")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, quality int, bag binary").collect()
    rows.sort(key=lambda r: (r.doc_id, bytes(r.bag)))
    return train([(np.frombuffer(r.bag, np.float16).reshape(-1, INPUTS), r.quality) for r in rows])


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return doc_id and score (0 to 1, higher is better) for every row of `docs` (doc_id, text).

    Null and empty texts are scored as one passage without characters.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(batch.column("text")))],
                                             names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
