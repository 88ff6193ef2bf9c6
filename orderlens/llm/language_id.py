"""Identify the language of texts with sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three letters, word
gaps included. Document frequencies come from all labelled training documents.
The weights are fitted with follow-the-regularised-leader: L1 keeps most of
them at zero, L2 keeps the rest small. One temperature, fitted on training
documents left out of the descent, turns scores into calibrated probabilities.

The fit uses at most `SAMPLE_PER_LANGUAGE` documents of each language, picked by
a hash of their id; counting, fitting data and predictions are made by Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.arrow_text import slices, utf8_rows

FEATURES = 8192
LONGEST_GRAM = 3
SAMPLE_PER_LANGUAGE = 600
EPOCHS, STEP, SMOOTH, L1, L2 = 4, 0.5, 1.0, 0.002, 0.002
UNDETERMINED = "und"


def _fold_table() -> np.ndarray:
    """Lower-cased letters of the basic plane; everything else is 0, a gap."""
    table = np.zeros(0x10000, np.uint32)
    for code in range(0x10000):
        if chr(code).isalpha():
            low = chr(code).lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


_FOLD = _fold_table()


def _letters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded letters of a slice and the row bounds among them."""
    raw = data.tobytes()
    try:
        codes = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    except UnicodeDecodeError:  # bytes that are no text count as gaps
        rows = [raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])]
        codes = np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32)
        ends = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
    folded = _FOLD[np.minimum(codes, 0xFFFF)]
    for place in np.flatnonzero(codes > 0xFFFF):
        folded[place] = codes[place] if chr(codes[place]).isalpha() else 0
    return folded, ends


def gram_counts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, last row, counts of each hashed n-gram, whether the row has a letter)."""
    data, offsets = utf8_rows(column)
    for low, high in slices(offsets, max_bytes=256 << 10, max_rows=128):
        bounds = offsets[low:high + 1] - offsets[low]
        letters, ends = _letters(data[offsets[low]:offsets[high]], bounds)
        rows = high - low
        row = np.repeat(np.arange(rows, dtype=np.int64), np.diff(ends))
        counts = np.zeros(rows * FEATURES, np.int64)
        code = np.zeros(len(letters), np.uint32)
        some = np.zeros(len(letters), bool)
        for n in range(1, LONGEST_GRAM + 1):
            if len(letters) < n:
                break
            last = letters[n - 1:]
            code = (code[:len(last)] * np.uint32(0x01000193)) ^ (last * np.uint32(0x9E3779B1) + np.uint32(n))
            some = some[:len(last)] | (last > 0)
            whole = some & (row[:len(last)] == row[n - 1:])
            slot = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(19)
            counts += np.bincount(row[:len(last)][whole] * FEATURES + slot[whole], minlength=rows * FEATURES)
        has_letter = np.bincount(row[letters > 0], minlength=rows) > 0
        yield low, high, counts.reshape(rows, FEATURES), has_letter


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        scores = (_vectors(counts, self.idf) @ self.weights + self.bias) / self.temperature
        return _softmax(scores)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = np.log1p(counts.astype(np.float32)) * idf
    return values / np.maximum(np.sqrt((values * values).sum(axis=1, keepdims=True)), 1e-9)


def _softmax(scores: np.ndarray) -> np.ndarray:
    high = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return high / high.sum(axis=-1, keepdims=True)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for _, _, counts, _ in gram_counts(batch.column("text")):
            total += (counts > 0).sum(axis=0)
            rows += len(counts)
    yield pa.RecordBatch.from_pydict({"feature": np.arange(-1, FEATURES), "n": np.concatenate([[rows], total])})


def _sparse_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(r.nonzero()[0].astype(np.int32), r) for _, _, counts, _ in gram_counts(batch.column("text"))
                for r in counts]
        yield pa.RecordBatch.from_pydict({
            "language": batch.column("language"), "place": batch.column("place"),
            "at": pa.array([at.tobytes() for at, _ in rows], pa.binary()),
            "count": pa.array([r[at].astype(np.int32).tobytes() for at, r in rows], pa.binary())})


def _follow_the_leader(samples: list[tuple[np.ndarray, np.ndarray, int]], classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias from per-coordinate FTRL with elastic-net penalties, one sample at a time."""
    lead = np.zeros((FEATURES + 1, classes))
    power = np.zeros((FEATURES + 1, classes))

    def weights(at):
        z, n = lead[at], power[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((SMOOTH + np.sqrt(n)) / STEP + L2))

    order = np.random.default_rng(11)
    for _ in range(EPOCHS):
        for i in order.permutation(len(samples)):
            at, values, truth = samples[i]
            now = weights(at)
            error = _softmax(values @ now)
            error[truth] -= 1.0
            slope = values[:, None] * error
            square = slope * slope
            lead[at] += slope - (np.sqrt(power[at] + square) - np.sqrt(power[at])) / STEP * now
            power[at] += square
    final = weights(np.arange(FEATURES + 1))
    return final[:-1].astype(np.float32), final[-1].astype(np.float32)


def _temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The temperature with the least log loss on documents outside the fit.

    The truth counts as right with (n + 1) / (n + 2), so that a sample without
    a single error doesn't ask for endless certainty.
    """
    if not len(truth):
        return 1.0
    count, classes = scores.shape
    target = np.full((count, classes), 1 / (count + 2) / max(classes - 1, 1))
    target[np.arange(count), truth] = (count + 1) / (count + 2)
    steps = np.exp(np.linspace(np.log(0.02), np.log(5.0), 120))
    losses = [-(target * np.log(np.maximum(_softmax(scores / t), 1e-12))).sum() for t in steps]
    return float(steps[int(np.argmin(losses))])


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on `labelled` (doc_id, text, lang); rows without text or lang are left out.

    Without any labelled text, every text with a letter is `und` with score 1.
    """
    known = labelled.select("doc_id", "text", F.col("lang").alias("language")).where(
        "text IS NOT NULL AND language IS NOT NULL")
    frequency = {r.feature: r.n for r in known.select("text").mapInArrow(
        _document_frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    if not frequency.get(-1):
        return LanguageModel((UNDETERMINED,), np.ones(FEATURES, np.float32), np.zeros((FEATURES, 1), np.float32),
                             np.zeros(1, np.float32), 1.0)
    idf = np.array([np.log((1 + frequency[-1]) / (1 + frequency[i])) + 1 for i in range(FEATURES)], np.float32)

    place = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.select("doc_id", "language").withColumn("place", place).where(F.col("place") <= per_language)
    # Bounded: `per_language` ids for each language.
    picked = known.join(F.broadcast(chosen), ["doc_id", "language"]).select("text", "language", "place")
    rows = picked.mapInArrow(_sparse_counts, "language string, place int, at binary, count binary").collect()
    rows.sort(key=lambda r: (r.language, r.place, bytes(r.at)))
    languages = tuple(sorted({r.language for r in rows}))

    fit, left_out = [], []
    for r in rows:
        at = np.frombuffer(r.at, np.int32)
        values = np.log1p(np.frombuffer(r["count"], np.int32)) * idf[at]
        values = values / max(np.sqrt((values * values).sum()), 1e-9)
        sample = (np.append(at, FEATURES), np.append(values, 1.0), languages.index(r.language))
        (left_out if r.place % 5 == 0 else fit).append(sample)
    weights, bias = _follow_the_leader(fit, len(languages))
    table = np.vstack([weights, bias[None, :]])
    scores = np.array([values @ table[at] for at, values, _ in left_out])
    return LanguageModel(languages, idf, weights, bias, _temperature(scores, np.array([t for *_, t in left_out], int)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `row` (all columns of `docs`), lang_pred and score for every row of `docs`.

    A null text, or one without any letter, is `und` with score 0. Repeated
    rows get equal results; an empty table gives no rows.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            best = np.full(batch.num_rows, len(names) - 1)
            score = np.zeros(batch.num_rows)
            for low, high, counts, has_letter in gram_counts(batch.column("text")):
                chance = model.probabilities(counts)
                best[low:high] = np.where(has_letter, chance.argmax(axis=1), len(names) - 1)
                score[low:high] = np.where(has_letter, chance.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))],
                names=["row", "lang_pred", "score"])

    packed = docs.select(F.struct("*").alias("row"), "text")
    return packed.mapInArrow(predict, f"row {packed.schema['row'].dataType.simpleString()}, lang_pred string, score double")
