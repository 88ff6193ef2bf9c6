"""Text columns of Arrow batches as byte arrays, and word hashes over them.

Operators that scan whole texts with numpy share these helpers. They work on
slices of a few megabytes, so memory per task does not depend on batch sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096

# Space and the control characters from tab to carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _symbols(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    values = mix((codes + np.uint64(1)) * _ODD)
    values[WHITE] = 0
    return values


SYMBOLS = _symbols(fold_case=False)
FOLDED_SYMBOLS = _symbols(fold_case=True)


def utf8_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets; null rows are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), rows


def slices(offsets: np.ndarray, max_bytes: int = SLICE_BYTES,
           max_rows: int = SLICE_ROWS) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most `max_bytes`; a longer row is a range of its own."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        fits = int(np.searchsorted(offsets, offsets[low] + max_bytes, "right")) - 1
        high = min(max(low + 1, fits), low + max_rows, rows)
        yield low, high
        low = high


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First byte of every word; words end at white space and at row ends."""
    solid = ~WHITE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = solid[edges]
    return np.flatnonzero(first)


def segment_hashes(data: np.ndarray, starts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the text from each start to the next one, white space left out."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.zeros(len(data), np.int32)
    place[starts] = starts
    np.maximum.accumulate(place, out=place)
    np.subtract(np.arange(len(data), dtype=np.int32), place, out=place)
    powers = np.full(int(place.max()) + 1, _ODD)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    values = symbols[data]
    values *= powers[place]
    return mix(np.add.reduceat(values, starts))
