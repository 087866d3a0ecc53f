"""Words, hashes and Arrow slices shared by the text operators.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Python-side operators work on whole Arrow columns: all texts of a slice
lie end to end in one byte array, and words are found and hashed for the slice at once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = "[\\x20\\x09-\\x0D]+"
SLICE_BYTES = 1 << 20

_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def one_spaced(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE, " ")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@functools.lru_cache(maxsize=2)
def _powers(bits: int, base: int) -> np.ndarray:
    """base ** i modulo 2**64 for i below 2**bits, by doubling."""
    out = np.ones(1, np.uint64)
    for k in range(bits):
        out = np.concatenate([out, out * np.uint64(pow(base, 1 << k, 1 << 64))])
    return out


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole rows of about ``size`` bytes of text.

    Yields (first row, row count, bytes, offsets); a null text is empty. One row longer
    than ``size`` makes a slice of its own, so memory follows the longest text.
    """
    column = batch.column(text).cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, to - at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row number of every word; words never cross rows."""
    solid = np.concatenate([[False], ~_IS_WHITE[data], [False]])
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | first[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | first[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, equal for equal bytes wherever they stand."""
    bits = max(20, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(bits, _BASE)[: len(data)], out=sums[1:])
    back = _powers(bits, pow(_BASE, -1, 1 << 64))
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def run_hashes(values: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hashes of every ``length`` consecutive values; one fewer than ``length`` values give none."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, seed * 2 + 1, np.uint64)
    for k in range(length):
        out = mix(out ^ values[k : k + n]) if k % 4 == 3 or k == length - 1 else out * np.uint64(_BASE) + values[k : k + n]
    return out
