"""Fill-in-the-middle training texts: each text is cut in three and the middle goes last.

A text is cut between units: a run of ASCII letters is one, every other code point is one.
The three pieces are moved for a whole slice of texts at once. A difference array notes
where the displacement of the bytes changes, its running sum gives every byte the distance
it moves, and one scatter builds all outputs. Restoring gathers the bytes back by the same
arithmetic, from an output and its form alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.text import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FORMS = ("plain", "psm", "spm")
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_TAG = np.zeros(256, bool)
_TAG[[PREFIX[1], SUFFIX[1], MIDDLE[1]]] = True


def _marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a marker starts, and in which row; markers never cross rows."""
    at = np.flatnonzero((data[:-2] == 60) & _TAG[data[1:-1]] & (data[2:] == 62))
    row = np.searchsorted(offsets, at, "right") - 1
    inside = at + 3 <= offsets[row + 1]
    return at[inside], row[inside]


def _displacements(starts: np.ndarray, shifts: np.ndarray, n: int) -> np.ndarray:
    """The shift of each of ``n`` bytes: that of the last piece starting at or before it."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, np.diff(shifts, prepend=0))
    return np.cumsum(steps[:n])


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def rearrange(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, plain_from: int, suffix_first_below: int) -> tuple[np.ndarray, ...]:
    """Units, form, prefix and middle length in code points, output bytes and output offsets of each row.

    ``draws`` holds four integers a row: two cuts, then whether to rearrange, then the order.
    """
    lead, letter = (data & 0xC0) != 0x80, _LETTER[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    first = first[:-1]
    units = np.append(np.flatnonzero(first | (lead & ~(letter & np.concatenate([[False], letter[:-1]])))), len(data))
    at = np.searchsorted(units, offsets)
    at[-1] = len(units) - 1
    n = np.diff(at)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    start, end = offsets[:-1], offsets[1:]
    one, two = units[at[:-1] + cuts[:, 0]], units[at[:-1] + cuts[:, 1]]
    plain = (n == 0) | (draws[:, 2] % 100 >= plain_from)
    plain[_marks(data, offsets)[1]] = True
    spm = ~plain & (draws[:, 3] % 100 < suffix_first_below)
    sizes = np.where(plain, end - start, end - start + 9)
    out_offsets = np.concatenate([[0], np.cumsum(sizes)])
    out, p, m, q = out_offsets[:-1], one - start, two - one, end - two
    # Where prefix, middle and suffix begin in the output.
    to = np.stack([np.where(spm, 6 + q, 3), 9 + p + q, np.where(spm, 3, 6 + p)], axis=1)
    to = np.where(plain[:, None], np.stack([0 * p, p, p + m], axis=1), to) + out[:, None]
    pieces = np.stack([start, one, two], axis=1)
    made = np.empty(out_offsets[-1], np.uint8)
    made[np.arange(len(data)) + _displacements(pieces.ravel(), (to - pieces).ravel(), len(data))] = data
    for piece, marker in enumerate((PREFIX, MIDDLE, SUFFIX)):
        for k in range(3):
            made[to[~plain, piece] - 3 + k] = marker[k]
    chars = np.concatenate([[0], np.cumsum(lead)])
    return n, plain * 0 + (~plain) * 1 + spm, chars[one] - chars[start], chars[two] - chars[one], made, out_offsets


def restored(data: np.ndarray, offsets: np.ndarray, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts that outputs were made from."""
    at, row = _marks(data, offsets)
    at, row = at[~plain[row]], row[~plain[row]]
    moved = np.flatnonzero(~plain)
    if len(at) != 3 * len(moved) or (row.reshape(-1, 3) != moved[:, None]).any():
        raise ValueError("a rearranged text must hold each marker exactly once")
    sizes = np.diff(offsets) - np.where(plain, 0, 9)
    back_offsets = np.concatenate([[0], np.cumsum(sizes)])
    source = np.repeat(offsets[:-1, None], 3, axis=1)
    length = np.stack([sizes, 0 * sizes, 0 * sizes], axis=1)
    # Each marker's piece ends where the next marker, or the row, does.
    marks = at.reshape(-1, 3)
    ends = np.concatenate([marks[:, 1:], offsets[moved + 1][:, None]], axis=1)
    for tag, piece in ((PREFIX[1], 0), (MIDDLE[1], 1), (SUFFIX[1], 2)):
        which = np.argmax(data[marks + 1] == tag, axis=1) if len(marks) else np.zeros(0, np.int64)
        each = np.arange(len(marks))
        source[moved, piece] = marks[each, which] + 3
        length[moved, piece] = ends[each, which] - marks[each, which] - 3
    to = back_offsets[:-1, None] + np.cumsum(length, axis=1) - length
    n = int(back_offsets[-1])
    return data[np.arange(n) + _displacements(to.ravel(), (source - to).ravel(), n)], back_offsets


def fill_in_middle(docs: DataFrame, seed: int = 1, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n, form, prefix_chars, middle_chars, output.

    ``rate`` per cent of the texts are rearranged, ``suffix_first`` per cent of these as
    ``spm`` (suffix, prefix, middle), the rest as ``psm``. Cuts and form depend on ``seed``
    and doc_id only, so a repeated task gives the same output and repeated rows are equal; a
    null doc_id draws like an empty one. A null text is empty. Empty texts and texts that
    hold a marker stay ``plain``. Other columns are not carried along.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h = np.stack([batch.column(f"h{k}").to_numpy() for k in range(1, 5)], axis=1)
            for at, rows, data, offsets in slices(batch):
                n, form, prefix, middle, made, ends = rearrange(data, offsets, h[at : at + rows], rate, suffix_first)
                names = pa.DictionaryArray.from_arrays(pa.array(form, pa.int32()), pa.array(FORMS)).cast(pa.string())
                chars = [pa.array(c, pa.int64(), mask=form == 0) for c in (prefix, middle)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, rows), pa.array(n, pa.int64()), names, *chars, _strings(made, ends)],
                                                 [c.split()[0] for c in SCHEMA.split(", ")])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", digest.alias("digest"))
    return rows.select("doc_id", "text", *draws).mapInArrow(tasks, SCHEMA)


def restore_texts(outputs: DataFrame) -> DataFrame:
    """The rows of :func:`fill_in_middle` with ``restored``, the text rebuilt from output and form."""
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = np.array([f == "plain" for f in batch.column("form").to_pylist()], bool)
            for at, rows, data, offsets in slices(batch, "output"):
                texts = _strings(*restored(data, offsets, plain[at : at + rows]))
                part = batch.slice(at, rows)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "restored"])

    return outputs.mapInArrow(tasks, SCHEMA + ", restored string")


def rearranged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document rearranged and restored: unit and piece lengths, form, and SHA-256 of both texts."""
    made = restore_texts(fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2("restored", 256).alias("restored_sha256"))
