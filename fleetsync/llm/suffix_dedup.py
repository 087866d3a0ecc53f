"""Repeated byte strings, found by refining the buckets of a suffix array.

A window is a string of LENGTH bytes within one text; a byte goes if a window that occurs
elsewhere covers it. Sorting the suffixes at every byte of a corpus would shuffle each byte
many times over, so the first buckets are those of sampled q-grams: a window belongs to the
q-gram with the smallest hash in it, and equal windows pick equal q-grams. Neighbouring
windows with the same q-gram make a piece.

* Pieces alone in their bucket hold no repeat, unless their q-gram comes back within them, and
  equal pieces repeat as a whole.
* What is left, pieces that share a q-gram but differ around it, is refined: a task takes
  whole buckets and sorts the suffixes in them by the identifiers of their bucket and of the
  bucket at a later offset, which doubles the depth each time, until it is the window's.
* A bucket of very many different pieces is never held by one task. Each of its windows is
  identified by its two halves and counted by Spark instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.text import slices, span_hashes
from fleetsync.session import materialize

LENGTH = 200
LARGEST_BUCKET = 1024
BLOCK_BYTES = 1 << 20
NO_ID = -(2**63)
TEXT = ["doc", "mark"]


def sample_length(length: int) -> int:
    """Length of the sampled q-grams: long enough to be rare, short enough to be far apart."""
    return max(8, length * 36 // 100)


def pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Bucket, content hash, row, start, number of windows of every piece of a slice of texts, and whether it may repeat itself."""
    q = sample_length(length)
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64, bool))
    at = np.arange(len(data) - q + 1)
    grams, span, windows = span_hashes(data, at, at + q), 1, length - q + 1
    least = grams
    while span * 2 <= windows:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < windows:
        least = np.minimum(least[: span - windows], least[windows - span :])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    inside = np.arange(len(least)) + length <= offsets[row + 1]
    new = inside & np.concatenate([[True], (least[1:] != least[:-1]) | (row[1:] != row[:-1])])
    start = np.flatnonzero(new)
    # The text of one repeated letter has the same q-gram throughout; its pieces stay short too.
    count = np.bincount(np.cumsum(new)[inside] - 1, minlength=len(start))
    parts = -(-count // windows)
    first = np.repeat(np.cumsum(parts) - parts, parts)
    skip = (np.arange(len(first)) - first) * windows
    start, count = np.repeat(start, parts) + skip, np.minimum(np.repeat(count, parts) - skip, windows)
    # A window that starts with its q-gram leaves it behind, so the next one of the piece has it from another place.
    left = np.concatenate([[0], np.cumsum(grams[: len(least)] == least)])
    again = left[start + count - 1] > left[start]
    return least[start], span_hashes(data, start, start + count + length - 1), row[start], start - offsets[row[start]], count, again


def repeated_starts(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """For every byte, whether the window starting there is within its row and occurs twice or more.

    The first buckets are those of 8 bytes. Each round sorts the suffixes in buckets of two
    and more by (own bucket, bucket at a later offset); the new identifiers serve the next.
    """
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    depth = min(8, length)
    value = np.zeros(len(data), np.uint64)
    for k in range(depth):
        value[: len(data) - k] = (value[: len(data) - k] << np.uint64(8)) | data[k:]
    active = np.flatnonzero(room >= depth)
    bucket = np.zeros(len(data), np.int64)
    keys = value[active]
    while True:
        order = np.argsort(keys)
        keys = keys[order]
        head = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
        # A bucket is known by the place of its first suffix; 0 is for suffixes that are alone or too short.
        first = np.flatnonzero(head)
        size = np.diff(np.append(first, len(keys)))
        bucket[:] = 0
        bucket[active[order]] = np.repeat(np.where(size > 1, first + 1, 0), size)
        if depth == length:
            return bucket > 0
        step = min(depth, length - depth)
        active = np.flatnonzero((bucket > 0) & (room >= depth + step))
        later = bucket[active + step]
        active, later = active[later > 0], later[later > 0]
        keys, depth = bucket[active] * (len(data) + 1) + later, depth + step


def _texts(docs: DataFrame) -> DataFrame:
    """Texts with a key that is never null: the id, and a hash of the text for rows that share it."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.hash(text).alias("mark"), text.alias("text"))


def _pieces(texts: DataFrame, length: int, only_buckets: bool) -> DataFrame:
    schema = "bucket long" if only_buckets else "bucket long, piece long, doc long, mark int, start int, n int, again boolean"

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows, data, offsets in slices(batch):
                bucket, piece, row, start, n, again = pieces(data, offsets, length)
                # A piece that may repeat itself counts as two.
                out = [pa.array((np.append(bucket, bucket[again]) if only_buckets else bucket).view(np.int64))]
                if not only_buckets:
                    own = pa.array(row + at)
                    out += [pa.array(piece.view(np.int64)), batch.column("doc").take(own), batch.column("mark").take(own), pa.array(start, pa.int32()), pa.array(n, pa.int32()), pa.array(again)]
                yield pa.RecordBatch.from_arrays(out, [c.split()[0] for c in schema.split(", ")])

    return texts.mapInArrow(tasks, schema)


def _cut_out(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The wanted pieces with their bytes; they are listed per text first, so each text is joined once."""
    schema = "bucket long, doc long, mark int, start int, known boolean, text binary"
    lists = wanted.groupBy(*TEXT).agg(F.collect_list(F.struct("bucket", "start", "n", "known")).alias("wanted"))

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("wanted")
            own, flat = lists.value_parent_indices(), lists.flatten()
            start, n = flat.field("start").to_pylist(), flat.field("n").to_pylist()
            views = [memoryview(t.as_buffer()) for t in batch.column("text")]
            text = [bytes(views[i][s : s + k + length - 1]) for i, s, k in zip(own.to_pylist(), start, n)]
            yield pa.RecordBatch.from_arrays([flat.field("bucket"), batch.column("doc").take(own), batch.column("mark").take(own), flat.field("start"), flat.field("known"),
                                              pa.array(text, pa.binary())], [c.split()[0] for c in schema.split(", ")])

    return texts.join(lists, TEXT).mapInArrow(tasks, schema)


def _runs(found: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every run of marked bytes; runs never cross rows."""
    edge = np.zeros(len(found) + 1, bool)
    edge[offsets] = True
    before, after = np.concatenate([[False], found[:-1]]), np.concatenate([found[1:], [False]])
    first = np.flatnonzero(found & (~before | edge[:-1]))
    last = np.flatnonzero(found & (~after | edge[1:])) + 1
    row = np.searchsorted(offsets, first, "right") - 1
    return row, first - offsets[row], last - offsets[row]


def _refine(cut: DataFrame, length: int) -> DataFrame:
    """Spans of the repeated windows in whole buckets, a block of them at a time."""
    schema = "doc long, mark int, start int, end int"

    def settle(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        _, _, data, offsets = next(slices(rows, size=2**62))
        row, first, last = _runs(repeated_starts(data, offsets, length), offsets)
        open_row = ~rows.column("known").to_numpy(zero_copy_only=False)[row]
        row, first, last = row[open_row], first[open_row], last[open_row]
        start = rows.column("start").to_numpy()[row]
        return pa.RecordBatch.from_arrays([rows.column("doc").take(pa.array(row)), rows.column("mark").take(pa.array(row)), pa.array(start + first, pa.int32()),
                                           pa.array(start + last + length - 1, pa.int32())], [c.split()[0] for c in schema.split(", ")])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            buckets = batch.column("bucket").to_numpy()
            heads = np.flatnonzero(np.diff(buckets, prepend=buckets[:1] + 1)) if len(buckets) else np.zeros(0, int)
            if held and len(buckets) and held[-1].column("bucket")[-1].as_py() == buckets[0]:
                heads = heads[1:]
            at, lengths = 0, np.cumsum([len(t.as_buffer()) for t in batch.column("text")])
            for head in heads.tolist():
                so_far = int(lengths[head - 1]) if head else 0
                if size + so_far - (int(lengths[at - 1]) if at else 0) >= BLOCK_BYTES:
                    if head > at:
                        held.append(batch.slice(at, head - at))
                    yield settle(held)
                    held, size, at = [], 0, head
            if len(buckets) > at:
                held.append(batch.slice(at))
                size += int(lengths[-1]) - (int(lengths[at - 1]) if at else 0)
        if held:
            yield settle(held)

    return cut.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(tasks, schema)


def _count_windows(cut: DataFrame, length: int) -> DataFrame:
    """Spans of the repeated windows of any number of pieces: windows are counted by both their halves."""
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows, data, offsets in slices(batch):
                row = np.repeat(np.arange(rows), np.maximum(np.diff(offsets) - length + 1, 0))
                counts = np.bincount(row, minlength=rows)
                begin = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[row]
                half = begin + length // 2
                own = pa.array(row + at)
                start = batch.column("start").to_numpy()[row + at] + begin - offsets[row]
                yield pa.RecordBatch.from_arrays([pa.array(span_hashes(data, begin, half).view(np.int64)), pa.array(span_hashes(data, half, begin + length).view(np.int64)),
                                                  batch.column("doc").take(own), batch.column("mark").take(own), pa.array(start, pa.int32())], ["left", "right", "doc", "mark", "start"])

    windows = cut.mapInArrow(tasks, "left long, right long, doc long, mark int, start int")
    often = windows.groupBy("left", "right").count().where("count > 1").select("left", "right")
    return windows.join(often, ["left", "right"]).select(*TEXT, "start", (F.col("start") + length).alias("end"))


def repeated_spans(texts: DataFrame, length: int, largest_bucket: int) -> DataFrame:
    """Spans (doc, mark, start, end) that together cover exactly the bytes in repeated windows."""
    shared = _pieces(texts, length, True).groupBy("bucket").count().where("count > 1").select("bucket")
    members = materialize(_pieces(texts, length, False).join(shared, "bucket"))
    kinds = members.groupBy("bucket", "piece").agg(F.count("*").alias("copies"), F.min(F.struct(*TEXT, "start", "n", "again")).alias("one"))
    kinds = materialize(kinds)
    whole = members.join(kinds.where("copies > 1").select("bucket", "piece"), ["bucket", "piece"])
    spans = whole.select(*TEXT, "start", (F.col("start") + F.col("n") + length - 1).alias("end"))
    mixed = kinds.groupBy("bucket").agg(F.count("*").alias("different"), F.max(F.expr("one.again AND copies = 1")).alias("again")).where("different > 1 OR again").drop("again")
    wanted = materialize(kinds.join(mixed, "bucket").select("bucket", "one.*", (F.col("copies") > 1).alias("known"), "different"))
    spans = spans.union(_refine(_cut_out(texts, wanted.where(F.col("different") <= largest_bucket), length), length))
    large = wanted.where(F.col("different") > largest_bucket)
    return spans if large.isEmpty() else spans.union(_count_windows(_cut_out(texts, large, length), length))


def without_repeated_strings(docs: DataFrame, length: int = LENGTH, largest_bucket: int = LARGEST_BUCKET) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans, kept.

    Every byte that a string of ``length`` bytes covers which also starts anywhere else, in
    the same text or another, is removed; overlaps count, and all copies go. ``kept`` holds
    the remaining UTF-8 bytes, which may be cut within a character. A null text is empty. Of
    a repeated row, each copy counts as another text. Rows without a doc_id are treated like
    the rest. Other columns are not carried along. ``length`` is at least 16.
    """
    texts = _texts(docs)
    spans = repeated_spans(texts, length, largest_bucket)
    lists = spans.groupBy(*TEXT).agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("spans")
            own, flat = lists.value_parent_indices().to_numpy(), lists.flatten()
            start, end = flat.field("start").to_numpy(), flat.field("end").to_numpy()
            for at, rows, data, offsets in slices(batch):
                mine = slice(*np.searchsorted(own, [at, at + rows]))
                base, steps = offsets[own[mine] - at], np.zeros(len(data) + 1, np.int64)
                np.add.at(steps, base + start[mine], 1)
                np.add.at(steps, base + end[mine], -1)
                gone = np.cumsum(steps[:-1]) > 0
                kept = np.concatenate([[0], np.cumsum(~gone)])[offsets]
                size, runs = np.diff(offsets), np.bincount(_runs(gone, offsets)[0], minlength=rows)
                text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), rows, [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays([batch.column("doc").slice(at, rows), pa.array(size, pa.int64()), pa.array(size - np.diff(kept), pa.int64()),
                                                  pa.array(runs, pa.int64()), text.cast(pa.binary())], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    out = texts.join(lists, TEXT, "left").mapInArrow(tasks, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def document_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without its repeated strings: bytes, removed bytes and runs, and SHA-256 of what is kept."""
    kept = without_repeated_strings(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
