"""Near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped comparisons.

A document is the set of its 5-word shingles. One hash of each shingle fills a signature of
BINS values; empty bins borrow from bins that the same hashed order assigns in every
document (optimal densification). Documents that agree on a whole band share a bucket, and
within a bucket each is compared with a few centres, and with more of them only while the
bucket spans several components. Documents with equal sets act as one. Pairs that their set
sizes or signatures rule out go first; all others are confirmed on the full sets, and the
links are joined into components.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.components import PARITY_WORDS, bucket_components
from fleetsync.llm.text import LOWER, mix, run_hashes, slices, span_hashes, word_spans
from fleetsync.session import materialize

SHINGLE_WORDS = 5
BINS = 128
BAND_ROWS = 4
PERCENT = 75
DEVIATIONS = 5
BROADCAST_IDS = 1_000_000
_EMPTY = np.uint64(2**64 - 1)


@functools.lru_cache(maxsize=4096)
def _borrowed(attempt: int) -> np.ndarray:
    """For each bin, the bin it borrows from at this attempt."""
    return (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(BINS * attempt + 1)) >> np.uint64(20)).astype(np.int64) % BINS


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; fewer words than a shingle make one of all."""
    data = LOWER[data]
    starts, ends, doc = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    bounds = np.searchsorted(doc, np.arange(len(offsets)))
    runs, out = run_hashes(words, length), []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        out.append(np.unique(runs[a : b - length + 1] if b - a >= length else run_hashes(words[a:b], b - a) if b > a else runs[:0]))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin; an empty bin takes that of the first full bin on its own list."""
    out = np.full(BINS, _EMPTY)
    place = (shingles >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    out[place[first]] = shingles[first]
    if len(first) == 1:
        return np.full(BINS, shingles[0])
    empty, full, attempt = np.flatnonzero(out == _EMPTY), out.copy(), 0
    while len(empty):
        found = full[_borrowed(attempt)[empty]]
        out[empty] = found
        empty, attempt = empty[found == _EMPTY], attempt + 1
    return out


def parity(shingles: np.ndarray) -> np.ndarray:
    """How often each place is hit by the set's hashes, odd or even, as 64-bit words."""
    places = 64 * PARITY_WORDS
    hits = np.bincount((shingles % np.uint64(places)).astype(np.int64), minlength=places)
    return np.packbits((hits & 1).astype(np.uint8)).view(np.int64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, a 128-bit mark of the set (null for an empty one), its band keys, a byte of each signature value and the set's parity."""
    bands = np.arange(BINS // BAND_ROWS, dtype=np.uint64)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, low, high, keys, marks, odd = [], [], [], [], [], []
            for _, _, data, offsets in slices(batch):
                for s in shingle_sets(data, offsets):
                    size.append(len(s))
                    low.append(int(s.sum().astype(np.int64)) if len(s) else None)
                    high.append(int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum().astype(np.int64)) if len(s) else None)
                    if len(s):
                        values = signature(s)
                        marks.append((values & np.uint64(255)).astype(np.uint8).tobytes())
                        rows = values.reshape(-1, BAND_ROWS)
                        key = bands
                        for k in range(BAND_ROWS):
                            key = mix(key * np.uint64(31) + rows[:, k])
                        keys.append(key.view(np.int64))
                        odd.append(parity(s))
                    else:
                        keys.append(None)
                        marks.append(None)
                        odd.append(None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.binary()), pa.array(odd, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "low", "high", "bands", "marks", "parity"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(tasks, "doc_id long, n_shingles long, low long, high long, bands array<long>, marks binary, parity array<long>")


def plausible_pairs(pairs: DataFrame, sketches: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) that may share ``percent`` % of their union, judged without their texts.

    The smaller set must be large enough, and the signatures may agree in fewer places than
    expected of such a pair by at most DEVIATIONS standard deviations. Small sets fill few
    bins, which widens that margin until it rules out nothing.
    """
    share = percent / 100

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS) for c in ("marks_a", "marks_b"))
            filled = BINS * -np.expm1(-batch.column("least").to_numpy() / BINS)
            margin = DEVIATIONS * np.sqrt(share * (1 - share) / filled)
            yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(1) >= share - margin))

    known = sketches.where("marks IS NOT NULL").select("doc_id", "n_shingles", "marks").dropDuplicates(["doc_id", "marks", "n_shingles"])
    side = {s: known.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("marks").alias(f"marks_{s}")) for s in "ab"}
    both = pairs.join(side["a"], "a").join(side["b"], "b").where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
    return both.select("a", "b", F.least("n_a", "n_b").alias("least"), "marks_a", "marks_b").mapInArrow(tasks, "a long, b long").distinct()


def confirmed_links(pairs: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share at least ``percent`` % of their union."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([s for _, _, data, offsets in slices(batch, side) for s in shingle_sets(data, offsets)] for side in ("text_a", "text_b"))
            linked = []
            for x, y in zip(left, right):
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    named = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    # A short list of ids travels to the texts; with a long one, both are shuffled.
    named = F.broadcast(named) if named.count() <= BROADCAST_IDS else named
    texts = docs.join(named, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", F.col("text").cast("binary").alias("text"))
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInArrow(tasks, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their shingle sets share at least ``percent`` % of their
    union; the smallest doc_id of a component is kept. A null text, or one without words,
    is linked with nothing. Rows that repeat a doc_id give a row each and stand for one
    document; a null doc_id is kept as it is.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(sketch_documents(docs))
    alike = sketches.where("low IS NOT NULL").groupBy("low", "high", "n_shingles").agg(F.min("doc_id").alias("first"))
    members = sketches.select("doc_id", "n_shingles", "low", "high").join(alike, ["low", "high", "n_shingles"], "left")
    firsts = sketches.select("doc_id", "bands").join(alike.select(F.col("first").alias("doc_id")).distinct(), "doc_id")
    buckets = firsts.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    # A doc_id that stands for several texts has a set for each.
    sets = sketches.where("parity IS NOT NULL").select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "parity").distinct()
    groups = bucket_components(buckets, sets, percent, lambda pairs: confirmed_links(materialize(plausible_pairs(pairs, sketches, percent)), docs, percent))
    found = members.join(groups.select(F.col("id").alias("first"), "component"), "first", "left")
    component = F.coalesce("component", "first", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates among all documents of a folder of tables."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
