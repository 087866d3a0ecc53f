"""Language identification by cross-parsing against suffix automata of labelled text.

For each language a suffix automaton of sample text recognises all its substrings. A
document is parsed greedily into the longest phrases that occur in the sample; the closer
the language, the longer and fewer the phrases. Phrases are priced at the bits that point
to a place in the sample, so samples of different length compare.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetsync.llm.text import LOWER, slices

SAMPLE_CHARS = 40_000
PIECE_BYTES = 512
UNKNOWN = "und"

# Letters and bytes of non-ASCII characters count as they are; all else reads as a space.
_READ = np.where((LOWER >= 97) & (LOWER <= 122) | (np.arange(256) >= 128), LOWER, 32).astype(np.uint8)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text`` from state 0."""
    edges, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new, at = len(edges), last
        edges.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and c not in edges[at]:
            edges[at][c] = new
            at = link[at]
        if at >= 0:
            to = edges[at][c]
            if length[to] != length[at] + 1:
                copy = len(edges)
                edges.append(dict(edges[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = copy
                while at >= 0 and edges[at].get(c) == to:
                    edges[at][c] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
    return edges


@functools.lru_cache(maxsize=1)
def parse_tables(samples: tuple[tuple[str, bytes], ...]) -> tuple[np.ndarray, int, list[np.ndarray]]:
    """Byte classes, their number, and for each language a table of steps, built once for each worker.

    A step is twice the row of the next state, plus one where a new phrase begins.
    """
    seen = sorted({b for _, text in samples for b in set(text)})
    classes = np.zeros(256, np.int32)
    classes[seen] = np.arange(1, len(seen) + 1)
    width, tables = len(seen) + 1, []
    for _, text in samples:
        edges = suffix_automaton(text)
        first = np.ones(width, np.int32)
        for b, to in edges[0].items():
            first[classes[b]] = 2 * to * width + 1
        table = np.tile(first, (len(edges), 1))
        rows, columns, to = (np.array(x) for x in zip(*((s, classes[b], t) for s, own in enumerate(edges) for b, t in own.items())))
        table[rows, columns] = 2 * to * width
        tables.append(table.ravel())
    return classes[_READ], width, tables


def count_phrases(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """Phrases of each text under each language. A parse starts anew every PIECE_BYTES bytes, so long texts spread out."""
    lengths = np.diff(offsets)
    pieces = -(-lengths // PIECE_BYTES)
    row = np.repeat(np.arange(len(lengths)), pieces)
    within = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE_BYTES
    size = np.minimum(lengths[row] - within, PIECE_BYTES)
    order = np.argsort(-size, kind="stable")
    at, row, size = (offsets[row] + within)[order], row[order], size[order]
    active = np.searchsorted(-size, -np.arange(PIECE_BYTES), "left")
    read = classes[data]
    out = np.zeros((len(lengths), len(tables)))
    state = np.zeros((len(tables), len(at)), np.int32)
    count = np.ones((len(tables), len(at)), np.int32)
    for t in range(int(size[0]) if len(size) else 0):
        n = active[t]
        now = read[at[:n] + t]
        for k, table in enumerate(tables):
            step = table[state[k, :n] + now]
            count[k, :n] += step & 1
            state[k, :n] = step >> 1
    for k in range(len(tables)):
        out[:, k] = np.bincount(row, count[k], len(lengths))
    return out


def sample_text(docs: DataFrame, chars: int = SAMPLE_CHARS) -> tuple[tuple[str, bytes], ...]:
    """At most ``chars`` characters of text for each non-null lang, from rows spread over the table.

    Rows are drawn by the hash of their id; those over a tenth of the bound are passed over
    unless a language has too few others. Of a text longer than the bound, its first
    ``chars`` characters may teach its language.
    """
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "doc_id", F.least(F.length("text"), F.lit(chars)).alias("n"))
    rows = rows.where("n > 0").withColumn("long", F.col("n") > chars // 10)
    total = rows.groupBy("lang", "long").agg(F.sum("n").alias("total")).select("lang", "long", (F.when(F.col("long"), 40.0).otherwise(4.0) * chars / 2**31).alias("x"), "total")
    drawn = rows.join(total, ["lang", "long"]).withColumn("h", F.expr("xxhash64(doc_id) & 2147483647"))
    drawn = drawn.where("h <= 2147483647 * least(1.0, x * 2147483648 / total)")
    spent = F.expr("sum(n) OVER (PARTITION BY lang ORDER BY long, h, doc_id, n ROWS UNBOUNDED PRECEDING)")
    chosen = drawn.withColumn("spent", spent).where(F.col("spent") <= chars).select("lang", "doc_id").distinct().collect()
    texts = docs.where(F.col("doc_id").isin([r.doc_id for r in chosen])).where("text IS NOT NULL").select("lang", "doc_id", F.substring("text", 1, chars).alias("text")).collect()
    out: dict[str, list[bytes]] = {}
    for r in sorted(texts, key=lambda r: (r.lang or "", r.doc_id, r.text)):
        if r.lang is not None:
            out.setdefault(r.lang, []).append(r.text.encode())
    return tuple((lang, _READ[np.frombuffer(b" ".join(x)[: 4 * chars], np.uint8)].tobytes()) for lang, x in sorted(out.items()))


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, bytes], ...], *keep: Column | str) -> DataFrame:
    """Columns ``keep`` with lang_pred and score for every row of ``docs``, from its whole text.

    ``lang_pred`` is the language whose parse costs the fewest bits (ties: the first by
    name), or ``und`` for a null text, one without a letter, or when there is no sample.
    ``score`` is that language's share when every language is weighted by two to the power
    of minus its bits; 0 for ``und``. Columns named like these can be kept inside a struct.
    """
    names = [name for name, _ in samples]

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = np.zeros(len(batch), int), np.zeros(len(batch))
            if samples:
                classes, _, tables = parse_tables(samples)
                price = np.log2([len(text) + 1 for _, text in samples])
                for at, n, data, offsets in slices(batch, "_text"):
                    bits = count_phrases(data, offsets, classes, tables) * price
                    best[at : at + n] = bits.argmin(1)
                    score[at : at + n] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            known = np.array(batch.column("_letters").fill_null(False).to_pylist(), bool) & bool(samples)
            pred = [names[b] if k else UNKNOWN for b, k in zip(best, known)]
            kept = batch.drop_columns(["_text", "_letters"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(pred, pa.string()), pa.array(np.where(known, score, 0.0))], [*kept.schema.names, "lang_pred", "score"])

    rows = docs.select(*keep, F.col("text").cast("binary").alias("_text"), F.col("text").rlike("\\p{L}").alias("_letters"))
    return rows.mapInArrow(tasks, StructType(rows.schema.fields[:-2]).add("lang_pred", "string").add("score", "double"))


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the ids that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from the samples."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    samples = sample_text(docs.where(~held_out(4, 2)))
    return identify_languages(docs, samples, "doc_id", held_out(4, 2).alias("held_out"))
