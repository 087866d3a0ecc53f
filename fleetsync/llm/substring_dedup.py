"""Repeated passages by recompression: runs and pairs of words are named alike wherever they occur.

Rounds of naming shrink every text: first runs of one word, then pairs whose left and right
symbols fall into opposite halves of the name space. A name is a hash of what it stands
for, so all tasks name alike without a shared dictionary, and inside two equal passages the
same symbols arise. For each symbol the rounds also track which words around it decided
that it arose. A window of words is filed under its longest symbol that was decided within
the window; equal windows are therefore filed under equal symbols, and only symbols found
more than once are looked at further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from fleetsync.llm.text import _powers, mix, slices, span_hashes, word_spans
from fleetsync.session import materialize

WINDOW_WORDS = 20
ROUNDS = 6
_BASE = 0xD1342543DE82EF95
_FAR = 1 << 40
NO_ID = -(2**63)


class WordSums:
    """Hashes of any stretch of a sequence of word hashes, in constant time each."""

    def __init__(self, words: np.ndarray, seed: int = 0):
        bits = max(18, len(words).bit_length())
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words + np.uint64(seed)) * _powers(bits, _BASE)[: len(words)], out=self.sums[1:])
        self.back = _powers(bits, pow(_BASE, -1, 1 << 64))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def name_symbols(words: np.ndarray, doc: np.ndarray, limit: int, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Symbols that arise from runs and pairs: name, length in words, and the words [low, high) that decided them.

    Only symbols decided within ``limit`` words are listed. Whether a neighbour exists
    beyond a text's edge is not known inside a window, so an edge counts as far away.
    """
    n, found = len(words), []
    start = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])])[:n])
    end = np.append(start[1:], n)[: len(start)]
    name, at = words[start], doc[start]
    run = end - start > 1
    name = np.where(run, mix(name + (end - start).astype(np.uint64)), name)
    before = np.concatenate([[False], at[1:] == at[:-1]])[: len(at)]
    low = np.where(before, start - 1, -_FAR)
    high = np.where(np.append(before[1:], False)[: len(at)], end + 1, _FAR)
    found.append((name[run], (end - start)[run], low[run], high[run]))
    for r in range(rounds):
        if len(name) < 2:
            break
        right = (mix(name + np.uint64(977 * (r + 1))) >> np.uint64(63)).astype(bool)
        same = at[1:] == at[:-1]
        pair = same & ~right[:-1] & right[1:]
        # A left symbol's fate hangs on its next neighbour alone, a right symbol's on the one before.
        next_low, next_high = np.append(np.where(same, low[1:], -_FAR), -_FAR), np.append(np.where(same, high[1:], _FAR), _FAR)
        last_low, last_high = np.append(-_FAR, np.where(same, low[:-1], -_FAR)), np.append(_FAR, np.where(same, high[:-1], _FAR))
        low, high = np.minimum(low, np.where(right, last_low, next_low)), np.maximum(high, np.where(right, last_high, next_high))
        i = np.flatnonzero(pair)
        name[i] = mix(name[i] * np.uint64(_BASE) + name[i + 1] + np.uint64(r))
        end[i] = end[i + 1]
        found.append((name[i], end[i] - start[i], low[i], high[i]))
        stay = np.ones(len(name), bool)
        stay[i + 1] = False
        name, start, end, low, high, at = name[stay], start[stay], end[stay], low[stay], high[stay], at[stay]
    name, length, low, high = (np.concatenate(x) for x in zip(*found))
    near = high - low <= limit
    return name[near], length[near], low[near], high[near]


def file_windows(words: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Stretches of consecutive windows filed under one symbol: symbol key, content key, first window, window count."""
    n = len(words) - size + 1
    if n <= 0:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    whole = doc[size - 1 :] == doc[:n]
    name, length, low, high = name_symbols(words, doc, size)
    order = np.argsort((np.minimum(length, 63).astype(np.uint64) << np.uint64(58)) | (name >> np.uint64(6)), kind="stable")
    low, high = low[order], high[order]
    best, rank = np.full(n, -1), np.arange(len(order))
    for back in range(size):
        window = low - back
        fits = (window >= high - size) & (window >= 0) & (window < n)
        now = np.full(n, -1)
        now[window[fits]] = rank[fits]  # of several, the last is written last and has the highest rank
        np.maximum(best, now, out=best)
    alone = best < 0
    change = np.concatenate([[True], (best[1:] != best[:-1]) | alone[1:] | (doc[1:n] != doc[: n - 1]) | (whole[1:] != whole[:-1])])
    first = np.flatnonzero(change)
    count = np.diff(np.append(first, n))
    keep = whole[first]
    first, count = first[keep], count[keep]
    hashes, chosen = WordSums(words), best[first]
    lone = chosen < 0
    a = np.where(lone, first, low[chosen] if len(low) else first)
    b = np.where(lone, first + size, high[chosen] if len(high) else first + size)
    return hashes(a, b), hashes(first, first + count - 1 + size), first, count


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, doc = word_spans(data, offsets)
    return span_hashes(data, starts, ends), doc, np.searchsorted(doc, np.arange(len(offsets)))


def filed_stretches(docs: DataFrame, size: int) -> DataFrame:
    """Every window of every text, in stretches: symbol, content, doc_id, first, count."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, _, data, offsets in slices(batch):
                words, doc, bounds = _words(data, offsets)
                symbol, content, first, count = file_windows(words, doc, size)
                row = doc[first] if len(first) else first
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (symbol.view(np.int64), content.view(np.int64), ids[at + row], (first - bounds[row]).astype(np.int32), count.astype(np.int32))], ["symbol", "content", "doc_id", "first", "count"])

    return docs.select("doc_id", "text").mapInArrow(tasks, "symbol long, content long, doc_id long, first int, count int")


def single_windows(stretches: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """The windows of the given stretches one by one: two hashes, doc_id, first."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, asked = batch.column("_id").to_numpy(), batch.column("asked")
            for at, n, data, offsets in slices(pa.RecordBatch.from_struct_array(batch.column("_row")), "_text"):
                words, _, bounds = _words(data, offsets)
                spans = [(k, s["first"], s["count"]) for k in range(n) for s in asked[at + k].as_py()]
                row, first, count = np.array(spans).reshape(-1, 3).T
                row = np.repeat(row, count)
                first = np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(row))
                place = first + bounds[row]
                one, two = (WordSums(words, seed)(place, place + size).view(np.int64) for seed in (1, 2))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (one, two, ids[at + row], first.astype(np.int32))], ["one", "two", "doc_id", "first"])

    asked = stretches.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("first", "count")).alias("asked"))
    return rows.join(asked, "_id").mapInArrow(tasks, "one long, two long, doc_id long, first int")


def repeated_windows(docs: DataFrame, rows: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Stretches (doc_id, first, count) of windows whose words also start earlier.

    Earlier is a smaller doc_id, or an earlier place in the same document, so the copies of
    a repeated row stand at the same place. ``rows`` holds the texts by id. Stretches of
    equal content are settled at once; windows are compared singly only where one symbol
    stands in differing surroundings, such as at the ends of a repeat.
    """
    filed = filed_stretches(docs, size)
    own, all_of = Window.partitionBy("symbol", "content").orderBy("doc_id", "first"), Window.partitionBy("symbol")
    filed = filed.withColumns({"least": F.min("content").over(all_of), "most": F.max("content").over(all_of), "turn": F.rank().over(own)})
    shared = materialize(filed.where("turn > 1 OR least != most").select("doc_id", "first", "count", "turn", "symbol"))
    singles = single_windows(shared.where("turn = 1"), rows, size)
    singles = singles.withColumn("turn", F.rank().over(Window.partitionBy("one", "two").orderBy("doc_id", "first"))).where("turn > 1")
    return shared.where("turn > 1").select("doc_id", "first", "count").union(singles.select("doc_id", "first", F.lit(1).alias("count")))


def without_repeats(docs: DataFrame, size: int = WINDOW_WORDS, *keep: Column | str) -> DataFrame:
    """``keep`` columns of every document with kept_text, n_words and n_removed.

    Each word covered by a window of ``size`` words that also starts earlier is removed;
    windows are judged on the texts as given. ``kept_text`` joins the other words by one
    space. A null text has no words. Documents are told apart by doc_id, and a repeated row
    is one document: all its copies keep the same words. Rows with a null doc_id lose nothing
    and cost others nothing. Columns named like the new ones can be kept inside a struct.
    """
    kept_fields = docs.select(*keep).schema.fields
    named = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    # The same rows meet the windows to compare and the spans to remove, so Spark shuffles the texts once.
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"), F.struct(F.col("text").cast("binary").alias("_text"), *keep).alias("_row"))
    spans = repeated_windows(named, rows, size).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("first", "count")).alias("_spans"))

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, removed = [], [], []
            row = pa.RecordBatch.from_struct_array(batch.column("_row"))
            for text, spans in zip(row.column("_text"), batch.column("_spans")):
                words = (text.as_py() or b"").split()
                total.append(len(words))
                if spans.is_valid:
                    first, count = spans.values.field("first").to_numpy(), spans.values.field("count").to_numpy()
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, first, 1)
                    np.add.at(edge, first + count + size - 1, -1)
                    gone = np.cumsum(edge)[:-1] > 0
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                removed.append(total[-1] - len(words))
                texts.append(b" ".join(words).decode("utf-8", "replace"))
            kept = row.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())], [*kept.schema.names, "kept_text", "n_words", "n_removed"])

    schema = StructType(kept_fields).add("kept_text", "string").add("n_words", "long").add("n_removed", "long")
    return rows.join(spans, "_id", "left").mapInArrow(tasks, schema)


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document once passages that occur earlier are removed."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = without_repeats(docs, WINDOW_WORDS, "doc_id")
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
