"""Text scores from a context-tree weighting model over bytes, next to a word-frequency baseline.

Each byte is eight binary decisions. For every context of up to DEPTH bytes a
Krichevsky-Trofimov estimate predicts each decision, and context-tree weighting mixes the
estimates of all depths by how well each explained the training text. The tree keeps every
context of the training documents. It stays spread over the cluster: contexts that end in the
same SPLIT bytes are weighted together in one task, shorter ones by joins, and documents ask
for the chances of the bytes they hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetsync.llm.language_id import held_out
from fleetsync.llm.text import LOWER, slices, span_hashes, word_spans
from fleetsync.session import materialize, work_folder

DEPTH = 5
SPLIT = 3
TREE_ROWS = 500_000
CHUNK_BYTES = 12_000_000
END = 10
END_TOKEN = -1


def byte_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every scored byte with its DEPTH predecessors as one number, and the text it belongs to.

    A text reads as its words, each closed by a space, and one end mark; before it stand end
    marks only, so no text depends on another.
    """
    starts, ends, doc = word_spans(data, offsets)
    n, size = len(offsets) - 1, ends - starts
    begin = np.cumsum(size + 1) - size - 1 + DEPTH * (doc + 1)
    out = np.full(int((size + 1).sum()) + DEPTH * (n + 1), END, np.uint64)
    source = np.repeat(starts - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
    out[source + np.repeat(begin - starts, size)] = LOWER[data[source]]
    out[begin + size] = 32
    total = np.bincount(doc, size + 1, n).astype(np.int64)
    row = np.repeat(np.arange(n), total + 1)
    place = np.arange(len(row)) + row * (DEPTH - 1) + DEPTH
    grams = np.zeros(len(place), np.uint64)
    for back in range(DEPTH, -1, -1):
        grams = grams << np.uint64(8) | out[place - back]
    return grams, row


def train_model(docs: DataFrame) -> DataFrame:
    """How often each byte follows each context of DEPTH bytes: gram (both as one number), n. The tree follows from it."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in slices(batch, size=8 << 20):
                codes, grams = pd.factorize(byte_stream(data, offsets)[0])
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(np.bincount(codes))], ["gram", "n"])

    return docs.select("text").mapInArrow(tasks, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _log_gamma(x, log: Callable):
    """ln of the gamma function for x of at least 1/2, by Stirling's series three places up."""
    y = x + 3
    return (y - 0.5) * log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y * y * y) - log(x * (x + 1) * (x + 2))


def _evidence(a, b, log: Callable):
    """ln of the estimate's chance for a zeros and b ones, as columns or arrays."""
    return _log_gamma(a + 0.5, log) + _log_gamma(b + 0.5, log) - _log_gamma(a + b + 1.0, log) - 1.1447298858494002


class _Level(NamedTuple):
    """The nodes of one depth for one of the eight decisions; ``place`` is the node of each distinct gram there."""

    ids: np.ndarray
    place: np.ndarray
    up: np.ndarray | None
    a: np.ndarray
    b: np.ndarray
    own: np.ndarray
    rest: np.ndarray
    whole: np.ndarray


def long_contexts(grams: np.ndarray, n: np.ndarray) -> list[list[_Level]]:
    """The weighted tree from depth SPLIT down to DEPTH over sorted distinct grams; unseen ones (n = 0) weigh nothing.

    ``own`` and ``rest`` are a node's weights for its own estimate and for deeper ones, ``up``
    is each node's place one depth up.
    """
    out: list[list[_Level]] = []
    for depth in range(DEPTH, SPLIT - 1, -1):
        above, levels = None, []
        if depth < DEPTH:
            grams, above = np.unique(grams & np.uint64((1 << 8 * (depth + 1)) - 1), return_inverse=True)
            n = np.bincount(above, n, len(grams))
        for k in range(8):
            mark = grams >> np.uint64(8 - k)
            fresh = np.append(True, mark[1:] != mark[:-1])
            first, place = np.flatnonzero(fresh), np.cumsum(fresh) - 1
            b = np.add.reduceat(n * (grams >> np.uint64(7 - k) & np.uint64(1)), first)
            a = np.add.reduceat(n, first) - b
            whole = np.where(a + b > 0, _evidence(a, b, np.log), 0.0)
            own, rest = np.ones(len(first)), np.zeros(len(first))
            if above is not None:
                child = out[0][k]
                up = np.zeros(len(child.ids), np.int64)
                up[child.place] = place[above]
                below = np.bincount(up, child.whole, len(first))
                both = np.logaddexp(whole, below)
                own, rest, whole = np.exp(whole - both), np.exp(below - both), both - np.log(2)
                out[0][k] = child._replace(up=up)
            ids = grams[first] >> np.uint64(8) << np.uint64(8) | np.uint64(1 << k) | (grams[first] & np.uint64(255)) >> np.uint64(8 - k)
            levels.append(_Level(ids, place, None, a, b, own, rest, whole))
        out.insert(0, levels)
    return out


def short_contexts(nodes: DataFrame) -> DataFrame:
    """For the nodes (id, a, b, whole) of depth SPLIT, what shorter contexts say: id, said, share, chance.

    ``said`` is their weighted part of the chance of a one, ``share`` the weight they leave to
    deeper nodes, and ``chance`` counts where nothing deeper was seen.
    """
    levels = [nodes]
    for depth in range(SPLIT - 1, -1, -1):
        level = levels[0].groupBy(F.expr(f"id & {(1 << 8 * (depth + 1)) - 1}L").alias("id")).agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.sum("whole").alias("below"))
        level = level.withColumn("block", F.when(F.col("a") + F.col("b") > 0, _evidence(F.col("a"), F.col("b"), F.log)).otherwise(0.0))
        level = level.withColumn("both", F.greatest("block", "below") + F.log1p(F.exp(-F.abs(F.col("block") - F.col("below")))))
        levels.insert(0, materialize(level.select("id", "a", "b", F.exp(F.col("block") - F.col("both")).alias("own"), F.exp(F.col("below") - F.col("both")).alias("rest"), (F.col("both") - np.log(2)).alias("whole"))))
    known = levels[0].select("id", F.lit(0.0).alias("said"), F.lit(1.0).alias("share"), F.lit(0.5).alias("chance"))
    for depth in range(SPLIT):
        p = (F.col("b") + 0.5) / (F.col("a") + F.col("b") + 1)
        chance = F.when(F.col("a") + F.col("b") > 0, F.col("said") + F.col("share") * p).otherwise(F.col("chance"))
        spoken = levels[depth].join(known, "id").select(F.col("id").alias("up"), (F.col("said") + F.col("share") * F.col("own") * p).alias("said"), (F.col("share") * F.col("rest")).alias("share"), chance.alias("chance"))
        deeper = levels[depth + 1].select("id", F.expr(f"id & {(1 << 8 * (depth + 1)) - 1}L").alias("up"))
        known = materialize(deeper.join(spoken, "up").select("id", "said", "share", "chance"))
    return known


def gram_chances(grams: DataFrame) -> DataFrame:
    """Columns gram and chance: log10 of the chance of each gram's last byte after the bytes before it.

    ``grams`` holds distinct grams and how often each occurs in the training text; those
    that occur there not at all (n = 0) are only asked for.
    """
    grams = materialize(grams.select("gram", "n"))
    parts = 1 + grams.count() // TREE_ROWS
    part = lambda context: F.expr(f"pmod(xxhash64({context}), {parts})").cast("int").alias("part")
    grams = grams.select("gram", "n", part(f"shiftright(gram, 8) & {(1 << 8 * SPLIT) - 1}L"))

    def tree(table: pa.Table) -> tuple[np.ndarray, list[list[_Level]]]:
        keys, n = table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy().astype(np.float64)
        order = np.argsort(keys)
        return keys[order], long_contexts(keys[order], n[order])

    def tops(table: pa.Table) -> pa.Table:
        top = tree(table)[1][0]
        return pa.table({"id": np.concatenate([x.ids for x in top]).view(np.int64), **{c: np.concatenate([getattr(x, c) for x in top]) for c in ("a", "b", "whole")}})

    def answer(table: pa.Table, known: pa.Table) -> pa.Table:
        keys, levels = tree(table)
        ids = known["id"].to_numpy()
        order = np.argsort(ids)
        ids, above = ids[order], [known[c].to_numpy()[order] for c in ("said", "share", "chance")]
        out = np.zeros(len(keys))
        for k in range(8):
            said, share, chance = (x[np.searchsorted(ids, levels[0][k].ids.view(np.int64))] for x in above)
            for depth, level in enumerate(x[k] for x in levels):
                if depth:
                    said, share, chance = said[level.up], share[level.up], chance[level.up]
                p = (level.b + 0.5) / (level.a + level.b + 1)
                chance = np.where(level.a + level.b > 0, said + share * p, chance)
                said, share = said + share * level.own * p, share * level.rest
            one = (keys >> np.uint64(7 - k) & np.uint64(1)).astype(bool)
            chance = chance[levels[-1][k].place]
            out += np.log10(np.clip(np.where(one, chance, 1 - chance), 1e-9, 1))
        return pa.table({"gram": keys.view(np.int64), "chance": out})

    known = short_contexts(materialize(grams.groupBy("part").applyInArrow(tops, "id long, a double, b double, whole double")))
    known = known.withColumn("part", part("shiftright(id, 8)"))
    return grams.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(answer, "gram long, chance double")


def log_chances(grams: np.ndarray, model: DataFrame) -> np.ndarray:
    """log10 of the chance of each number's last byte after the bytes before it, for a few numbers."""
    asked = model.sparkSession.createDataFrame([(int(g), 0) for g in np.unique(grams)], "gram long, n long")
    found = gram_chances(model.union(asked).groupBy("gram").agg(F.sum("n").alias("n"))).join(F.broadcast(asked.select("gram")), "gram")
    chances = {r.gram: r.chance for r in found.collect()}
    return np.array([chances[int(g)] for g in grams])


def text_tokens(table: pa.Table, size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, word hashes with an end token for each row, their rows, and the slice itself."""
    at = 0
    for batch in table.combine_chunks().to_batches():
        for first, n, data, offsets in slices(batch, size=size):
            starts, ends, doc = word_spans(LOWER[data], offsets)
            words = span_hashes(LOWER[data], starts, ends).view(np.int64)
            yield at + first, np.append(words, np.full(n, END_TOKEN)), np.append(doc, np.arange(n)), data, offsets
        at += len(batch)


def _sums(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of all parts in order, and the sums of their weights."""
    codes, values = pd.factorize(np.concatenate([v for v, _ in parts]))
    sums, order = np.bincount(codes, np.concatenate([w for _, w in parts]), len(values)), np.argsort(values)
    return values[order], sums[order].astype(np.int64)


def _local_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct tokens of a chunk, and how often each occurs in its training rows."""
    learn = ~np.array(table["held_out"].to_pylist(), bool)
    return _sums([(words, learn[at + row]) for at, words, row, _, _ in text_tokens(table)])


def _local_grams(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of a chunk, and how often each occurs in its training rows."""
    learn, parts = ~np.array(table["held_out"].to_pylist(), bool), []
    for at, _, _, data, offsets in text_tokens(table):
        grams, row = byte_stream(data, offsets)
        parts.append(_sums([(grams.view(np.int64), learn[at + row])]))
    return _sums(parts)


def score_documents(docs: DataFrame, holds_out: Column) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    Both models learn from the rows where ``holds_out`` is false. A text's tokens are its
    words with A-Z in lower case and one end. ``base_score`` adds the log10 of smoothed
    token frequencies, ``score`` is the context-tree model's log10 probability of the same
    tokens. A null text has the end alone. Documents meet both models chunk by chunk: a
    chunk asks once for each of its words and grams, however often it occurs.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(holds_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunked = docs.withColumn("chunk", F.expr(f"pmod(xxhash64(doc_id), {1 + size // CHUNK_BYTES})").cast("int"))

    def ask(table: pa.Table) -> pa.Table:
        (words, n), (grams, m) = _local_counts(table), _local_grams(table)
        is_gram = np.arange(len(words) + len(grams)) >= len(words)
        return pa.table({"chunk": np.full(len(is_gram), table["chunk"][0].as_py(), np.int32), "is_gram": is_gram, "key": np.append(words, grams), "own": np.append(n, m)})

    # Sorted keys take little space in a Parquet table, which three later steps read.
    folder = work_folder(spark, "scores")
    chunked.groupBy("chunk").applyInArrow(ask, "chunk int, is_gram boolean, key long, own long").write.parquet(folder)
    asked = spark.read.parquet(folder)
    words, grams = asked.where("NOT is_gram"), asked.where("is_gram")
    counted = words.withColumn("n", F.sum("own").over(Window.partitionBy("key")))
    totals = words.groupBy("key").agg(F.sum("own").alias("n")).agg(F.sum("n").alias("total"), F.sum((F.col("n") > 0).cast("long")).alias("distinct"))
    chances = gram_chances(grams.groupBy(F.col("key").alias("gram")).agg(F.sum("own").alias("n")))
    answers = counted.where("n != own").select("chunk", "is_gram", "key", F.col("n").cast("double").alias("value"))
    answers = answers.union(grams.join(chances.withColumnRenamed("gram", "key"), "key").select("chunk", "is_gram", "key", "chance"))

    def score(table: pa.Table, answer: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({f.name: pa.array([], f.type) for f in fields})
        is_gram, keys, values = answer["is_gram"].to_numpy(), answer["key"].to_numpy(), answer["value"].to_numpy()
        words, own = _local_counts(table)
        own[np.searchsorted(words, keys[~is_gram])] = values[~is_gram]
        order = np.flatnonzero(is_gram)[np.argsort(keys[is_gram])]
        known, chance = keys[order], values[order]
        out = np.zeros((5, len(table)))
        for at, tokens, row, data, offsets in text_tokens(table):
            n, c = len(offsets) - 1, own[np.searchsorted(words, tokens)]
            grams, place = byte_stream(data, offsets)
            codes, distinct = pd.factorize(grams.view(np.int64))
            logs = chance[np.searchsorted(known, distinct)][codes]
            out[:, at : at + n] = (np.bincount(row, None, n), np.bincount(row, c > 0, n), np.bincount(row, np.log10(c + 0.5), n), np.bincount(place, logs, n), np.bincount(place, None, n))
        return pa.table([table["doc_id"], table["held_out"], *(pa.array(out[k].astype(np.int64)) for k in (0, 1)), *(pa.array(out[k]) for k in (2, 3)), pa.array(-out[3] / out[4] / np.log10(2))], schema=fields)

    fields = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("logs", pa.float64()), ("score", pa.float64()), ("bits_per_byte", pa.float64())])
    scored = chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, bits_per_byte double")
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.col("total") + 0.5 * (F.col("distinct") + 1))
    return scored.join(F.broadcast(totals)).select("doc_id", "held_out", "n_tokens", "n_known", F.col("total").alias("train_tokens"), base.alias("base_score"), "score", "bits_per_byte")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents; a fifth of the ids is held out from both models."""
    return score_documents(spark.read.parquet(f"{tables}/documents.parquet"), held_out(5, 1))
