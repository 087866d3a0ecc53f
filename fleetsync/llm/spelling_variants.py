"""Spelling variants: words one edit apart, found in a trie of letter-group counts.

A word is described by how often each group of letters occurs in it. One inserted, deleted
or replaced letter raises at most one of these counts by one and lowers at most one by one.
The words are arranged in a trie by their successive counts, and a search walks down it
with a budget of one surplus and one deficit. Only words in the leaves it reaches are
compared letter by letter.

The top of the trie (the word's length and its first counts) divides the words among tasks.
A word visits each subtree that its budget can reach, always the larger one of a pair, so
every pair meets exactly once and no task holds more than one subtree and its visitors.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsync.session import materialize

WORD = "[A-Za-z\\u00C0-\\u00FF]+"
# Letter groups of the trie's levels, from the top; all other code points make one more level.
LEVELS = ("e", "n", "t", "i", "r", "a", "o", "s", "hu", "lcgk", "dbmpw")
TOP = 3
STATES = 1 << 18
CELLS = 1 << 22
_BITS = 5
_MOST = (1 << _BITS) - 1
_LEVEL = np.full(256, len(LEVELS))
for _k, _letters in enumerate(LEVELS):
    _LEVEL[[ord(c) for c in _letters]] = _k


def document_words(docs: DataFrame) -> DataFrame:
    """Every word of every whole text as (doc_id, word), with A-Z lower-cased; a null text has none."""
    text, capitals = F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, capitals, capitals.lower()))
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word"))


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Distinct words of at least ``min_length`` code points and ``min_count`` occurrences: word, n."""
    long_enough = words.where(F.char_length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _visits() -> list[tuple[int, ...]]:
    """Changes of (length, first counts) within the budget, upwards only; the first is no change."""
    out = []
    for change in itertools.product((-1, 0, 1), repeat=TOP):
        up, down = change.count(1), change.count(-1)
        if up > 1 or down > 1:
            continue
        for size in (-1, 0, 1):
            # Longer words have no deficit without a surplus to match, shorter ones the reverse.
            if (size == 1 and down) or (size == -1 and up) or (size, *change) < (0,) * (TOP + 1):
                continue
            out.append((size, *change))
    return sorted(out)


class Words:
    """Words as one array of code points, with their letter-group counts packed into one integer."""

    def __init__(self, words: list[str]):
        self.size = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.size) - self.size
        self.chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1)
        levels = len(LEVELS) + 1
        place = np.where(self.chars <= 256, _LEVEL[np.minimum(self.chars, 256) - 1], len(LEVELS))
        cell = np.repeat(np.arange(len(words)) * levels, self.size) + place
        self.counts = np.minimum(np.bincount(cell, minlength=levels * len(words)).reshape(-1, levels), _MOST)
        self.vector = np.zeros(len(words), np.int64)
        for k in range(levels):
            self.vector = (self.vector << _BITS) | self.counts[:, k]

    def _letters(self, words: np.ndarray, width: int) -> np.ndarray:
        at = np.arange(width)
        out = self.chars[np.minimum(self.start[words][:, None] + at, len(self.chars) - 1)]
        out[at >= self.size[words][:, None]] = 0
        return out

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the words of each pair differ by exactly one inserted, deleted or replaced code point."""
        short, long = np.where(self.size[a] <= self.size[b], (a, b), (b, a))
        gap, out = self.size[long] - self.size[short], np.zeros(len(a), bool)
        order = np.argsort(self.size[long], kind="stable")
        order, at = order[gap[order] <= 1], 0
        while at < len(order):
            # As many pairs at a time as fit a bounded matrix; they are sorted by length.
            to = min(len(order), at + max(1, CELLS // int(self.size[long[order[at]]] + 8)))
            while to > at + 1 and (to - at) * int(self.size[long[order[to - 1]]]) > CELLS:
                to = at + (to - at) // 2
            part = order[at:to]
            width = int(self.size[long[part[-1]]])
            u, v = self._letters(short[part], width), self._letters(long[part], width + 1)
            unlike = u != v[:, :width]
            later = np.arange(width) >= np.argmax(unlike, axis=1)[:, None]
            shifted = ~((u != v[:, 1:]) & later).any(axis=1)
            out[part] = np.where(gap[part] == 0, unlike.sum(axis=1) == 1, shifted)
            at = to
        return out


def near_pairs(words: Words, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a word and a resident one edit apart; two residents are paired once.

    A depth-first search over blocks of (word, node, surplus, deficit): the deepest block is
    always taken first, so only a bounded number of states waits at each level.
    """
    levels = len(LEVELS) + 1
    residents = np.flatnonzero(home)
    residents = residents[np.argsort(words.vector[residents], kind="stable")]
    vectors = words.vector[residents]
    nodes = [np.unique(vectors >> (_BITS * (levels - k))) for k in range(levels + 1)]
    everyone = np.arange(len(home))
    stack = [(0, everyone[i : i + STATES], np.zeros(len(everyone[i : i + STATES]), np.int64), np.ones(len(everyone[i : i + STATES]), bool),
              np.ones(len(everyone[i : i + STATES]), bool)) for i in range(0, len(home), STATES)]
    while stack:
        level, word, node, surplus, deficit = stack.pop()
        if level == levels:
            low, high = np.searchsorted(vectors, node), np.searchsorted(vectors, node, "right")
            many = high - low
            ends = np.cumsum(many)
            for block in np.split(np.arange(len(word)), np.searchsorted(ends, np.arange(STATES, ends[-1], STATES))):
                if len(block):
                    a = np.repeat(word[block], many[block])
                    b = residents[np.arange(len(a)) + np.repeat(low[block] - (np.cumsum(many[block]) - many[block]), many[block])]
                    once = ~home[a] | (a < b)
                    a, b = a[once], b[once]
                    near = words.one_edit(a, b)
                    yield a[near], b[near]
            continue
        own, child = words.counts[word, level], nodes[level + 1]
        for change, allowed in ((0, None), (1, surplus), (-1, deficit)):
            count = own + change
            ok = (count >= 0) & (count <= _MOST) if allowed is None else allowed & (count >= 0) & (count <= _MOST)
            to = (node << _BITS) | count
            found = np.minimum(np.searchsorted(child, to), len(child) - 1) if len(child) else to
            ok = ok & (child[found] == to) if len(child) else ok & False
            if ok.any():
                stack.append((level + 1, word[ok], to[ok], surplus[ok] & (change != 1), deficit[ok] & (change != -1)))


def near_words(counts: DataFrame) -> DataFrame:
    """Per word with near words: word, n_near, and the near word of largest n (``form``, ``form_n``).

    ``counts`` holds distinct words with their n. Ties of n go to the smallest word in code-point order.
    """
    visits = np.array(_visits())
    keys = ["size", *[f"top{k}" for k in range(TOP)]]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = Words(batch.column("word").to_pylist())
            place = np.concatenate([known.size[:, None], known.counts[:, :TOP]], axis=1)
            for k, visit in enumerate(visits):
                to = place + visit
                ok = np.flatnonzero((to >= 0).all(axis=1))
                part = batch.take(pa.array(ok))
                yield pa.RecordBatch.from_arrays([*[pa.array(to[ok, i], pa.int32()) for i in range(TOP + 1)], pa.array(np.full(len(ok), k == 0)), *part.columns],
                                                 [*keys, "home", *part.schema.names])

    def search(group: pa.Table) -> pa.Table:
        home, n, names = group["home"].to_numpy(), group["n"].to_numpy(), group["word"].to_pylist()
        pairs = list(near_pairs(Words(names), home)) if home.any() else []
        a = np.concatenate([np.zeros(0, np.int64), *[x for pair in pairs for x in pair]])
        b = np.concatenate([np.zeros(0, np.int64), *[x for pair in pairs for x in pair[::-1]]])
        used = np.unique(b)
        rank = np.zeros(len(names), np.int64)
        rank[sorted(used.tolist(), key=lambda i: (-n[i], names[i]))] = np.arange(len(used))
        order = np.lexsort((rank[b], a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        best = b[first]
        return pa.table({"word": pa.array([names[i] for i in a[first]], pa.string()), "n_near": pa.array(np.diff(np.append(first, len(a))), pa.int64()),
                         "form": pa.array([names[i] for i in best], pa.string()), "form_n": pa.array(n[best], pa.int64())})

    routed = counts.select("word", "n").mapInArrow(route, ", ".join(f"{k} int" for k in keys) + ", home boolean, word string, n long")
    found = routed.groupBy(*keys).applyInArrow(search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def group_spellings(counts: DataFrame, times: int = 2) -> DataFrame:
    """Each word with the more frequent spelling it is a variant of: word, form, root, n, n_near, form_n.

    ``counts`` holds distinct non-null words with their number of occurrences n. A word's
    form is its near word of largest n, if that n is at least ``times`` the word's own, else
    null; root follows forms to the last and is the word itself where there is none. n grows
    with every step, so a chain is never longer than its logarithm, and each round of joins
    halves what is left of it. An empty table gives no rows.
    """
    counts = materialize(counts.select("word", "n"))
    near = counts.join(near_words(counts), "word", "left")
    strong = F.col("form_n") >= times * F.col("n")
    words = materialize(near.select("word", F.when(strong, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                    F.when(strong, F.col("form_n")).alias("form_n")))
    links = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    return words.join(links.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
