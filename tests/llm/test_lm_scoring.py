"""Text scores against a plain Python context tree that keeps every context."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetsync.llm import lm_scoring


def bytes_read(text: str | None) -> bytes:
    """End marks, then the words with a space after each, then one end mark."""
    return b"\n" * lm_scoring.DEPTH + b"".join(w + b" " for w in (text or "").encode().lower().split()) + b"\n"


def decisions(data: bytes):
    """Each byte's contexts from the shortest on, and its eight (node, bit) decisions."""
    for i in range(lm_scoring.DEPTH, len(data)):
        contexts = [data[i - d : i] for d in range(lm_scoring.DEPTH + 1)]
        yield contexts, [(1 << k | data[i] >> (8 - k), data[i] >> (7 - k) & 1) for k in range(8)]


def plain_scores(learn: list[str | None], texts: list[str | None]) -> list[float]:
    counts, children = defaultdict(lambda: [0, 0]), defaultdict(set)
    for text in learn:
        for contexts, steps in decisions(bytes_read(text)):
            for node, bit in steps:
                for short, long in zip(contexts, [*contexts[1:], None]):
                    counts[short, node][bit] += 1
                    if long is not None:
                        children[short, node].add(long)
    weights: dict[tuple[bytes, int], tuple[float, float]] = {}

    def weigh(context: bytes, node: int) -> float:
        a, b = counts[context, node]
        block = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        if len(context) == lm_scoring.DEPTH:
            weights[context, node] = 1.0
            return block
        below = sum(weigh(c, node) for c in sorted(children[context, node]))
        top = max(block, below)
        both = top + math.log(math.exp(block - top) + math.exp(below - top))
        weights[context, node] = math.exp(block - both)
        return both - math.log(2)

    for node in range(1, 256):
        if (b"", node) in counts:
            weigh(b"", node)
    out = []
    for text in texts:
        total = 0.0
        for contexts, steps in decisions(bytes_read(text)):
            for node, bit in steps:
                seen = [c for c in contexts if (c, node) in counts]
                chance = 0.5
                for c in reversed(seen):
                    a, b = counts[c, node]
                    own = 1.0 if c == seen[-1] else weights[c, node]
                    chance = own * (b + 0.5) / (a + b + 1) + (1 - own) * chance
                total += math.log10(chance if bit else 1 - chance)
        out.append(total)
    return out


def test_scores_use_every_context_of_the_training_texts(spark, monkeypatch):
    rng = random.Random(8)
    # Made-up words of many different letters, so that the texts hold many contexts.
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 9))) for _ in range(700)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(30)] + ["QQ Zz 漢字 ~", "", None, "a " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Small parts, so that the tree is spread over several tasks.
    monkeypatch.setattr(lm_scoring, "TREE_ROWS", 2000)
    monkeypatch.setattr(lm_scoring, "CHUNK_BYTES", 5000)
    got = {r.doc_id: r.score for r in lm_scoring.score_documents(docs, F.col("doc_id") % 5 == 0).collect()}
    expected = plain_scores([t for i, t in enumerate(texts) if i % 5], texts)
    assert [got[i] for i in range(len(texts))] == pytest.approx(expected, rel=1e-5)
