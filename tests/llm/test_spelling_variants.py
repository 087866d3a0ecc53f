"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

from fleetsync.llm.spelling_variants import count_words, document_words, group_spellings


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def by_hand(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return out


def made_up_counts() -> dict[str, int]:
    rng = random.Random(3)
    words = ["".join(rng.choices("aeéntßx", k=rng.randint(1, 7))) for _ in range(400)]
    words += ["e" * n for n in (30, 31, 32, 33, 40, 41)] + ["n" * 3000, "n" * 2999 + "x", "ab" * 1500, "ab" * 1500 + "a", "z", "zz", "😀ab", "😀b"]
    return {w: rng.choice([3, 3, 4, 6, 7, 14, 30, 100]) for w in words}


def test_words_equal_the_comparison_of_all_pairs(spark):
    counts = made_up_counts()
    rows = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n long, form string").repartition(4)
    assert {tuple(r) for r in group_spellings(rows).collect()} == by_hand(counts)


def test_chains_of_forms_lead_to_their_last_word(spark):
    words = ["a" * k + "b" * (12 - k) for k in range(13)]
    rows = spark.createDataFrame([(w, 3 * 2**k) for k, w in enumerate(words)], "word string, n long")
    assert {r.root for r in group_spellings(rows).collect()} == {words[-1]}


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Über über ÜBER-über Straße", None, "", "12 Naïve naïve\tNAÏVE naïve", "Kelvin kelvin kelvin Kelvin", "word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    every = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t or "")))
    want = {(w, n) for w, n in every.items() if len(w) >= 4 and n >= 2}
    assert {tuple(r) for r in count_words(document_words(docs), 4, 2).collect()} == want


def test_an_empty_table_gives_no_rows(spark):
    assert group_spellings(spark.createDataFrame([], "word string, n long")).collect() == []
