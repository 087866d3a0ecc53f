"""Repeated strings against a count of all windows, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetsync.llm.suffix_dedup import repeated_starts, without_repeated_strings


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    say = lambda n: "".join(rng.choices("abcdé fgh", k=n))
    passage, copied = say(70), say(300)
    out = [say(rng.randint(0, 120)) for _ in range(30)]
    out += [say(rng.randint(0, 30)) + passage[rng.randint(0, 9):] + say(rng.randint(0, 30)) for _ in range(60)]
    out += [copied, copied, copied[:150] + "X" + copied[150:], copied + copied[:40], "a" * 4000, "a" * 41, "ab" * 60, "abc" * 500]
    return out + [None, "", "a", say(39), say(40), say(9000)]


def by_hand(texts: list[bytes], length: int) -> list[tuple]:
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        out.append((len(t), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("largest_bucket", [1024, 2])
def test_removed_bytes_equal_a_count_of_all_windows(spark, largest_bucket):
    texts = made_up_texts()
    # Rows without an id, a repeated row and two texts that share an id are added to the rest.
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, texts[3], "x", 1), (None, texts[40], "x", 1), (7, texts[7], "x", 1), (8, texts[50], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string, n int").repartition(5)
    want = by_hand([(t or "").encode() for _, t, *_ in rows], 40)
    got = without_repeated_strings(docs, 40, largest_bucket).collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted(((i, *w) for (i, *_), w in zip(rows, want)), key=repr)


@pytest.mark.parametrize("text", ["-" * 250, "ab" * 101, "one line, again and again\n" * 9, "x" + "0123456789" * 21 + "y"])
def test_a_text_that_repeats_only_itself(spark, text):
    docs = spark.createDataFrame([(1, text), (2, "".join(map(str, range(200))))], "doc_id long, text string")
    got = [tuple(r)[1:] for r in without_repeated_strings(docs).orderBy("doc_id").collect()]
    assert got == by_hand([t.encode() for t in (text, "".join(map(str, range(200))))], 200)
    assert got[0][1] > 200


@pytest.mark.parametrize("length", [16, 23, 64, 200])
def test_buckets_are_refined_to_the_exact_length(length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))).encode() for _ in range(60)] + [b"ab" * 150, b"ab" * 151, b"", b"b" * 300]
    texts += [texts[0] * 4, texts[0] * 3]
    offsets = np.cumsum([0, *map(len, texts)])
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    want = [seen[t[k : k + length]] > 1 if k + length <= len(t) else False for t in texts for k in range(len(t))]
    assert repeated_starts(np.frombuffer(b"".join(texts), np.uint8), offsets, length).tolist() == want


def test_an_empty_table_gives_no_rows(spark):
    assert without_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []
