"""Rows and languages that must not get lost: repeated rows, missing ids and labels, long texts, clashing columns."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetsync.llm.language_id import identify_languages, sample_text
from fleetsync.llm.substring_dedup import without_repeats


def test_a_repeated_row_keeps_its_words_and_later_copies_lose_them(spark):
    text, other = " ".join(f"w{k}" for k in range(30)), " ".join(f"v{k}" for k in range(30))
    rows = [(1, text), (1, text), (2, "new " + text), (3, other), (3, other), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    found = without_repeats(docs, 20, F.struct("*").alias("row")).select("row.doc_id", "kept_text", "n_removed")
    assert sorted((tuple(r) for r in found.collect()), key=repr) == sorted([(1, text, 0), (1, text, 0), (2, "new", 30), (3, other, 0), (3, other, 0), (None, text, 0)], key=repr)


def test_a_language_with_only_long_texts_is_learned(spark):
    rng = random.Random(2)
    say = lambda words, n: " ".join(rng.choices(words, k=n))
    english, german = "the of and house tree water going there".split(), "der und nicht Straße Haus Baum gehen zwischen".split()
    rows = [(k, say(english, 60), "en") for k in range(30)] + [(100 + k, say(german, 9000), "de") for k in range(25)] + [(200, say(german, 40), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit(1))
    samples = sample_text(docs, 20_000)
    assert [lang for lang, _ in samples] == ["de", "en"] and all(0 < len(text) <= 80_000 for _, text in samples)
    found = identify_languages(docs, samples, F.struct("*").alias("row"))
    assert all(r.lang_pred == (r.row.lang or "de") for r in found.collect())
