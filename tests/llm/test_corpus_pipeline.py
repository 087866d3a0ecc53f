"""The corpus pipeline's stages, row by row, on made-up documents."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, n_words int, lang_pred string, kept_id int"


def made_up(labels: bool):
    rng = random.Random(6)
    words = ["".join(rng.choices("aeinorstl", k=rng.randint(3, 8))) for _ in range(800)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    passage, near, line, own = rng.choices(words, k=40), rng.choices(words, k=120), say(12), say(50)
    # The same words in lines that break elsewhere: no line repeats, but the documents do.
    wrapped = lambda text, first: "\n".join(" ".join(text[max(0, k) : k + 20]) for k in range(first, len(text), 20))
    texts = {1: say(50), 2: None, 3: "12 !?", 4: wrapped(near, 0), 5: wrapped(near, -10), 6: f"{say(50)}\n{wrapped(passage, 0)}", 7: f"{wrapped(passage, -10)}\n{own}", 8: f"{line}\nwell {say(9)}", 9: f"{line}\nfine {say(9)}"}
    rows = [(i, t, "en" if labels and i != 1 else None, "s", 0, 1, 2, "x", 3) for i, t in texts.items()]
    lonely = say(30)
    return rows + [(None, lonely, None, "s", 0, 1, 2, "x", 3)], texts, own, line, lonely


@pytest.mark.parametrize("labels", [True, False])
def test_each_stage_removes_what_it_should_and_no_more(spark, labels):
    rows, texts, own, line, lonely = made_up(labels)
    docs, seen = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "").checkpoint()
        assert result.columns == docs.columns
        docs, seen[name] = result, {r.doc_id: r for r in result.collect()}
    assert set(seen["language_id"]) == {None, 1, 4, 5, 6, 7, 8, 9}
    assert {r.lang for r in seen["language_id"].values()} == ({"en"} if labels else {None})
    assert seen["line_dedup"][8].text == texts[8] and line not in seen["line_dedup"][9].text and "fine" in seen["line_dedup"][9].text
    assert set(seen["near_dedup"]) == {None, 1, 4, 6, 7, 8, 9}
    last = seen["substring_dedup"]
    assert (last[6].text, last[7].text, last[None].text, last[1].text) == (texts[6], own, lonely, texts[1])
    assert {(r.score, r.n_words, r.lang_pred) for r in last.values()} == {(1, 2, "x")}
    if os.environ.get("TOKENIZER_DIR"):
        packed = corpus_pipeline.pack_sequences(spark, docs, "").groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
        assert {r.doc_id: r.n == r.all for r in packed.collect()} == dict.fromkeys(last, True)
