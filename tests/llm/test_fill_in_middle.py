"""Fill-in-the-middle texts against a character-by-character version, and the round trip back."""

from __future__ import annotations

import hashlib
import re

from fleetsync.llm.fill_in_middle import fill_in_middle, restore_texts

# Made-up texts: markers, broken markers, accents, emoji, empty and long ones.
TEXTS = ["One two, three!", "", None, "é", "a<P>b", "a<P b> <S", "<", "<P", ">", "S>x<M", "ab\ncd\t12", "naïve 😀😀 café", "x" * 5000,
         "word " * 3000, "ÀÀ", "1234567890", "The quick brown fox <> jumps", "zz", "a b", "Tür und Tor"]


def by_hand(doc_id, text: str, seed: int = 1, rate: int = 90, suffix_first: int = 20):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    one, two = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_outputs_equal_the_plain_version_and_restore(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash", 7) for i in range(300)] + [(None, "no id here", "x", 1), (3, "é", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, h1 int").repartition(3)
    got = sorted((tuple(r) for r in restore_texts(fill_in_middle(docs)).collect()), key=repr)
    want = sorted(((i, *by_hand(i, t or ""), t or "") for i, t, *_ in rows), key=repr)
    assert got == want
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_every_text_can_be_rearranged_and_none(spark):
    docs = spark.createDataFrame([(i, "ab cd ef") for i in range(40)], "doc_id int, text string")
    assert {r.form for r in fill_in_middle(docs, seed=9, rate=100, suffix_first=100).collect()} == {"spm"}
    assert {r.output for r in fill_in_middle(docs, rate=0).collect()} == {"ab cd ef"}


def test_an_empty_table_gives_no_rows(spark):
    assert restore_texts(fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
