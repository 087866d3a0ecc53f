"""Text operators against plain Python on small invented texts: nulls, empty and long texts, copies, clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetsync.llm import (
    exact_dedup, fingerprints, language_id, line_dedup, lm_scoring, near_dedup, packing, sentencepiece_codec, substring_dedup, url_filter,
)
from fleetsync.llm.components import connected_components
from fleetsync.llm.text import word_spans

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, low long, bucket string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def texts() -> list[str | None]:
    """Made-up texts: random words, exact and near copies, a shared passage, a long text and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("aeinorstlé", k=rng.randint(2, 8))) for _ in range(900)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    passage, out = say(60), [say(rng.randint(1, 150)) for _ in range(25)]
    out += [say(20) + " " + passage + "\n" + say(20) for _ in range(4)]
    out += [out[3], out[3].replace(" ", "\t\n"), out[25] + " extra", out[25], "a " * 90, "a b " * 40, say(6000)]
    return out + [None, "", "  \n ", "12 !?", "Word", "Word", "▁ x  y"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, "xy"[i % 2], "s", None, 1, "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def plain():
    return {3 * i: t or "" for i, t in enumerate(texts())}


def test_exact_duplicates_share_the_smallest_id(docs, plain):
    groups: dict[str, list[int]] = {}
    for i, t in plain.items():
        groups.setdefault(" ".join(f"_{t}_".split())[1:-1] if not t.strip() else " " * t[0].isspace() + " ".join(t.split()) + " " * t[-1].isspace(), []).append(i)
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, capacity=4, max_depth=6).collect()}
    assert len(got) == len(plain)
    for members in groups.values():
        for i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(members), len(members), i == min(members))


def test_directory_splits_only_overfull_buckets():
    cells = exact_dedup.split_directory({0: 5, 1: 1, 8: 30, 15: 2}, capacity=8, max_depth=4)
    assert sorted(c for c, _, _ in cells) == [0, 1, 8, 15]
    assert dict((c, p) for c, _, p in cells)[8] == 4 and cells[0][1] == cells[1][1]


def test_repeated_windows_equal_brute_force(docs, plain):
    seen: set[tuple[bytes, ...]] = set()
    got = {r.doc_id: r for r in substring_dedup.without_repeats(docs, 20, "doc_id").collect()}
    for i, t in sorted(plain.items()):
        words = t.encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        assert (got[i].n_words, got[i].n_removed) == (len(words), sum(gone))
        assert got[i].kept_text.encode() == b" ".join(w for w, g in zip(words, gone) if not g)


def test_near_duplicates_equal_brute_force(docs, plain):
    sets = {}
    for i, t in plain.items():
        w = t.encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    got = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}


def test_components_follow_long_chains(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (7, 7), (None, 3)], "a long, b long")
    got = {r.id: r.component for r in connected_components(edges).collect()}
    assert got == {k: 0 for k in range(41)} | {90: 90, 100: 90}


def test_lines_keep_the_first_of_near_copies(spark):
    line = "one fairly long line about nothing in particular that someone wrote here and there today"
    rows = [(1, f"{line}\nother words stand alone"), (2, f"{line} too\n\nmore"), (3, None), (4, line)]
    got = line_dedup.without_duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "\nmore", 3: None, 4: ""}


def test_lines_that_differ_late_in_a_word_are_kept(spark):
    # Made-up addresses, numbers and unspaced sentences that start alike.
    lines = ["https://example.com/a", "https://example.com/b/c/d/e", "1234567890123", "1234567899999", "今天天气很好我们去公园散步", "今天天气很好我们在家里读书写字", "short", "shorn"]
    rows = [*enumerate(lines), (90, "x今天天气很好我们去公园散步吧然后回家吃饭看书睡觉"), (91, "今天天气很好我们去公园散步吧然后回家吃饭看书睡觉")]
    got = {r.doc_id: r.keep_doc_id for r in line_dedup.duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i for i in range(len(lines))} | {90: 90, 91: 90}


def family() -> list[tuple[int, str]]:
    """Made-up variants of one line: six for each place, near copies only if the same word was replaced."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    base = [word() for _ in range(20)]
    return [(6 * (at - 3) + k, " ".join([*base[:at], word(), *base[at + 1 :]])) for at in range(3, 17) for k in range(6)]


def test_lines_are_linked_past_unlike_members_of_their_buckets(spark):
    got = line_dedup.duplicate_lines(spark.createDataFrame(family(), "doc_id long, text string")).collect()
    assert {r.doc_id: r.keep_doc_id for r in got} == {i: i - i % 6 for i in range(84)}


def test_fingerprints_and_edited_texts(docs, plain):
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    order = sorted(plain, reverse=True)
    for k, i in enumerate(order):
        own, following = plain[i], plain[order[(k + 1) % len(order)]]
        half = len(own) // 2
        assert got[i].n_chars == len(own)
        assert got[i].edited_sha256 == hashlib.sha256((own[: len(own) - half] + following[:half]).encode()).hexdigest()
    assert got[9].fingerprint == got[87].fingerprint


def test_block_tables_find_all_within_the_radius(spark):
    rng = random.Random(1)
    base = [(rng.getrandbits(63), rng.getrandbits(63)) for _ in range(5)]
    near = {(h ^ sum(1 << b for b in rng.sample(range(60), n)), l) for h, l in base for n in range(6) for _ in range(5)}
    table = spark.createDataFrame(sorted(near), "high long, low long")
    want = {(*a, *b) for a in near for b in near if bin(a[0] ^ b[0]).count("1") + bin(a[1] ^ b[1]).count("1") <= 3}
    assert {tuple(r)[:4] for r in fingerprints.within_radius(table, table, 3).collect()} == want


def test_packing_covers_every_token_once(docs, plain):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, packing.TOKENIZER)
    tokenizer, rows = Tokenizer.from_file(path), packing.pack_documents(docs, path, capacity=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, t in plain.items():
        ids, at = np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes()) and r.doc_tokens == len(ids)
            at += r.length
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256


def test_chunked_encoding_equals_word_encoding_and_decodes(docs, plain):
    path = os.path.join(TOKENIZERS, sentencepiece_codec.VOCABULARY)
    by_chunks, by_words = ({r.doc_id: r for r in sentencepiece_codec.encode_documents(docs, path, giant).collect()} for giant in (0, 10**9))
    assert by_chunks == by_words and by_words.keys() == plain.keys()
    for i, t in plain.items():
        assert by_words[i].decoded_sha256 == hashlib.sha256(t.encode()).hexdigest()


def test_encoding_has_the_best_score_wherever_the_text_is_cut(plain):
    vocabulary = sentencepiece_codec.pieces(os.path.join(TOKENIZERS, sentencepiece_codec.VOCABULARY))
    score = {vocabulary.spelled[i].decode(): s for i, s in zip(vocabulary.ids, vocabulary.score)}
    worth = dict(zip(vocabulary.ids.tolist(), vocabulary.score))
    for text in (" " + plain[75][:400], " " + "a" * 300, " aé\U0001f642  x" * 20):
        best = [0.0]
        for end in range(1, len(text) + 1):
            fits = [best[k] + score[text[k:end]] for k in range(max(0, end - vocabulary.longest), end) if text[k:end] in score]
            best.append(max([best[-1] + sentencepiece_codec.BYTE_SCORE, *fits]))
        whole = sentencepiece_codec.encode_by_chunks(text, vocabulary, 1000).tolist()
        spelled = len(text) - len("".join(vocabulary.spelled[i].decode() for i in whole if i in worth))
        assert sum(worth.get(i, 0.0) for i in whole) + spelled * sentencepiece_codec.BYTE_SCORE == best[-1]
        assert all(sentencepiece_codec.encode_by_chunks(text, vocabulary, n).tolist() == whole for n in (16, 19, 77))


def test_scores_use_exact_token_counts_and_true_probabilities(docs, plain):
    got = {r.doc_id: r for r in lm_scoring.score_documents(docs, F.col("doc_id") % 2 == 1).collect()}
    counts: dict[bytes | None, int] = {}
    for i, t in plain.items():
        for w in [*t.encode().lower().split(), None]:
            counts[w] = counts.get(w, 0) + (i % 2 == 0)
    total, distinct = sum(counts.values()), sum(n > 0 for n in counts.values())
    for i, t in plain.items():
        words = [*t.encode().lower().split(), None]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert got[i].base_score == pytest.approx(base) and got[i].n_known == sum(counts[w] > 0 for w in words)
    model = lm_scoring.train_model(docs)
    follow = (np.uint64(0x0A206120610A) << np.uint64(8)) + np.arange(256, dtype=np.uint64)
    assert (10 ** lm_scoring.log_chances(follow, model)).sum() == pytest.approx(1)


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "to", "ri"], "bb": ["ush", "elm", "orn"]}  # two made-up languages
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40)), lang) for i in range(40) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 !", None), (92, "", "bb")], "doc_id long, text string, lang string")
    samples = language_id.sample_text(docs.where("doc_id < 20"), 5000)
    got = {r.doc_id: r for r in language_id.identify_languages(docs, samples, "doc_id").collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert {(got[i].lang_pred, got[i].score) for i in (90, 91, 92)} == {("und", 0.0)}


def test_rules_decide_before_the_trees(spark):
    urls = ["http://A.Example.NET/en/1?q=1", "http://x.net/a", "http://x.net", "http://example.com/de/x#y", "http://b.org/fr/", "nourl", None]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [got[i].rule for i in range(7)] == ["example.net/en/", "net/", None, "example.com/de/", "org/fr/", None, None]
    assert (got[0].host, got[0].path, got[0].verdict, got[6].host) == ("a.example.net", "/en/1", "allow", "")


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    assert exact_dedup.exact_duplicates(none).count() == near_dedup.near_duplicates(none).count() == 0
    assert substring_dedup.without_repeats(none, 20, "doc_id").count() == line_dedup.duplicate_lines(none).count() == 0
    assert fingerprints.fingerprint_documents(none).count() == lm_scoring.score_documents(none, F.lit(False)).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs):
    now = docs.select("doc_id", "text", "lang", "source", "n_chars")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, "").cache()
        assert now.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert word_spans(np.zeros(0, np.uint8), np.zeros(1, np.int64))[0].size == 0
