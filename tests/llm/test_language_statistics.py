"""Collocations and ranked search against brute force, language identification on rows that it has not seen.

All texts are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starpulse.llm import collocations, language_id, length_strata

DOCS = "doc_id long, text string, lang string, phrase string, key long, part int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "clash", 7, 1) for i, t, lang in rows], DOCS)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_collocations(rows, least, top):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: c for p, c in counts.items() if len(p) > 1 and c >= least}
        inside = {p[i:i + m] for p, c in frequent.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
                  if c >= counts[p[i:i + m]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def phrase_rows():
    r = random.Random(5)
    stock = ["new york", "in the\tend", "état d'esprit grand", "a b c d e f", "the", "of", "x", "y", "Zoo", "é", "a b"]
    texts = [" ".join(r.choice(stock) for _ in range(r.randrange(60))) for _ in range(300)]
    texts = [t.replace(" x ", r.choice([". ", ",", "\n", " x\t ", "! "])) for t in texts]
    odd = ["", None, "  \t", "one", "a b c d e f", "new york " * 3000, "...", "same same same same", "same same same same"]
    return [(i, t, r.choice(["en", "fr", None])) for i, t in enumerate(texts + odd)]


@pytest.mark.parametrize("capacity", [1 << 20, 40])
def test_collocations_equal_brute_force(spark, monkeypatch, capacity):
    monkeypatch.setattr(collocations, "BUFFER", 5000)
    monkeypatch.setattr(collocations, "CAPACITY", capacity)
    rows = phrase_rows()
    for least, top in ((20, 2000), (60, 7)):
        got = [tuple(r) for r in collocations.collocations(table(spark, rows), least=least, top=top).collect()]
        assert sorted(got) == brute_collocations(rows, least, top)


def test_collocations_without_rows_or_candidates(spark):
    assert collocations.collocations(table(spark, [])).count() == 0
    assert collocations.collocations(table(spark, [(1, "a b a b", "en"), (2, None, None)])).count() == 0


def test_collocations_in_a_very_long_text(spark):
    rows = [(1, "ab cd, " * 300_000, "en")]
    assert [tuple(r) for r in collocations.collocations(table(spark, rows)).collect()] == [
        ("en", 1, "ab cd", 300_000, 300_000, 300_000, 600_000, 2000)]


def test_summary_keeps_every_frequent_item_while_counters_run_out():
    r = np.random.default_rng(1)
    items = np.append(r.integers(0, 50_000, 100_000), np.repeat(np.arange(20), 300))
    r.shuffle(items)
    summary = collocations.Summary(capacity=1000, least=300)
    for part in np.array_split(items, 40):
        values, counts = np.unique(part, return_counts=True)
        summary.merge(values.astype(np.uint64), counts.astype(np.uint64))
        summary.settle()
        assert len(summary.items) <= 1000
    assert 0 < summary.lost < 300
    assert set(range(20)) <= set(summary.survivors().tolist())


TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_search(rows, items, k):
    docs = {i: Counter(TERMS.findall(lower(t))) for i, t, _ in rows if TERMS.search(lower(t))}
    total, terms = len(docs), sum(c.total() for c in docs.values())
    df = Counter(t for c in docs.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for key, counts in docs.items():
            m = 75 + 25 * counts.total() * total // terms
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in TERMS.findall(lower(text)) if counts[t])
            if score > 0:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("postings", [2_000_000, 300])
def test_ranked_search_equals_brute_force(spark, monkeypatch, postings):
    monkeypatch.setattr(length_strata, "SHELF_POSTINGS", postings)
    r = random.Random(8)
    vocabulary = [f"W{int(1.3 ** i)}" for i in range(25)] + ["é", "漢字", "x_y", "don't", "12"]
    texts = [r.choice(" ,\n").join(r.choices(vocabulary, k=r.choice([1, 5, 5, 40, 200]))) for _ in range(400)]
    texts += [None, "", "?!", "same same", "same same", "W1 " * 20_000, texts[0], texts[0]]
    rows = [(3 * i, t, "en") for i, t in enumerate(texts)]
    items = [(i, " ".join(r.choices(vocabulary, k=r.randrange(1, 30)))) for i in range(40)] + [
        (100, "same"), (101, "absent words"), (102, ""), (103, None)]
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(x) for x in length_strata.ranked_search(table(spark, rows), asked).collect()]
    assert sorted(got) == brute_search(rows, items, 20)
    monkeypatch.setattr(length_strata, "QUERY_BYTES", 500)
    again = length_strata.ranked_search(table(spark, rows), asked)
    assert sorted(tuple(x) for x in again.collect()) == sorted(got)


def test_ranked_search_of_empty_tables(spark):
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert length_strata.ranked_search(table(spark, []), asked).count() == 0
    assert length_strata.ranked_search(table(spark, [(1, "a", "en")]), asked.limit(0)).count() == 0


def spoken(r, language):
    endings = {"aa": ["ung", "heit", "er"], "bb": ["tion", "ing", "ed"], "cc": ["ción", "ado", "os"]}[language]
    stems = ["mar", "sol", "ter", "fin", "gra", "pol", "den"]
    return " ".join(r.choice(stems) + r.choice(endings) for _ in range(r.randrange(3, 60)))


def test_language_of_unseen_documents(spark):
    r = random.Random(2)
    langs = [r.choice(["aa", "aa", "aa", "bb", "cc"]) for _ in range(600)]
    odd = [None, "", "12 ?!", "\n", "a", spoken(r, "bb") * 20_000]
    rows = [(i, spoken(r, x), x if i % 10 else None) for i, x in enumerate(langs)] + [(1000 + i, t, "aa") for i, t in enumerate(odd)]
    got = {x.doc_id: x for x in language_id.identify_language(table(spark, rows)).collect()}
    assert len(got) == len(rows)
    unseen = [i for i in range(600) if got[i].held_out or i % 10 == 0]
    assert len(unseen) > 150 and np.mean([got[i].lang_pred == langs[i] for i in unseen]) > 0.97
    assert all(0 <= x.score <= 1 for x in got.values())
    assert [(got[1000 + i].lang_pred, got[1000 + i].score) for i in range(4)] == [("und", 0)] * 4
    assert got[1005].lang_pred == "bb"


def test_language_with_nothing_to_learn(spark):
    assert language_id.identify_language(table(spark, [])).count() == 0
    rows = language_id.identify_language(table(spark, [(1, "text", None), (None, "text", None)])).collect()
    assert [(x.lang_pred, x.score, x.held_out) for x in rows] == [("und", 0, x.held_out) for x in rows]
