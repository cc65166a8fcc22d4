"""Each operator against a brute-force version, a round trip or held-out rows, odd rows included.

All texts, captures and tool calls here are made up for the tests.
"""

import datetime as dt
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer
from starpulse.llm import (
    byte_bpe, cotraining, impact_search, line_spread, ngram_join, packing, quartile_digest, revisits, tool_calls, toxicity,
)
from starpulse.llm.jobs import tokenizer_file
from starpulse.operators import components
from starpulse.operators.components import connected_components
from starpulse.session import materialize
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, key string, row int"
ODD = ["", None, " ", "\n\n  x", "it's we'll 'sa  ''s", "é漢字 １２ ½!?　a", "a" * 3000, "<|endoftext|> b", "same", "same"]


def table(spark, texts, first=0):
    rows = [(first + i, t, "en", f"s{i % 13}", "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(seed, n, vocabulary=400):
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.ranks_from_tiktoken(tokenizer_file("byte_bpe_50k.tiktoken"))


def test_a_large_vocabulary_of_pieces_is_merged_once(tokens, monkeypatch):
    encoder = byte_bpe.Encoder(tokens)
    slices = [[f" {chr(97 + i)}{chr(97 + j)}q" + " zx".join(map(chr, range(0x4E00 + 400 * i, 0x4E00 + 400 * i + 400)))
               + "".join(f" q{chr(97 + i)}{chr(97 + j)}{chr(97 + k)}{chr(97 + m)}x" for k in range(26) for m in range(26))
               for j in range(26)] for i in range(20)]
    first = [encoder.encode(texts) for texts in slices]
    merged = []
    merge = encoder._merge
    monkeypatch.setattr(encoder, "_merge", lambda pieces: merged.extend(pieces) or merge(pieces))
    assert [encoder.encode(texts) for texts in slices] == first
    assert not [p for p in merged if len(p) <= 64]


def test_bpe_equals_library_and_round_trips(spark, tokens):
    r = random.Random(3)
    texts = ODD + ["".join(r.choice("ab'strevl  \n\t1²é漢?! ") for _ in range(60)) for _ in range(300)]
    library = tiktoken.Encoding(
        "test", pat_str=packing.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.decode_tokens(byte_bpe.encode_texts(table(spark, texts), tokens), tokens).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
    assert byte_bpe.encode_texts(table(spark, []), tokens).count() == 0


def test_packing_places_every_token_once(spark):
    vocabulary = byte_bpe.ranks_from_json(tokenizer_file("byte_bpe_50k.json"))
    texts = ODD + [" ".join(words(i, 7 * i)) for i in range(60)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.token_pieces(table(spark, texts), vocabulary, capacity=64)
    rows = packing.pack_best_fit(pieces, capacity=64).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and (r.piece == 0 or r.length == 64)
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert ids[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.03 * sum(map(len, ids.values())) / 64 + 1
    odd = spark.createDataFrame([(1, None), (2, 0), (3, 65), (4, 64)], "id int, length int")
    assert {r.id: r.offset for r in packing.pack_best_fit(odd, capacity=64).collect()} == {1: None, 2: None, 3: None, 4: 0}


def test_ngram_groups_equal_brute_force(spark, monkeypatch):
    texts = list(ODD)
    for family in range(12):
        base = words(family, 30 + 25 * family)
        for copy in range(8):
            own, r = list(base), random.Random(100 * family + copy)
            for _ in range(copy):
                own[r.randrange(len(own))] = f"new{r.random()}"
            texts.append(" ".join(own) if copy % 2 else " ".join(own).upper())
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + 4]) for i in range(max(1, len(found) - 3))} if found else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if x == old else x for x in root]
    family_keys = ngram_join.family_keys
    # the second splits families over several tiles, the third has no MinHash keys in common
    for tile, keys in ((1_500_000, family_keys), (300, family_keys), (1_500_000, lambda *_: np.zeros(0, np.uint64))):
        monkeypatch.setattr(ngram_join, "TILE_WORDS", tile)
        monkeypatch.setattr(ngram_join, "family_keys", keys)
        got = ngram_join.ngram_groups(table(spark, texts), size=4, numerator=85).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
            i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert ngram_join.ngram_groups(table(spark, [])).count() == 0


def test_a_round_of_components_has_few_shuffles(spark, monkeypatch):
    plans = []

    def noted(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, label)

    monkeypatch.setattr(components, "materialize", noted)
    r = random.Random(8)
    edges = [(r.randrange(300), r.randrange(300)) for _ in range(200)] + [(5, 5), (None, 7), (400, 301), (400, 302), (301, 400)]
    least = {x: x for e in edges if None not in e and e[0] != e[1] for x in e}
    for _ in least:
        for a, b in edges:
            if a in least and b in least:
                least[a] = least[b] = min(least[a], least[b])
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert sorted(map(tuple, got)) == sorted(least.items())
    shuffles = [p.count("Exchange hashpartitioning") for p in plans]
    assert len(shuffles) > 2 and max(shuffles) <= 8


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 80: 80, 90: 80}


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(impact_search, "INDEX_ROWS", 100)
    r = np.random.default_rng(5)
    vectors = r.normal(0, 0.2, (350, 16)).round(2).tolist()
    vectors[40] = vectors[41]
    odd = [None, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    got = impact_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5)
    x = np.floor(64 * np.array(vectors)).astype(int)
    wanted = []
    for q in range(0, 350, 20):
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(350), -score)) if i != q][:5]
        wanted += [(q, k + 1, i, score[i]) for k, i in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == sorted(wanted)


def test_shared_lines_stay_once(spark):
    footer, own = "shared footer line", [f"text {i}" for i in range(30)]
    texts = [f"{t}\n{footer}" for t in own] + [f"few\n{own[0]}", None, "", "\n\n"]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_spread.remove_shared_lines(table(spark, texts)).collect()}
    assert got[0] == (texts[0], 0)
    assert all(got[i] == (own[i], 1) for i in range(1, 30))
    assert [got[i] for i in range(30, 34)] == [(t, 0) for t in texts[30:]]


def test_shared_lines_leave_documents_without_a_site(spark):
    texts = [f"text {i}\nshared by {'ten' if i < 12 else 'nine'}" for i in range(22)]
    docs = table(spark, texts).withColumn("source", F.when(~F.col("doc_id").isin(0, 11, 12), F.concat(F.lit("s"), "doc_id")))
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_spread.remove_shared_lines(docs).collect()}
    assert got == {i: (f"text {i}", 1) if 0 < i < 12 else (t, 0) for i, t in enumerate(texts)}


@pytest.mark.parametrize("sent", [1_000_000, 0])
def test_shared_lines_equal_brute_force(spark, monkeypatch, sent):
    monkeypatch.setattr(line_spread, "SENT_LINES", sent)
    r = random.Random(4)
    stock = [f"line {i}" for i in range(60)] + ["", "  ", "é漢"]
    weight = [1 / (1 + i) for i in range(len(stock))]
    texts = ["\n".join(r.choice(["", " "]) + x for x in r.choices(stock, weight, k=r.randrange(1, 12))) for _ in range(300)]
    texts += [None, "", "line 0\n" * 200_000]
    rows = [(i if i % 50 else None, t, r.choice([f"s{i % 15}", None]), i, "a", "b") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key int, _dropped string, removed_lines string")
    sites, first = defaultdict(set), {}
    for key, text, site, *_ in rows:
        for line in {x.strip(" ") for x in (text or "").split("\n")} - {""} if key is not None else ():
            sites[line] |= {site} - {None}
            first[line] = min(key, first.get(line, key))
    want = {}
    for key, text, _, row, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key is None or len(sites[x.strip(" ")]) < 10 or first[x.strip(" ")] == key]
        want[row] = (None if text is None else "\n".join(kept), len(lines) - len(kept), "a")
    out = line_spread.remove_shared_lines(docs)
    assert {x["key"]: (x["text"], x["removed_lines"], x["_dropped"]) for x in out.collect()} == want
    assert sum(n for _, n, _ in want.values()) > 300
    assert line_spread.remove_shared_lines(docs.limit(0)).count() == 0


def test_fingerprints_follow_shared_content(spark):
    a, b = " ".join(words(1, 600)), " ".join(f"x{w}y" for w in words(2, 600))
    half = a[:len(a) // 2] + b[:len(b) // 2]
    d = quartile_digest.digests([a, half, b, a, ""])
    near = quartile_digest.likeness(np.stack([d[0]] * 4), d[1:])
    assert near[2] == 1 and near[0] > near[1] and (near >= 0).all()
    assert (quartile_digest.from_text(quartile_digest.as_text(d[0])) == d[0]).all()
    got = {r.doc_id: r for r in quartile_digest.fingerprint_texts(table(spark, ODD)).collect()}
    assert got[8].fingerprint == got[9].fingerprint and got[1].n_chars == 0 and len(got) == len(ODD)


def test_classifiers_on_held_out_rows(spark):
    r = random.Random(9)
    toxic = [i % 4 == 0 for i in range(1200)]
    good = [i % 5 != 0 for i in range(1200)]
    texts = []
    for i in range(1200):
        own = words(i, 60) + r.sample(["idiot", "scum", "grobzzen", "grobzzig"], 2) * toxic[i]
        r.shuffle(own)
        texts.append(" ".join(own) if good[i] else " ".join(f"{w}$$$" for w in own))
    docs = table(spark, texts + ODD)
    labels = spark.createDataFrame(
        [(i, int(toxic[i]), int(good[i]) if i % 3 else None) for i in range(1200)], "doc_id long, toxic int, quality int")
    scored = toxicity.score_toxicity(docs, labels).collect()
    held = [s for s in scored if s.held_out and s.doc_id < 1200]
    assert len(scored) == len(texts + ODD) and len(held) > 200
    assert sum(s.predicted == toxic[s.doc_id] for s in held) > 0.97 * len(held)
    kept = cotraining.score_quality(docs, labels).collect()
    unseen = [k for k in kept if k.doc_id < 1200 and k.doc_id % 3 == 0]
    assert sum(k.keep == good[k.doc_id] for k in unseen) > 0.97 * len(unseen)
    none = labels.limit(0)
    assert all(0 <= s.score <= 1 for s in toxicity.score_toxicity(docs, none).collect())
    assert all(k.keep for k in cotraining.score_quality(docs, none).collect())


def test_revisits_resolve_to_latest_earlier_response(spark):
    day = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    url = "http://www.Example.org:80/a/?b=2&a=1&utm_source=x#top"
    rows = [
        (1, url, day, 200, {"ETag": "v1", "Content-Type": "text/html", "Date": "d1"}, "one"),
        (2, "https://example.org/a?a=1&b=2", day + dt.timedelta(days=3), 304, {"etag": "W/v1", "Date": "d2", "Content-Type": "no"}, None),
        (3, url, day + dt.timedelta(days=4), 200, {"ETag": "v2"}, "two"),
        (4, url, day + dt.timedelta(days=4, hours=1), 304, {"ETag": "v1"}, None),
        (5, url, day, 304, {"ETag": "v1"}, None),
        (6, None, day, 304, None, None),
        (7, url, day + dt.timedelta(days=5), 304, None, None),
    ]
    captures = spark.createDataFrame(rows, "capture_id int, url string, captured_at timestamp, status int, headers map<string,string>, digest string")
    got = {r.capture_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {i: (r.outcome, r.response_id) for i, r in got.items()} == {
        2: ("resolved", 1), 4: ("changed", 3), 5: ("missing", None), 6: ("missing", None), 7: ("unverified", 3)}
    assert got[2].headers == {"etag": "W/v1", "date": "d2", "content-type": "text/html"} and got[2].digest == "one"


def test_tool_calls_link_in_order(spark):
    schema = {"add": {"properties": {"a": {"type": "integer"}}, "required": ["a"], "additionalProperties": False}}
    rows = [
        (1, 5, "call", "c", "b", "add", '{"a": 1.5}'), (1, 3, "call", "b", "a", "add", ' {"a" : 2 } '),
        (1, 1, "call", "a", None, "add", '{"b":1}'), (1, 4, "result", "b", None, None, 'é "x"'),
        (1, 2, "result", "a", None, None, "r"), (1, 2, "result", "a", None, None, "r"),
        (2, 1, "call", "x", "y", "add", '{"a":1}'), (2, 2, "call", "y", "x", "add", "NaN"),
        (2, 3, "result", "x", None, None, None), (None, 1, "call", "q", None, "add", "{}"), (3, 1, "call", "z", None, "other", "{}"),
    ]
    messages = spark.createDataFrame(rows, "conv_id int, turn int, kind string, call_id string, uses string, name string, content string")
    got = {r.call_id: (r.level, r.problem, r.message) for r in tool_calls.link_tool_calls(messages, schema).collect()}
    assert got == {
        "a": (0, "missing argument a", None), "b": (1, None, '{"arguments":{"a":2},"id":"b","name":"add","result":"é \\"x\\""}'),
        "c": (2, "argument a is not of type integer", None), "x": (None, "circular", None),
        "y": (None, "arguments are not JSON", None), "z": (0, "unknown tool", None)}


@pytest.mark.parametrize("arguments, problem", [
    ({"unit": "m"}, None), ({"unit": None, "to": {"x": 2.0}, "tags": ["a", "b"]}, None),
    ({"unit": "mile"}, "argument unit is none of the allowed values"), ({"unit": 1}, "argument unit is not of type string or null"),
    ({"to": {}}, "missing argument to.x"), ({"to": {"x": True}}, "argument to.x is not of type integer"),
    ({"to": {"x": 1, "y": 1}}, "unexpected argument to.y"), ({"tags": ["a", 1]}, "argument tags[1] is not of type string"),
    ({"other": [1]}, None), ([], "arguments are not an object"),
])
def test_argument_schemas_are_enforced_at_any_depth(arguments, problem):
    schema = {"properties": {
        "unit": {"type": ["string", "null"], "enum": ["m", "km", None]},
        "to": {"type": "object", "properties": {"x": {"type": "integer"}}, "required": ["x"], "additionalProperties": False},
        "tags": {"type": "array", "items": {"type": "string"}},
    }}
    assert tool_calls.problem_with(arguments, schema) == problem
