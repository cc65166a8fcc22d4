"""Toxicity scores from weak supervision.

Many voters look at a training sample: a lexicon of insults, word beginnings
that the labelled rows tie to toxic texts, and patterns of writing.  A
generative model estimates how often each voter fires on toxic and on clean
texts and which voters repeat each other.  Its posterior labels train a linear
classifier, which alone scores the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starpulse.llm.batches import give_back_memory, renamed, text_slices
from starpulse.llm.hashing import joined_bytes, slice_hashes
from starpulse.llm.linear import SPACE, Linear, fit, log_odds, probability, sample_features

SAMPLE_ROWS = 9_000
THRESHOLD = 0.3
LENGTHS = (4, 5, 6, 8)
# Common English insults; each is a voter.
INSULTS = (
    "bastard", "clown", "coward", "creep", "disgusting", "dumb", "fool", "garbage", "idiot", "idiotic", "imbecile",
    "jerk", "liar", "loser", "moron", "pathetic", "pig", "scum", "stupid", "trash", "ugly", "useless", "vermin",
    "worthless",
)
PATTERNS = 3  # mostly capitals, many exclamation marks, symbol runs
WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Document positions and features: whole words and their beginnings, hashed, then the pattern voters."""
    raw, ends = joined_bytes(texts)
    solid = np.concatenate(([False], WORD[raw], [False]))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, stops = edges[::2], edges[1::2]
    rows = np.searchsorted(ends, starts)
    found = [(rows, slice_hashes(raw, starts, stops))]
    for n in LENGTHS:
        longer = stops - starts > n
        found.append((rows[longer], slice_hashes(raw, starts[longer], starts[longer] + n)))
    hashed = np.concatenate([h for _, h in found]) % np.uint64(SPACE - PATTERNS)
    flags = [(i, SPACE - PATTERNS + k) for i, t in enumerate(texts) for k, on in enumerate(_patterns(t)) if on]
    return (np.concatenate([*(r for r, _ in found), np.array([i for i, _ in flags], np.int64)]),
            np.concatenate([hashed.astype(np.int64), np.array([k for _, k in flags], np.int64)]))


def _patterns(text: str) -> tuple[bool, bool, bool]:
    n = len(text) + 1
    return (sum(map(text.count, "AEINORST")) > 0.2 * n, text.count("!") > 0.02 * n,
            sum(map(text.count, "$%&*#")) > 0.05 * n)


def find_voters(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, most: int = 400) -> np.ndarray:
    """The voters' features: insults, patterns, and those that the labels tie to toxic texts.

    A feature whose texts another one has nearly all, such as a longer
    beginning of the same word, is no voter of its own.
    """
    words = joined_bytes([" ".join(INSULTS)])[0]
    blank = np.flatnonzero(np.isin(words, (10, 32)))
    fixed = slice_hashes(words, np.append(0, blank[:-1] + 1), blank) % np.uint64(SPACE - PATTERNS)
    voters = [*np.unique(fixed.astype(np.int64)).tolist(), *range(SPACE - PATTERNS, SPACE)]
    toxic, clean = labels == 1, labels == 0
    hits = np.bincount(features[toxic[rows]], minlength=SPACE)
    misses = np.bincount(features[clean[rows]], minlength=SPACE)
    strong = np.flatnonzero((hits >= max(3, 0.01 * toxic.sum())) & (hits >= 9 * misses))
    strong = strong[np.argsort(-hits[strong], kind="stable")][:most]
    has = np.zeros((len(strong), len(labels)), bool)
    place = np.full(SPACE, -1)
    place[strong] = np.arange(len(strong))
    own = place[features] >= 0
    has[place[features[own]], rows[own]] = True
    kept: list[int] = []
    for i in range(len(strong)):
        if not kept or (has[kept] & has[i]).sum(axis=1).max() < 0.9 * has[i].sum():
            kept.append(i)
    return np.unique([*voters, *strong[kept].tolist()])


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probability of toxicity for each text, from all votes.

    Expectation maximisation estimates how often each voter fires on either
    kind.  Voters that agree beyond what the kind explains share their weight.
    A voter that does not fire abstains; a text on which all abstain counts as
    one more vote.  Known labels enter as strong evidence; without any, texts
    that draw two votes start as toxic.
    """
    known = labels >= 0
    start = np.where(known, labels, votes.sum(axis=1) >= 2).astype(float)
    posterior = 0.05 + 0.9 * start
    votes = np.column_stack([votes, votes.sum(axis=1) == 0]).astype(np.float32)
    for _ in range(rounds):
        share = np.clip(posterior.mean(), 0.01, 0.99)
        on_toxic = (posterior @ votes + 0.1) / (posterior.sum() + 1)
        on_clean = ((1 - posterior) @ votes + 0.1) / ((1 - posterior).sum() + 10)
        rest = votes - np.outer(posterior, on_toxic)
        rest -= np.outer(1 - posterior, on_clean)
        spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        shared = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(1, np.where(shared > 0.2, shared, 0).sum(axis=0))
        margin = log_odds(share) + votes @ (weight * np.log(on_toxic / on_clean))
        posterior = probability(margin + np.where(known, 6.0 * (2 * labels - 1), 0))
    return posterior


def held_out(key: Column) -> Column:
    """Whether a row's label is kept from training: a quarter of all ids."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Linear:
    """Train on at most ``sample_rows`` labelled rows and about as many without a label, both spread by hash."""
    chosen = labels.filter(F.col("label").isin(0, 1) & ~held_out(F.col("key"))).dropDuplicates(["key"]).orderBy(
        F.xxhash64("key"), "key").limit(sample_rows)
    share = min(1.0, sample_rows / 3 / max(1, docs.count()))
    spread = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(1_000_000)) < int(1_000_000 * share)
    # At most sample_rows rows, so the join never moves a text that is not in the sample.
    sample = docs.join(F.broadcast(chosen), "key", "left").filter(F.col("label").isNotNull() | spread).select("text", "label")
    rows, features, known = sample_features(sample, lambda _, texts: text_features(texts))
    voters = find_voters(rows, features, known)
    place = np.full(SPACE, -1)
    place[voters] = np.arange(len(voters))
    own = place[features] >= 0
    votes = np.zeros((len(known), len(voters)), np.float32)
    votes[rows[own], place[features[own]]] = 1
    if not len(known):
        return fit(rows, features, np.zeros(0))
    told = (known >= 0) | votes.any(axis=1)  # a text without a label or a vote teaches nothing
    return fit(rows, features, label_model(votes, known), told.astype(float))


def score_toxicity(
    df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    threshold: float = THRESHOLD, sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """``key``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` for every row.

    Only the text enters a score.  A null text counts as empty and gets the
    score of a text without words.  ``labels`` holds ``key`` and ``label``;
    labels other than 0 and 1 are ignored, and so are those of held-out rows.
    """
    docs = renamed(df, key=key, text=text)
    model = train(docs, renamed(labels, key=key, label=label).withColumn("label", F.col("label").cast("int")), sample_rows)
    give_back_memory()  # the driver of a long job would keep it

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            rows, features = text_features(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(probability(model.margins(rows, features, len(texts))))], ["key", "score"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(score, f"key {kind}, score double").select(
        F.col("key").alias(key), F.coalesce(held_out(F.col("key")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
