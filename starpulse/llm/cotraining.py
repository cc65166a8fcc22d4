"""Document quality by co-training two views.

One classifier reads the words, the other only what a page says about itself:
site, language, length and layout.  In each round either one labels the
unlabelled documents it is surest of, and the other learns from them.  At the
end both are calibrated on labelled rows that neither has seen, and combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpulse.llm.batches import give_back_memory, renamed, text_slices
from starpulse.llm.hashing import joined_bytes, mixed, slice_hashes, word_bounds
from starpulse.llm.linear import SPACE, Linear, fit, probability, sample_features

SAMPLE_ROWS = 6_000
ROUNDS = 4
SURE = 0.95
PAGE_SPACE = SPACE // 8  # features below this are the page's, the others are the text's

CAPITALS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)
SYMBOLS = np.frombuffer(b"$%&*#|!", np.uint8)


def _hashed(*values: object) -> int:
    raw = np.frombuffer(repr(values).encode(), np.uint8)
    return int(slice_hashes(raw, np.array([0]), np.array([len(raw)]))[0] % np.uint64(PAGE_SPACE))


def page_features(rows: pa.RecordBatch, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Site, language and length as given with the page, and its layout in lines; no letter or word is looked at."""
    at, found = [], []
    for i, (site, language, t) in enumerate(zip(rows.column("site").to_pylist(), rows.column("language").to_pylist(), texts)):
        n = len(t) + 1
        lines = t.count("\n") + 1
        page = (("site", site), ("language", language), ("length", n.bit_length()), ("lines", lines.bit_length()),
                ("line length", (n // lines).bit_length()))
        found += [_hashed(*x) for x in page]
        at += [i] * len(page)
    return np.array(at, np.int64), np.array(found, np.int64)


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words with their case and signs, their last three bytes, and the shares of capitals and of symbols."""
    raw, ends = joined_bytes(texts, lower=False)
    starts, stops = word_bounds(raw)
    rows = np.searchsorted(ends, starts)
    tails = slice_hashes(raw, np.maximum(starts, stops - 3), stops)
    sizes = np.diff(ends, prepend=0) + 1
    shares = []
    for kind, (marks, steps) in enumerate(((CAPITALS, 20), (SYMBOLS, 40))):
        counts = np.diff(np.append(0, np.cumsum(np.isin(raw, marks)))[ends], prepend=0)
        shares.append(mixed((steps * counts // sizes * 4 + kind + 2).astype(np.uint64)))
    hashed = np.concatenate([slice_hashes(raw, starts, stops), mixed(tails + np.uint64(1)), *shares])
    documents = np.arange(len(texts))
    found = PAGE_SPACE + (hashed % np.uint64(SPACE - PAGE_SPACE)).astype(np.int64)
    return np.concatenate([rows, rows, documents, documents]), found


def both_views(rows: pa.RecordBatch, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The features of both views together; their numbers tell the views apart."""
    (a, b), (c, d) = page_features(rows, texts), text_features(texts)
    return np.concatenate([a, c]), np.concatenate([b, d])


@dataclass
class TwoViews:
    """Both classifiers, and the calibrated share that each has in the result."""

    text: Linear
    page: Linear
    mix: np.ndarray

    def score(self, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        """Probability of good quality for each of ``n`` documents."""
        return probability(_margins(self.text, self.page, rows, features, n) @ self.mix)


def _margins(text: Linear, page: Linear, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
    views = [np.clip(m.margins(rows, features, n), -8, 8) for m in (text, page)]
    return np.column_stack([*views, np.ones(n)])


def calibrated(margins: np.ndarray, target: np.ndarray, prior: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of both views and a constant, by Newton steps of logistic regression, drawn towards ``prior``."""
    mix = prior.copy()
    for _ in range(steps):
        p = probability(margins @ mix)
        slope = margins.T @ (p - target) + mix - prior
        curve = (margins * (p * (1 - p))[:, None]).T @ margins + np.eye(len(mix))
        mix = mix - np.linalg.solve(curve, slope)
    return np.append(np.maximum(mix[:2], 0), mix[2:])


def co_train(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS) -> TwoViews:
    """Train on documents labelled 0, 1 or -1 (none); every fifth labelled one is left for calibration."""
    n = len(labels)
    known = np.flatnonzero(labels >= 0)
    tuning = known[::5]
    seen = labels >= 0
    seen[tuning] = False
    free = labels < 0
    own = features < PAGE_SPACE
    views = [(rows[~own], features[~own]), (rows[own], features[own])]
    taught = [(np.where(seen, labels, 0).astype(float), seen.astype(float)) for _ in views]
    models = [fit(*v, *t) for v, t in zip(views, taught)]
    for _ in range(rounds if seen.any() and free.any() else 0):
        for mine, other in ((0, 1), (1, 0)):
            p = models[mine].margins(*views[mine], n)
            p = probability(p)
            target, weight = taught[other]
            for sure, label in ((free & (p >= SURE), 1), (free & (p <= 1 - SURE), 0)):
                share = max(1, int((labels[seen] == label).mean() * free.sum() / rounds))
                best = np.flatnonzero(sure & (weight == 0))
                best = best[np.argsort(-np.abs(p[best] - 0.5), kind="stable")][:share]
                target[best], weight[best] = label, 0.5
        models = [fit(*v, *t) for v, t in zip(views, taught)]
    mix = np.array([0.5, 0.5, 0.0])
    if len(tuning):
        mix = calibrated(_margins(*models, rows, features, n)[tuning], labels[tuning], mix)
    return TwoViews(*models, mix)


def score_quality(
    df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source",
    language: str = "lang", label: str = "quality", threshold: float = 0.5, sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """``key``, ``score`` (probability of good quality) and ``keep`` for every row.

    Training takes at most ``sample_rows`` labelled rows and about half as many
    without a label, spread by hash; every document is scored.  A null text
    counts as empty, a null site or language as a value of its own.  Labels
    other than 0 and 1 are ignored; without any, all documents are kept.
    """
    docs = renamed(df, key=key, text=text, site=site, language=language)
    chosen = renamed(labels, key=key, label=label).withColumn("label", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)).dropDuplicates(["key"]).orderBy(F.xxhash64("key"), "key").limit(sample_rows)
    share = min(1.0, sample_rows / 2 / max(1, docs.count()))
    spread = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(1_000_000)) < int(1_000_000 * share)
    # At most sample_rows rows, so the join never moves a text that is not in the sample.
    sample = docs.join(F.broadcast(chosen), "key", "left").filter(F.col("label").isNotNull() | spread)
    model = co_train(*sample_features(sample.select("text", "site", "language", "label"), both_views))
    give_back_memory()  # the driver of a long job would keep it

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            scores = model.score(*both_views(part, texts), len(texts))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(scores)], ["key", "score"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(score, f"key {kind}, score double").select(
        F.col("key").alias(key), "score", (F.col("score") >= threshold).alias("keep"))
