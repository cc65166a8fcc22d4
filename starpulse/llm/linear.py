"""Logistic regression on sparse presence features, for bounded training samples.

A document is the set of the features it has, each a number below ``SPACE``.
Samples are two parallel arrays, document positions and features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starpulse.llm.batches import give_back_memory, text_slices

SPACE = 1 << 18
LEAST = 3


@dataclass
class Linear:
    """A linear model: a weight for each feature, and a constant."""

    weights: np.ndarray
    constant: float

    def margins(self, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        """Log odds of each of ``n`` documents; a feature that comes twice counts once."""
        useful = self.weights[features] != 0
        pairs = np.unique(rows[useful].astype(np.int64) * SPACE + features[useful])
        return self.constant + np.bincount(pairs // SPACE, self.weights[pairs % SPACE], n)


def probability(margin: np.ndarray) -> np.ndarray:
    """The logistic function."""
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def log_odds(p: float) -> float:
    """Log odds of a probability, kept finite."""
    p = min(max(p, 1e-4), 1 - 1e-4)
    return float(np.log(p / (1 - p)))


def fit(rows: np.ndarray, features: np.ndarray, target: np.ndarray, weight: np.ndarray | None = None,
        keep: int = 2000, least: int = 5, penalty: float = 1e-4, steps: int = 200) -> Linear:
    """Fit to targets between 0 and 1 on the ``keep`` features that tell most about them.

    ``weight`` is each document's, 1 if not given.  ``features`` of a row must
    be distinct.  Without rows, or with one target for all, every document gets
    that target (a half without rows).
    """
    n, weights = len(target), np.zeros(SPACE)
    weight = np.ones(n) if weight is None else weight
    total = weight.sum()
    share = float(target @ weight / total) if total else 0.5
    if not total or target[weight > 0].min() == target[weight > 0].max():
        return Linear(weights, log_odds(share))
    held = np.bincount(features, weight[rows], SPACE)
    hits = np.bincount(features, (target * weight)[rows], SPACE)
    telling = np.where(held >= least, (hits - held * share) ** 2 / (held * share * (1 - share) + 1), 0)
    chosen = np.sort(np.argsort(-telling, kind="stable")[:keep])
    chosen = chosen[telling[chosen] > 4]
    place = np.full(SPACE, -1)
    place[chosen] = np.arange(len(chosen))
    own = place[features] >= 0
    r, f = rows[own], place[features[own]]
    w, b = np.zeros(len(chosen) + 1), log_odds(share)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        error = weight * (probability(b + w[-1] + np.bincount(r, w[f], n)) - target)
        slope = np.append(np.bincount(f, error[r], len(chosen)), error.sum()) / total
        slope[:-1] += penalty * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights[chosen] = w[:-1]
    return Linear(weights, b + w[-1])


def sample_features(docs: DataFrame, featurise: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of a bounded sample ``(text, label)``: positions, features and labels (-1 if null).

    Features of fewer than ``LEAST`` documents are left out, which halves the arrays.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            rows, features = featurise(part, texts)
            pairs = np.unique(rows.astype(np.int64) * SPACE + features)
            cuts = np.searchsorted(pairs, np.arange(1, len(texts)) * SPACE)
            lists = [(x % SPACE).astype("<i4").tobytes() for x in np.split(pairs, cuts)]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(lists, pa.binary())], ["label", "features"])

    got = docs.mapInArrow(collect, "label int, features binary").toArrow()
    labels = np.array([-1 if x is None else x for x in got.column("label").to_pylist()], np.int64)
    sizes = pc.binary_length(got.column("features")).to_numpy() // 4
    found = [np.frombuffer(b"".join(x.to_pylist()), "<i4") for x in got.column("features").chunks]
    del got
    found = np.concatenate([np.zeros(0, np.int32), *found])
    useful = np.bincount(found, minlength=SPACE)[found] >= LEAST
    rows, found = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[useful], found[useful]
    give_back_memory()
    return rows, found, labels
