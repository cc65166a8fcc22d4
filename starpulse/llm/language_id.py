"""Language identification by multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of their hashed runs of one to three characters.
How rare a run is comes from all training documents.  The weights are learned
from a bounded sample, one document at a time, by follow-the-regularised-leader
with an elastic-net penalty, which leaves most of them at zero.  A temperature,
set on documents that the weights have not seen, makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starpulse.llm.batches import renamed, text_slices

SPACE_BITS = 15
SPACE = 1 << SPACE_BITS
SAMPLE_ROWS = 3_000
RARE_ROWS = 60  # rows that every language may have in the sample, however rare it is
UNKNOWN = "und"
# ASCII characters that are no letters count as blanks; all characters above ASCII stay.
ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


def run_features(text: str) -> np.ndarray:
    """Numbers below ``SPACE`` of all runs of one to three characters, lower-cased, except single blanks."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 128, ASCII[np.minimum(codes, 127)], codes)
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + codes[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + codes[2:]
    shift = np.uint32(32 - SPACE_BITS)
    spread = [((x ^ (x >> np.uint32(16))) * np.uint32(0x27D4EB2F)) >> shift for x in (one[codes != 32], two, three)]
    return np.concatenate(spread)


def run_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a text, and how often it has each."""
    counts = np.bincount(run_features(text), minlength=SPACE)
    held = np.flatnonzero(counts)
    return held, counts[held]


def vector(held: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF values of unit length; frequencies count by their logarithm."""
    values = (1 + np.log(counts)) * rarity[held]
    return values / max(1e-12, float(np.sqrt(values @ values)))


@dataclass
class LanguageModel:
    """Languages, each feature's rarity and weights by language (the last row is the constant), and the temperature."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def margins(self, held: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return vector(held, counts, self.rarity) @ self.weights[held] + self.weights[-1]

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability; a text without a letter has none."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = softmax(self.margins(*run_counts(text)) / self.temperature)
        best = int(np.argmax(p))
        return self.languages[best], float(p[best])


def softmax(margins: np.ndarray) -> np.ndarray:
    """Probabilities from margins, along the last axis."""
    p = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return p / p.sum(axis=-1, keepdims=True)


def follow_the_leader(
    samples: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, classes: int,
    rate: float = 1.0, smoothing: float = 1.0, absolute: float = 0.02, squared: float = 0.02, epochs: int = 4,
) -> np.ndarray:
    """Weights by feature and class from vectors ``(features, values)``.

    Each weight has a step size of its own, which shrinks with the gradients
    that it has seen.  ``absolute`` and ``squared`` are the two penalties.
    """
    pull, seen = np.zeros((SPACE + 1, classes)), np.zeros((SPACE + 1, classes))
    shrink = np.append(np.full(SPACE, absolute), 0)[:, None]

    def weights(rows: np.ndarray | slice) -> np.ndarray:
        z = pull[rows]
        kept = np.maximum(np.abs(z) - shrink[rows], 0) * np.sign(z)
        return -kept / ((smoothing + np.sqrt(seen[rows])) / rate + squared)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(samples)):
            rows, values = np.append(samples[i][0], SPACE), np.append(samples[i][1], 1.0)
            w = weights(rows)
            error = softmax(values @ w)
            error[target[i]] -= 1
            slope = np.outer(values, error)
            more = seen[rows] + slope * slope
            pull[rows] += slope - (np.sqrt(more) - np.sqrt(seen[rows])) / rate * w
            seen[rows] = more
    return weights(slice(None))


def best_temperature(margins: np.ndarray, target: np.ndarray) -> float:
    """The temperature under which the right classes are likeliest; 1 without rows."""
    if not len(target):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(margins / t)[np.arange(len(target)), target] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def learn(samples: list[tuple[np.ndarray, np.ndarray]], labels: list[str], rarity: np.ndarray) -> LanguageModel:
    """Weights from four fifths of a sample of run counts, the temperature from the rest."""
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels], np.int64)
    late = np.arange(len(labels)) % 5 == 4
    vectors = [(held, vector(held, counts, rarity)) for held, counts in samples]
    weights = follow_the_leader([v for v, x in zip(vectors, late) if not x], target[~late], len(languages))
    model = LanguageModel(languages, rarity, weights)
    tuning = [model.margins(*s) for s, x in zip(samples, late) if x]
    model.temperature = best_temperature(np.array(tuning), target[late])
    return model


def held_out(key: Column) -> Column:
    """Whether a row's language is kept from training: a third of all ids."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def feature_rarity(known: DataFrame) -> np.ndarray:
    """Inverse document frequency of every feature over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SPACE + 1, np.int64)
        for _, texts in text_slices(batches, "text"):
            total[-1] += len(texts)
            for t in texts:
                held = np.zeros(SPACE, bool)
                held[run_features(t)] = True
                total[:-1] += held
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["feature", "documents"])

    totals = np.zeros(SPACE + 1, np.int64)
    counted = known.select("text").mapInArrow(count, "feature long, documents long").groupBy("feature").agg(F.sum("documents"))
    for feature, documents in counted.collect():  # one row for each of SPACE features
        totals[feature] = documents
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def sample_counts(known: DataFrame, sample_rows: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[str]]:
    """Run counts and languages of a bounded sample, spread by hash, in which rare languages have a part too."""
    ids = known.select("key", "language")
    spread = F.xxhash64("key")
    place = F.row_number().over(Window.partitionBy("language").orderBy(spread, "key"))
    rare = ids.withColumn("place", place).filter(F.col("place") <= RARE_ROWS).orderBy("place", spread).limit(sample_rows)
    chosen = ids.orderBy(spread, "key").limit(sample_rows).select("key").union(rare.select("key")).distinct()
    # At most twice sample_rows ids; the limit holds where an id repeats.
    sample = known.join(F.broadcast(chosen), "key").select("text", "language").limit(2 * sample_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            found = [run_counts(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [rows.column("language"), pa.array([f.astype("<u2").tobytes() for f, _ in found], pa.binary()),
                 pa.array([c.astype("<u4").tobytes() for _, c in found], pa.binary())], ["language", "features", "counts"])

    got = sample.mapInArrow(count, "language string, features binary, counts binary").toArrow()
    lists = zip(got.column("features").to_pylist(), got.column("counts").to_pylist())
    samples = [(np.frombuffer(f, "<u2").astype(np.int64), np.frombuffer(c, "<u4").astype(float)) for f, c in lists]
    order = sorted(range(len(samples)), key=lambda i: (len(samples[i][0]), samples[i][1].sum(), i))
    return [samples[i] for i in order], [got.column("language")[i].as_py() for i in order]


def identify_language(
    df: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """``key``, ``held_out``, ``lang_pred`` and ``score``, the prediction's probability, for every row.

    Learns from the texts and languages of the rows that are not held out and
    have a language; the sample for the weights has about ``sample_rows`` rows,
    every document is scored.  Only the text enters a prediction.  A null text,
    or one without a letter, is ``und`` with a score of 0, and so is every text
    if there is nothing to learn from.  Repeated rows are scored each; other
    columns of the input are not read.
    """
    docs = renamed(df, key=key, text=text, language=language).withColumn("language", F.col("language").cast("string"))
    known = docs.filter(F.col("language").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("key")))
    samples, labels = sample_counts(known, sample_rows)
    model = learn(samples, labels, feature_rarity(known)) if labels else LanguageModel([], np.zeros(SPACE), np.zeros((SPACE + 1, 0)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            found = [model.predict(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["key", "lang_pred", "score"])

    scored = docs.select("key", "text")
    kind = scored.schema["key"].dataType.simpleString()
    return scored.mapInArrow(predict, f"key {kind}, lang_pred string, score double").select(
        F.col("key").alias(key), F.coalesce(held_out(F.col("key")), F.lit(False)).alias("held_out"), "lang_pred", "score")
