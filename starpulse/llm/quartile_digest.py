"""Locality-sensitive fingerprints of whole texts: a quartile bucket digest.

Every three consecutive bytes of a text fall in one of 1,024 buckets.  The
digest states the length's class and, for each bucket, the quartile of all
buckets in which its count lies, in two bits.  Texts that share passages share
counts, so their digests differ in few buckets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starpulse.llm.batches import renamed, text_slices

BUCKETS = 1024
LENGTH_STEPS = 6  # length classes per doubling
MOST_LENGTH_POINTS = 64


def digests(texts: Sequence[str]) -> np.ndarray:
    """One row per text: the length's class, then each bucket's quartile from 0 to 3.

    Equal texts have equal rows.  A text of under three bytes has no triplet
    and so quartile 0 throughout.
    """
    out = np.zeros((len(texts), 1 + BUCKETS), np.uint8)
    for row, text in zip(out, texts):
        raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
        row[0] = min(255, round(LENGTH_STEPS * np.log2(1 + len(raw))))
        if len(raw) < 3:
            continue
        triplets = raw[:-2] << np.uint32(16) | raw[1:-1] << np.uint32(8) | raw[2:]
        counts = np.bincount(triplets * np.uint32(0x9E3779B9) >> np.uint32(22), minlength=BUCKETS)
        cuts = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
        row[1:] = np.searchsorted(cuts, counts, side="left")
    return out


def as_text(digest: np.ndarray) -> str:
    """The digest as lowercase hexadecimal text: two digits of length, then two buckets' quartiles in each digit."""
    fours = digest[1:].reshape(-1, 4)
    return bytes([digest[0], *(fours @ np.array([64, 16, 4, 1], np.uint8))]).hex()


def from_text(text: str) -> np.ndarray:
    """The digest that ``as_text`` has written."""
    raw = np.frombuffer(bytes.fromhex(text), np.uint8)
    return np.append(raw[:1], (raw[1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).ravel())


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 less the difference score of digest rows, which is bounded: 1 for equal digests, 0 at the most different.

    A bucket scores the number of quartiles between its two counts; lengths
    score a point for each class between them, up to a bound.
    """
    apart = np.abs(a[:, 1:].astype(np.int16) - b[:, 1:]).sum(axis=1)
    lengths = np.minimum(np.abs(a[:, 0].astype(np.int16) - b[:, 0]), MOST_LENGTH_POINTS)
    return 1 - (apart + lengths) / (3 * BUCKETS + MOST_LENGTH_POINTS)


def fingerprint_texts(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_chars`` and ``fingerprint`` of every whole text.

    One row per input row.  A null text counts as empty.  Other columns of the
    input are not read.
    """
    source = renamed(df, key=key, text=text)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.array(map(len, texts), pa.int64()),
                 pa.array([as_text(d) for d in digests(texts)], pa.string())], ["key", "n_chars", "fingerprint"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(digest, f"key {kind}, n_chars long, fingerprint string").withColumnRenamed("key", key)
