"""Array hashing of words and shingles.

A slice's hash is a polynomial in an odd base modulo 2**64, so all slices of a
text come from one running sum: no string is built per word.
"""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


@functools.lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def forget_powers() -> None:
    """Free the cached powers, which are as long as the longest text so far."""
    _powers.cache_clear()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (the splitmix64 finaliser); one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sum of ``code * base**position``, and the inverse powers that undo a slice's position."""
    size = 1 << max(10, (len(codes) + 1).bit_length())
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers(size, BASE)[:len(codes)], out=sums[1:])
    return sums, _powers(size, BASE_INVERSE)


def slice_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``codes[start:end]`` for each slice; equal slices have equal hashes."""
    sums, inverse = running_sums(codes)
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def joined_bytes(texts: list[str], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts, each ended by a line feed, and each text's end position; A-Z lower-cased if asked."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    return LOWER[raw] if lower else raw, np.cumsum([len(e) + 1 for e in encoded]) - 1


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without ASCII white space; ``raw`` ends in white space."""
    solid = np.concatenate(([False], ~WHITE[raw]))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return edges[::2], edges[1::2]


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """Each text's set of ``size``-word shingles as a sorted array of distinct 64-bit hashes.

    A text with fewer words has one shingle of them all; one without words has none.
    """
    raw, text_ends = joined_bytes(texts)
    starts, ends = word_bounds(raw)
    words = slice_hashes(raw, starts, ends)
    last = np.searchsorted(starts, text_ends)
    odd = [np.uint64(pow(BASE, k + 1, 1 << 64)) for k in range(size)]
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled += words[k:len(words) - size + 1 + k] * odd[k]
    rolled = mixed(rolled)
    out, begin = [], 0
    for end in last.tolist():
        n = end - begin
        if n >= size:
            out.append(np.unique(rolled[begin:end - size + 1]))
        elif n:
            short = np.sum(words[begin:end] * np.array(odd[:n]), keepdims=True) + np.uint64(n)
            out.append(mixed(short))
        else:
            out.append(np.zeros(0, np.uint64))
        begin = end
    return out
