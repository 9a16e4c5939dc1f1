"""Hashed word shingles of whole texts, computed with numpy.

Words are runs of bytes other than blanks and the control characters from tab to
carriage return; only the letters A to Z are lower-cased. A shingle is the 64-bit hash
of a few consecutive words, so two different shingles agree by chance once in 2^64.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
_RANDOM = np.random.default_rng(20)
_BYTE_CODES = _RANDOM.integers(0, 1 << 64, 64 * 256, "u8")
_FACTORS = _RANDOM.integers(0, 1 << 63, WORDS, "u8") * 2 + 1
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over the whole result (in 64-bit arithmetic)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text.lower(), "u1")
    inside = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts = edges[::2]
    if not len(starts):
        return np.empty(0, "u8")
    ends = np.append(edges[1::2], len(data))[:len(starts)]
    lengths = ends - starts
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    codes = _BYTE_CODES[(place & 63) << 8 | data[inside]]
    if lengths.max() > 64:
        codes = codes * (2 * (place >> 6).astype("u8") + np.uint64(1))
    return mixed(np.add.reduceat(codes, first) + lengths.astype("u8"))


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """The distinct shingles of a text in rising order. A text with fewer words is one
    shingle; without any word there is none."""
    hashes = word_hashes((text or "").encode("utf-8", "replace"))
    if not len(hashes):
        return hashes
    k = min(words, len(hashes))
    n = len(hashes) - k + 1
    total = np.full(n, k, "u8")
    for i in range(k):
        total += hashes[i:i + n] * _FACTORS[i]
    return np.unique(mixed(total))
