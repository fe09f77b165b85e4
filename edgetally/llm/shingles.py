"""Sets of word shingles, hashed for a whole block of documents at once.

Words are runs of characters other than ASCII white space; A-Z count as a-z.  Words and shingles
are 64-bit hashes: a polynomial over the bytes, taken from running sums, then mixed.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np

SHINGLE = 5
#: Bytes hashed at once, and the longest span whose hash is the polynomial.
SLICE, LONG = 1 << 18, 256
_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WHITE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
#: ASCII characters other than letters and digits.
_NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for one slice; workers keep them."""

    def of(base: int) -> np.ndarray:
        steps = np.full(SLICE + LONG, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


def span_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each ``first`` to before its ``end``.

    Data of any length are hashed in slices.  Spans longer than ``LONG`` get a cryptographic hash, as
    long strings with equal polynomials are easily made.
    """
    if np.any(first[1:] < first[:-1]):
        order = np.argsort(first, kind="stable")
        found = np.empty(len(first), np.uint64)
        found[order] = span_hashes(data, first[order], end[order])
        return found
    powers, inverse = _powers()
    found, stop, at = np.empty(len(first), np.uint64), np.minimum(end, first + LONG), 0
    while at < len(first):
        low = int(first[at])
        upto = int(np.searchsorted(first, low + SLICE))
        part = data[low : int(stop[at:upto].max())]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * powers[: len(part)], out=sums[1:])
        begin = first[at:upto] - low
        found[at:upto] = mix((sums[stop[at:upto] - low] - sums[begin]) * inverse[begin])
        at = upto
    for i in np.flatnonzero(end > stop).tolist():
        found[i] = int.from_bytes(blake2b(data[first[i] : end[i]].tobytes(), digest_size=8).digest(), "little")
    return found


def words(data: np.ndarray, starts: np.ndarray, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the number of its first word.

    Without ``punctuation``, it separates words as white space does.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    solid = ~(_WHITE if punctuation else _NOT_ALNUM)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    before = np.concatenate([[False], solid[:-1]]) & ~edge[:-1]
    after = np.concatenate([solid[1:], [False]]) & ~edge[1:]
    first, last = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after)
    return span_hashes(_LOWER[data], first, last + 1), np.searchsorted(first, starts)


def shingle_sets(data: np.ndarray, starts: np.ndarray, size: int = SHINGLE) -> list[np.ndarray]:
    """The distinct shingles of each text in ascending order.

    A text with fewer words than a shingle has one shingle of all its words, one without words none.
    """
    hashes, first = words(data, starts)
    counts = np.diff(first)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    length = np.repeat(np.minimum(counts, size), counts)
    joined = length.astype(np.uint64)
    for place in range(size):
        joined = joined * np.uint64(_BASE) + np.where(place < length, padded[place : place + len(hashes)], np.uint64(0))
    joined = mix(joined)
    ends = first[:-1] + np.maximum(counts - size + 1, np.minimum(counts, 1))
    return [np.unique(joined[a:b]) for a, b in zip(first[:-1].tolist(), ends.tolist())]
