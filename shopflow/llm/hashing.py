"""Vectorised 64-bit hashes of words and word sequences in a byte string."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers_of(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; sizes are rounded up to be reused."""
    return _powers_of(base, max(1 << 16, 1 << max(0, n - 1).bit_length()))[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial prefix sums ``p`` of ``data``; see ``range_hashes``."""
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    return sums


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[starts, ends)``; equal bytes give equal hashes."""
    return mix((prefix[ends] - prefix[starts]) * powers(_INVERSE, len(prefix))[starts])


def rolling_hashes(prefix: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all ranges of ``size`` bytes, cheaper than and unlike ``range_hashes``."""
    values = prefix[size:] - prefix[:-size]
    values *= powers(_INVERSE, len(prefix))[:len(values)]
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of ``text``; ASCII white space separates words."""
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside))
    return range_hashes(prefix_hashes(data), edges[0::2], edges[1::2])


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """The distinct hashes, in ascending order, of ``text``'s runs of ``words`` words.

    A text of fewer words, but not none, counts as one run.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    words = min(words, len(hashes))
    runs = np.full(len(hashes) - words + 1, words, dtype=np.uint64)
    for i in range(words):
        runs = mix(runs * np.uint64(_BASE) + hashes[i:len(hashes) - words + 1 + i])
    return np.unique(runs)
