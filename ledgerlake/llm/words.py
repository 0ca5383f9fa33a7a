"""Words of a text as 64-bit codes, made with array operations only.

Words are runs without ASCII white space; their codes are hashes of the UTF-8
bytes and the same in every process.
"""

from __future__ import annotations

import numpy as np

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Every input bit spread over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _SPREAD)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_UP, _DOWN = _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)


def word_codes(text: str | None) -> np.ndarray:
    """One code per word, in order; none for a null or blank text.

    A word's bytes are weighted by powers of their places and summed; running
    sums over the whole text give all words at once, and the inverse power of a
    word's first place makes its code independent of where it stands.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=solid[1:-1])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    n = len(data)
    up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(_BASE, n), _powers(_INVERSE, n))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[:n], out=sums[1:])
    starts, ends = edges[::2], edges[1::2]
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct codes of all runs of ``size`` words, ascending; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = mixed(runs * _SPREAD + words[i:len(words) - size + 1 + i])
    return np.unique(runs)


def span_codes(words: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One code per run of words from ``firsts`` up to ``ends``, the same wherever the run stands."""
    n = len(words)
    up, down = (_UP, _DOWN) if n < len(_UP) else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * up[:n], out=sums[1:])
    return mixed((sums[ends] - sums[firsts]) * down[firsts])
