"""Vectorised text features shared by the corpus operators.

Every function takes one whole text (``None`` counts as empty) and works on
NumPy arrays, so the cost per character stays at a few array operations.
"""

from __future__ import annotations

import unicodedata

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_SEPARATORS = frozenset(c for c in map(chr, range(128, 0x20000))  # no such character lies above
                        if unicodedata.category(c)[0] in "PZ" or c.isspace())
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, kept between calls."""
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for key, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[key] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in order; case and punctuation don't count."""
    text = (text or "").lower()
    if not text.isascii():
        for separator in _SEPARATORS.intersection(text):
            text = text.replace(separator, " ")
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _WORD_BYTE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(text: str | None, width: int = 5) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``width`` words.

    A shorter text with at least one word gives one shingle of all its words;
    a text without words gives none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width_here = min(width, len(words))
    count = len(words) - width_here + 1
    total = np.full(count, width_here, np.uint64)
    for k in range(width_here):
        total += words[k:count + k] * np.uint64((2 * k + 3) ** 7)
    total = np.sort(mix64(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
