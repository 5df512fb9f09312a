"""Vectorised 64-bit hashes of words, word shingles and edited strings.

A string ``b`` has the polynomial hash ``sum(b[i] * BASE**i)`` modulo 2**64. With
prefix sums, the hash of every word, or of the string without any one of its
bytes, takes a few numpy operations over the whole string.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(BASE, -1, 1 << 64)
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)``; the table doubles when a longer string arrives."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        size = 1 << max(12, int(n).bit_length())
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        table = _tables[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data)), out=sums[1:])
    return sums


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of ``text``, in order; words are separated by ASCII white space."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = data > 32
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = _prefix_sums(data)
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """One hash per run of ``words`` consecutive words; a shorter text is one shingle,
    a text without words has none."""
    hashes = word_hashes(text)
    if len(hashes) == 0:
        return hashes
    count = max(1, len(hashes) - words + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(min(words, len(hashes))):
        out = mix(out + hashes[k : k + count] + np.uint64(k + 1))
    return out


def deletion_hashes(line: str) -> np.ndarray:
    """Hash of ``line`` without its code point i, for every i, then of the whole line."""
    data = np.frombuffer(line.encode("utf-32-le", "replace"), dtype=np.uint32)
    sums = _prefix_sums(data)
    shortened = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(_INVERSE)
    return mix(np.append(shortened, sums[-1]))
