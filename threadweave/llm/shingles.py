"""Word shingles of a text as sorted 64-bit hashes."""

from __future__ import annotations

from functools import cache

import numpy as np

SHINGLE_WORDS = 5
BASE = 0x9E3779B97F4A7C15 | 1
STEP = np.uint64(0xD1342543DE82EF95)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all its bits."""
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


@cache
def _bytes() -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, and whether it is ASCII white space."""
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    return mix(np.arange(1, 257, dtype=np.uint64)), space


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2**64, and those of its inverse."""
    powers = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        powers.append(np.cumprod(factors))
    return powers[0], powers[1]


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of ``words`` words each, as sorted hashes.

    A-Z count as lower case; words are runs without ASCII white space. A text of
    fewer words is one shingle as a whole; one without words has none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    numbers, space = _bytes()
    edges = np.flatnonzero(np.diff(space[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    powers, inverse = _powers(1 << len(data).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(numbers[data] * powers[:len(data)])])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    n = min(words, len(hashes))
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        out = out * STEP + hashes[k:len(hashes) - n + 1 + k]
    return np.unique(mix(out))
