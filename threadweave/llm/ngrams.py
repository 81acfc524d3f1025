"""Hashed character n-grams."""

from __future__ import annotations

import numpy as np

#: Long texts are hashed in pieces of this many characters, which overlap so that no n-gram is lost.
PIECE = 1 << 20


def hashed_ngrams(text: str, orders: tuple[int, ...], buckets: int) -> np.ndarray:
    """The bucket (below ``buckets``, a power of two) of every character n-gram of the text, repeats included."""
    longest, out = max(orders), [np.empty(0, np.int64)]
    for start in range(0, max(1, len(text)), PIECE):
        piece = text[start:start + PIECE + longest - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        hashes = np.zeros(len(codes), np.uint64)
        for n in range(1, longest + 1):
            size = len(codes) - n + 1
            if size <= 0:
                break
            hashes = (hashes[:size] ^ hashes[:size] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            hashes += (codes[n - 1:] + np.uint64(n)) * np.uint64(0x94D049BB133111EB)
            if n in orders:
                own = hashes[:PIECE]
                out.append(((own ^ own >> np.uint64(31)) & np.uint64(buckets - 1)).astype(np.int64))
    return np.concatenate(out)
