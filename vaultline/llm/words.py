"""Words of a text as 64-bit hashes, shared by the operators on word n-grams."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Longer words are hashed each time instead of being remembered.
LONGEST_KEPT = 64


class WordHashes(dict):
    """Hash of each word seen; words repeat, so most look-ups take one dictionary access.

    At most ``limit`` words are remembered, which bounds a worker's memory.
    """

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value

    def of(self, text: bytes) -> np.ndarray:
        """Hashes of the words of ``text``: runs without ASCII white space, A-Z lower-cased."""
        words = text.lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words; of the whole text where it has fewer words."""
    n = min(n, len(hashes))
    if not n:
        return hashes
    size = len(hashes) - n + 1
    out = hashes[:size].copy()
    for k in range(1, n):
        out *= MIX
        out ^= out >> np.uint64(29)
        out += hashes[k : k + size]
    out *= MIX
    out ^= out >> np.uint64(32)
    return out
