"""Words and shingles of texts as 64-bit numbers, for use inside tasks.

A word is a run of bytes other than ASCII white space; upper-case ASCII letters count as lower-case.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Word to 64-bit hash, computed once per word; starts anew beyond ``most_words``."""

    def __init__(self, most_words: int = 400_000):
        super().__init__()
        self.most_words = most_words

    def __missing__(self, word: bytes) -> int:
        found = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return found

    def of(self, text: str) -> np.ndarray:
        words = text.encode().lower().split()
        if len(self) > self.most_words:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all others."""
    h = (h ^ (h >> np.uint64(32))) * _FACTOR
    h = (h ^ (h >> np.uint64(29))) * _FACTOR
    return h ^ (h >> np.uint64(32))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    h = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        h = mixed(h * _FACTOR + words[i:len(words) - size + 1 + i])
    return np.unique(h)
