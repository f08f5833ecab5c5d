"""Hashes of words and word windows, as NumPy arrays.

``bytes.split()`` parts words at exactly the ASCII white space (space and the
codes 9 to 13), so texts are handled as UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """A dictionary from word to 64-bit hash that fills itself, and starts anew when it has ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class Places(dict):
    """Gives each word that is looked up a number, and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list = []

    def __missing__(self, word: bytes | str) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring stretches from the hashes of each; the order matters."""
    h = left * MIX + right
    h ^= h >> np.uint64(31)
    h *= MIX2
    h ^= h >> np.uint64(29)
    return h


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, built from runs of doubling length."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    runs, size, done, out = words, 1, 0, None
    while True:
        if length & size:
            out = runs[:n].copy() if out is None else joined(out, runs[done:done + n])
            done += size
        if done == length:
            return out
        runs = joined(runs[:-size], runs[size:])
        size *= 2


def window_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest value in each run of ``length`` consecutive ones."""
    size = 1
    while size * 2 <= length:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = length - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values
