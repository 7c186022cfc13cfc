"""A minimal perfect hash: each of n known 64-bit keys gets its own number from 0 to n - 1.

Keys are hashed into a bit array somewhat larger than their count. Those that
meet no other key there are placed and set their bit; the rest go on to a
further, smaller array with another hash, until none is left. A key's number is
the count of set bits before its own, so about three bits a key suffice.

Keys outside the set get a number too, or -1. Compare the key kept under a
number where that matters.
"""

from __future__ import annotations

import numpy as np

BITS_PER_KEY = 1.5  # of each array


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key, another one for every seed (the splitmix64 mixing steps)."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Bit arrays laid end to end in ``words``; ``sizes`` holds the words of each."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray) -> None:
        self.sizes, self.words = sizes, words
        ones = np.bitwise_count(words).astype(np.int64)
        self.before = np.cumsum(ones) - ones  # set bits before each word

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of a set of different keys."""
        sizes, arrays = [], []
        while len(keys):
            size = int(len(keys) * BITS_PER_KEY) // 64 + 1
            at = (mixed(keys, len(sizes)) % np.uint64(64 * size)).astype(np.int64)
            alone = np.bincount(at, minlength=64 * size) == 1
            sizes.append(size)
            arrays.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, np.uint64), *arrays]))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key."""
        numbers = np.full(len(keys), -1)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = mixed(keys[left], level) % np.uint64(64 * size)
            word, bit = start + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            mask = np.uint64(1) << bit
            found = self.words[word] & mask != 0
            lower = np.bitwise_count(self.words[word] & (mask - np.uint64(1)))
            numbers[left[found]] = (self.before[word] + lower)[found]
            left, start = left[~found], start + size
        return numbers
