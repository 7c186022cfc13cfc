"""Token counts of a byte-pair vocabulary by merging whole arrays of words at once.

A text is cut at special tokens and by the vocabulary's word pattern. All new
words of a batch lie end to end in one array of symbols; each pass finds every
word's lowest-ranked pair and joins all its occurrences in all words together.
A word's token count is the number of symbols left when no pair remains. Words
already counted come from a table of bounded size, so only new ones are merged.

NULL and empty texts have no tokens. Texts of any length are counted whole, in
pieces cut before white space, where a word always ends.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from hitlog.llm.corpus import text_bytes

# How byte-level vocabularies cut text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

SEGMENT_CHARS = 1 << 20
REMEMBERED_WORDS = 1 << 20
NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairMerger:
    """Merge ranks of one vocabulary file, and the counts of words seen so far."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.first = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.first[byte] = ids[letter]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.joined = np.array([ids[a + b] for a, b in pairs], np.int64)
        special = sorted((t["content"] for t in content["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words = regex.compile(WORD_PATTERN)
        self.word_end = regex.compile(r"(?<=\S)(?=\s)")
        self.known: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, ``NO_PAIR`` where they never merge."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR)

    def token_counts(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each non-empty word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        counts = np.zeros(len(words), np.int64)
        owners = np.arange(len(words))
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full(len(symbols), NO_PAIR)  # of each symbol with the next one of its word
        inner = np.ones(len(symbols), bool)
        inner[np.cumsum(sizes) - 1] = False
        at = np.flatnonzero(inner)
        ranks[at] = self.rank(symbols[at], symbols[at + 1])
        while len(owners):
            starts = np.cumsum(sizes) - sizes
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_PAIR
            if done.any():
                counts[owners[done]] = sizes[done]
                stay = np.repeat(~done, sizes)
                symbols, ranks, inner = symbols[stay], ranks[stay], inner[stay]
                owners, sizes, lowest = owners[~done], sizes[~done], lowest[~done]
                continue
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # In a run such as "aaa" a pair overlaps the next one: join every other pair.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.joined[ranks[at]]
            inner[at] = inner[at + 1]
            gone = np.zeros(len(symbols), bool)
            gone[at + 1] = True
            word_of = np.repeat(np.arange(len(sizes)), sizes)
            sizes = sizes - np.bincount(word_of[at], minlength=len(sizes))
            at = at - np.arange(len(at))  # positions after the right-hand symbols are gone
            symbols, ranks, inner = symbols[~gone], ranks[~gone], inner[~gone]
            before = at[at > 0] - 1
            for changed in (at, before):
                ranks[changed] = NO_PAIR
                changed = changed[inner[changed]]
                ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        return counts

    def segments(self, text: str) -> Iterator[str]:
        """``text`` in pieces of about ``SEGMENT_CHARS``, each cut where a word ends."""
        start = 0
        while len(text) - start > SEGMENT_CHARS:
            end = self.word_end.search(text, start + SEGMENT_CHARS)
            if not end:
                break
            yield text[start : end.start()]
            start = end.start()
        yield text[start:]

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        totals = [0] * len(texts)
        held: list[tuple[int, list[str]]] = []
        chars = 0

        def flush() -> None:
            new = list(set().union(*(words for _, words in held)) - self.known.keys())
            if new:
                self.known.update(zip(new, self.token_counts([w.encode() for w in new]).tolist()))
            for i, words in held:
                totals[i] += sum(map(self.known.__getitem__, words))
            held.clear()
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()

        for i, text in enumerate(texts):
            parts = [text]
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                totals[i] += len(parts) - 1
            for part in parts:
                for segment in self.segments(part):
                    held.append((i, self.words.findall(segment)))
                    chars += len(segment)
                    if chars >= SEGMENT_CHARS:
                        flush()
                        chars = 0
        flush()
        return totals


@functools.cache
def merger(path: str) -> PairMerger:
    """The merger of a vocabulary file, loaded once in each Python worker."""
    return PairMerger(path)


def token_count(vocabulary: str, column: str = "text") -> Column:
    """Tokens of a text column under the byte-level vocabulary file at ``vocabulary``.

    Special tokens written out in a text count as one token each. Every worker
    must be able to read the file.
    """

    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(merger(vocabulary).count([t.decode("utf-8", "replace") for t in texts]))

    return F.pandas_udf(count, "long")(text_bytes(column))
