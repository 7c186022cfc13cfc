"""Packing token sequences into fixed windows with a bounded number open at a time.

Each task reads its documents once. Full windows are cut off long documents at
once; what is left of a document goes into the open window with the least room
that still holds it. When none does and ``OPEN_WINDOWS`` are open, the fullest
is emitted and a new one opened. The windows still open at the end of a task
are few; they are merged afterwards by pouring their pieces into whole windows.

Every token of every document lands in exactly one piece. A NULL or empty text
is the end token alone. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import bisect
import functools
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.llm.bpe import WORD_PATTERN, byte_letters
from hitlog.llm.corpus import stored, text_bytes

WINDOW_TOKENS = 2048
OPEN_WINDOWS = 64
END_TOKEN = 1
MERGED_WINDOWS = 1024  # open windows that one task merges

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
COLUMNS = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
SEQUENCE_BITS = 32  # of a sequence id, for the number within its task


@functools.cache
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """An encoder for a byte-level vocabulary file, built once in each Python worker."""
    with open(vocabulary, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    letters = byte_letters()
    ranks = {
        bytes(map(letters.__getitem__, token)): i
        for token, i in content["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(vocabulary, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(vocabulary: str, text: bytes) -> np.ndarray:
    """Token ids of one UTF-8 text, special tokens included, then the end token."""
    ids = encoder(vocabulary).encode_to_numpy(text.decode("utf-8", "replace"), allowed_special="all")
    return np.append(ids.astype("<u4", copy=False), np.array([END_TOKEN], "<u4"))


class OpenWindows:
    """The open windows of one task, ordered by free room."""

    def __init__(self, size: int, most: int, first_id: int) -> None:
        self.size, self.most, self.next_id = size, most, first_id
        self.room: list[tuple[int, int]] = []  # (free tokens, sequence id), ascending
        self.pieces: dict[int, list[tuple]] = {}

    def new_id(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        """Place one document; yield the pieces of every window that closes."""
        total, whole = len(ids), len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            yield doc_id, start, ids[start : start + self.size].tobytes(), total, self.new_id(), 0
        need = total - whole
        if not need:
            return
        at = bisect.bisect_left(self.room, (need, -1))
        if at < len(self.room):
            free, window = self.room.pop(at)
        else:
            if len(self.room) == self.most:
                yield from self.pieces.pop(self.room.pop(0)[1])
            free, window = self.size, self.new_id()
            self.pieces[window] = []
        self.pieces[window].append((doc_id, whole, ids[whole:].tobytes(), total, window, self.size - free))
        if free == need:
            yield from self.pieces.pop(window)
        else:
            bisect.insort(self.room, (free - need, window))


def frames(rows: Iterator[tuple], size: int = 4096) -> Iterator[pd.DataFrame]:
    """Tuples of :data:`COLUMNS`, with any further ones, as data frames of bounded size."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=[*COLUMNS, "left_open"])
            held = []
    if held:
        yield pd.DataFrame(held, columns=[*COLUMNS, "left_open"])


def pour(pieces: pd.DataFrame, size: int, first_id: int) -> pd.DataFrame:
    """Lay pieces end to end and cut them at multiples of ``size``."""
    out, at = [], 0
    for doc_id, start, ids, total in pieces[COLUMNS[:4]].itertuples(index=False):
        taken, length = 0, len(ids) // 4
        while taken < length:
            part = min(size - at % size, length - taken)
            part_ids = ids[4 * taken : 4 * (taken + part)]
            out.append((doc_id, start + taken, part_ids, total, first_id + at // size, at % size))
            taken, at = taken + part, at + part
    return pd.DataFrame(out, columns=COLUMNS)


def pack(
    docs: DataFrame,
    vocabulary: str,
    window_tokens: int = WINDOW_TOKENS,
    open_windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """One row per piece of a document: which tokens it holds, and where they lie.

    ``ids`` holds the piece's tokens as little-endian 32-bit numbers, ``start``
    the number of its document's tokens before it, and ``offset`` its place in
    sequence ``sequence_id``. Pieces fill each sequence from 0 without gaps.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = OpenWindows(window_tokens, open_windows, TaskContext.get().partitionId() << SEQUENCE_BITS)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    for piece in windows.add(doc_id, token_ids(vocabulary, text)):
                        yield *piece, False
            for pieces in windows.pieces.values():
                for piece in pieces:
                    yield *piece, True

        yield from frames(rows())

    def merge(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        ordered = pieces.sort_values(["sequence_id", "offset"])
        return pour(ordered, window_tokens, -((key[0] + 1) << SEQUENCE_BITS))

    read = docs.select("doc_id", text_bytes().alias("text"))
    placed = stored(read.mapInPandas(place, f"{PIECES}, left_open boolean"), "packed")
    left = placed.where("left_open")
    tasks = left.agg(F.count_distinct("sequence_id")).first()[0] // MERGED_WINDOWS + 1
    merged = (
        left.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(tasks)).alias("task"))
        .applyInPandas(merge, PIECES)
    )
    return placed.where("NOT left_open").select(*COLUMNS).unionByName(merged)
