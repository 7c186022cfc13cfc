"""Finding passages that occur earlier in the corpus, byte for byte.

A byte is repeated when a string of ``length`` bytes that covers it also starts
earlier: in a document with a smaller ``doc_id``, or earlier in the same one.

Each such string has an anchor, the 32 bytes in it with the smallest hash, so
equal strings have equal anchors. Neighbouring strings with one anchor form a
context. Anchors are dealt over all tasks by hash, where an equal earlier
context settles most cases. Different contexts of one anchor share strings only
at the ends of copied passages; they are indexed together: a run-compressed
Burrows-Wheeler transform keeps one sample per run, from which the longest match
of every position with its neighbour in sorted order is read off in text order.
Anchors with very many different contexts are settled string by string instead.

NULL and empty texts, and texts shorter than ``length``, have no repeats. Rows
that share a ``doc_id`` count as separate documents, in the order they are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.llm.corpus import stored, text_bytes
from hitlog.llm.katz import from_planes, planes

LENGTH = 100
ANCHOR_BYTES = 32
BLOCK_BYTES = 1 << 20
CROWDED_CONTEXTS = 8192  # of one anchor, beyond which strings are settled one by one
INDEXED_BYTES = 1 << 20  # of contexts that one task indexes at a time

ROOT = np.uint64(0x9E3779B97F4A7C15)
ROOT_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)

SETTLED, COPIED, SHARED, CROWDED = range(4)  # what is known of a context

BLOCKS = "block long, doc_ids binary, lengths binary, texts binary"
ASKED = "bucket int, block long, anchors binary, contexts binary, doc_ids binary, starts binary"
# One table for three kinds of rows; a column that a kind does not use is NULL.
FOUND = (
    "kind string, block long, place long, doc_id long, start long, hash long, content binary, copied binary, "
    "n_bytes long, spans array<struct<start: long, length: long>>, kept_sha256 string"
)
FOUND_COLUMNS = [
    "kind", "block", "place", "doc_id", "start", "hash", "content", "copied", "n_bytes", "spans", "kept_sha256"
]


class RollingHash:
    """Hashes of any substrings of one text, from running sums."""

    def __init__(self, text: np.ndarray) -> None:
        steps = np.full(len(text) + 1, ROOT)
        steps[0] = 1
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[text] * np.cumprod(steps)[:-1])])
        steps[1:] = ROOT_INVERSE
        self.scale = np.cumprod(steps)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.scale[starts]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * ROOT
        return mixed ^ (mixed >> np.uint64(29))


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in each window of ``width`` values."""
    best, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        covered += step
    return best


class Block:
    """One stored block of texts with its contexts, in the order of their anchors' hashes."""

    def __init__(self, row: pd.Series, length: int) -> None:
        self.number, self.length = row["block"], length
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.lengths = np.frombuffer(row["lengths"], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = row["texts"]
        text = np.frombuffer(self.bytes, np.uint8)
        self.anchors = self.contexts = np.zeros(0, np.uint64)
        self.low = self.high = self.place = self.first = np.zeros(0, np.int64)
        self.hash = RollingHash(text)
        if len(text) < length:
            return
        n = len(text) - ANCHOR_BYTES + 1
        grams = self.hash.of(slice(0, n), slice(ANCHOR_BYTES, None))
        anchor = smallest_in_windows(grams, length - ANCHOR_BYTES + 1)
        place = np.repeat(np.arange(len(self.lengths)), self.lengths)[: len(anchor)]
        inside = np.arange(len(anchor)) + length <= (self.offsets + self.lengths)[place]
        starts = np.flatnonzero(inside)
        if not len(starts):
            return
        new = (np.diff(anchor[starts], prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1)
        low, high = starts[new], starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
        at = anchor[low]
        context = self.hash.of(low, high + length) ^ ((at - low) * 256 + high - low).astype(np.uint64) * ROOT
        order = np.argsort(grams[at], kind="stable")
        self.anchors, self.contexts = grams[at][order], context[order]
        self.low, self.high, self.place = low[order], high[order], place[low][order]
        # Copies within the block are settled here, so that others see each context once a block.
        by_context = np.lexsort((self.low - self.offsets[self.place], self.doc_ids[self.place], self.contexts, self.anchors))
        sorted_anchors, sorted_contexts = self.anchors[by_context], self.contexts[by_context]
        new = np.append(True, (np.diff(sorted_anchors) != 0) | (np.diff(sorted_contexts) != 0))
        self.first = np.sort(by_context[new])


def text_blocks(docs: DataFrame) -> DataFrame:
    """The corpus as rows of about ``BLOCK_BYTES`` of whole texts."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0

        def block() -> pd.DataFrame:
            lengths = np.array([len(t) for t in texts], np.int64).tobytes()
            row = (number, np.array(ids, np.int64).tobytes(), lengths, b"".join(texts))
            return pd.DataFrame([row], columns=["block", "doc_ids", "lengths", "texts"])

        for batch in batches:
            for doc_id, text in batch.itertuples(index=False):
                ids.append(doc_id)
                texts.append(text)
                held += len(text)
                if held >= BLOCK_BYTES:
                    yield block()
                    number, held = number + 1, 0
                    ids.clear(), texts.clear()
        if ids:
            yield block()

    return stored(docs.select("doc_id", text_bytes().alias("text")).mapInPandas(build, BLOCKS), "text-blocks")


def settle(bucket: int, asked: pd.DataFrame, crowded: int) -> pd.DataFrame:
    """For one bucket of anchors, what is known of each block's contexts."""
    asked = asked.sort_values("block")
    anchors, contexts = (np.concatenate([from_planes(x, np.uint64) for x in asked[c]]) for c in ("anchors", "contexts"))
    doc_ids, starts = (np.concatenate([from_planes(x, np.int64) for x in asked[c]]) for c in ("doc_ids", "starts"))
    order = np.lexsort((starts, doc_ids, contexts, anchors))
    new_anchor = np.append(True, np.diff(anchors[order]) != 0)
    first = new_anchor | np.append(True, np.diff(contexts[order]) != 0)
    of_anchor = np.cumsum(new_anchor) - 1
    different = np.bincount(of_anchor, first)[of_anchor]
    known = np.select([~first, different == 1, different <= crowded], [COPIED, SETTLED, SHARED], CROWDED)
    answers = np.empty(len(order), np.uint8)
    answers[order] = known
    ends = np.cumsum([len(x) // 8 for x in asked["anchors"]])
    parts = [part.tobytes() for part in np.split(answers, ends[:-1])]
    return pd.DataFrame({"bucket": bucket, "block": asked["block"].to_numpy(), "known": parts})


def earlier_starts(contexts: list[bytes], length: int) -> np.ndarray:
    """For contexts laid end to end, each followed by an end mark: where a string starts that started before.

    Suffixes are sorted by doubling; those that have found their place are not
    sorted again. Within a run of equal preceding symbols the
    neighbour in sorted order moves along with the position, so neighbours and
    match lengths are kept for the first of each run only.
    """
    ends = np.cumsum([len(c) + 1 for c in contexts]) - 1
    symbols = np.frombuffer(b"\0".join(contexts) + b"\0", np.uint8).astype(np.int64) + len(contexts)
    symbols[ends] = np.arange(len(contexts))
    n, step = len(symbols), 1
    order, rank, key = np.arange(n), np.empty(n, np.int64), symbols
    tied = np.arange(n)  # places in sorted order that are not settled yet
    while len(tied):
        by_key = np.argsort(key)
        suffixes, key = order[tied][by_key], key[by_key]
        order[tied] = suffixes
        new = np.append(True, np.diff(key) != 0)
        rank[suffixes] = tied[new][np.cumsum(new) - 1]
        tied = tied[~(new & np.append(new[1:], True))]
        key = rank[order[tied]] * n + rank[order[tied] + step]
        step *= 2
    preceding = symbols[order - 1]
    heads = np.flatnonzero(np.append(True, np.diff(preceding) != 0) | (order == 0) | (np.roll(order, 1) == 0))
    sample, neighbour = order[heads], order[heads - 1]
    matched, going = np.zeros(len(heads), np.int64), np.flatnonzero(heads > 0)
    while len(going):  # ends at the end marks, which all differ
        same = symbols[sample[going] + matched[going]] == symbols[neighbour[going] + matched[going]]
        going = going[same]
        matched[going] += 1
    by_text = np.argsort(sample)
    sample, neighbour, matched = sample[by_text], neighbour[by_text], matched[by_text]
    last = np.searchsorted(sample, np.arange(n), side="right") - 1
    moved = np.arange(n) - sample[last]
    root = np.where(matched[last] - moved >= length, neighbour[last] + moved, np.arange(n))
    while (further := root[root]).tobytes() != root.tobytes():
        root = further
    first = np.full(n, n)
    np.minimum.at(first, root, np.arange(n))
    return first[root] < np.arange(n)


def index_contexts(shared: pd.DataFrame, length: int) -> pd.DataFrame:
    """Rows of shared contexts with ``copied``: one byte per start, 1 where the string started before."""
    shared = shared.sort_values(["doc_id", "start", "block", "place"])
    contexts = shared["content"].tolist()
    copied = earlier_starts(contexts, length).astype(np.uint8)
    ends = np.cumsum([len(c) + 1 for c in contexts])
    parts = [copied[e - len(c) - 1 : e - length].tobytes() for c, e in zip(contexts, ends)]
    return shared[["block", "place", "start"]].assign(copied=parts)


def summary(doc_id: int, text: bytes, copied: np.ndarray, length: int) -> tuple:
    """A document's repeated spans, from the starts of its copied strings."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, copied, 1)
    np.add.at(change, np.minimum(copied + length, len(text)), -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    spans = [{"start": int(a), "length": int(b - a)} for a, b in zip(edges[::2], edges[1::2])]
    return doc_id, len(text), spans, hashlib.sha256(kept).hexdigest()


SUMMARY = "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept_sha256 string"


def repeated_passages(docs: DataFrame, length: int = LENGTH, crowded: int = CROWDED_CONTEXTS) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept_sha256)``: each document's repeated spans, and a digest of the rest."""
    blocks = text_blocks(docs)
    size = blocks.agg(F.sum(F.octet_length("texts"))).first()[0] or 0
    buckets = size // (8 * BLOCK_BYTES) + 1
    width = (1 << 64) // buckets + 1

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                b = Block(row, length)
                anchors, place = b.anchors[b.first], b.place[b.first]
                edges = np.searchsorted(anchors, np.array([i * width for i in range(buckets)], np.uint64))
                own = (anchors, b.contexts[b.first], b.doc_ids[place], b.low[b.first] - b.offsets[place])
                rows = [
                    (k, b.number, *(planes(x[i:j]) for x in own))
                    for k, (i, j) in enumerate(zip(edges, [*edges[1:], len(anchors)])) if i < j
                ]
                yield pd.DataFrame(rows, columns=["bucket", "block", "anchors", "contexts", "doc_ids", "starts"])

    asked = blocks.mapInPandas(ask, ASKED)
    known = asked.groupBy("bucket").applyInPandas(
        lambda key, rows: settle(key[0], rows, crowded), "bucket int, block long, known binary"
    )

    def apply(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        b = Block(block.iloc[0], length)
        known = np.full(len(b.anchors), COPIED, np.uint8)
        known[b.first] = np.frombuffer(b"".join(answers.sort_values("bucket")["known"]), np.uint8)
        rows, by_place = [], np.argsort(b.place, kind="stable")
        edges = np.searchsorted(b.place[by_place], np.arange(len(b.lengths) + 1))
        for place, (doc_id, offset, size) in enumerate(zip(b.doc_ids.tolist(), b.offsets.tolist(), b.lengths.tolist())):
            own = by_place[edges[place] : edges[place + 1]]
            copied = [np.arange(b.low[i], b.high[i] + 1) for i in own[known[own] == COPIED]]
            copied = np.concatenate(copied) - offset if copied else np.zeros(0, np.int64)
            text = b.bytes[offset : offset + size]
            if (known[own] < SHARED).all():
                done = summary(doc_id, text, copied, length)
                rows.append(("done", b.number, place, doc_id, 0, 0, None, None, *done[1:]))
                continue
            rows.append(("open", b.number, place, doc_id, 0, 0, text, copied.tobytes(), 0, None, None))
            for i in own[known[own] == SHARED]:
                content = b.bytes[b.low[i] : b.high[i] + length]
                rows.append(("shared", b.number, place, doc_id, b.low[i] - offset, b.anchors[i].view(np.int64), content, None, 0, None, None))
            for i in own[known[own] == CROWDED]:
                starts = np.arange(b.low[i], b.high[i] + 1)
                for s, h in zip(starts - offset, b.hash.of(starts, starts + length).view(np.int64)):
                    rows.append(("string", b.number, place, doc_id, s, h, None, None, 0, None, None))
        return pd.DataFrame(rows, columns=FOUND_COLUMNS)

    both = blocks.groupBy("block").cogroup(known.groupBy("block"))
    found = stored(both.applyInPandas(apply, FOUND), "contexts")

    shared = found.where("kind = 'shared'").select("hash", "block", "place", "doc_id", "start", "content")
    content_bytes = shared.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    task = F.pmod("hash", F.lit(content_bytes // INDEXED_BYTES + 1)).alias("task")
    indexed = shared.groupBy(task).applyInPandas(
        lambda rows: index_contexts(rows, length), "block long, place long, start long, copied binary"
    )

    strings = found.where("kind = 'string'").select("hash", "doc_id", "start", "block", "place")
    position = F.struct("doc_id", "start", "block", "place")
    first = strings.groupBy("hash").agg(F.min(position).alias("first"))
    later = strings.join(first, "hash").where(position != F.col("first"))
    single = later.select("block", "place", "start", F.lit(b"\1").alias("copied"))

    marks = indexed.unionByName(single).groupBy("block", "place").agg(F.collect_list(F.struct("start", "copied")).alias("marks"))
    opened = found.where("kind = 'open'").select("block", "place", "doc_id", "content", "copied")
    opened = opened.join(marks, ["block", "place"], "left").select("doc_id", "content", "copied", "marks")

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, copied, marks in frame.itertuples(index=False):
                starts = [np.frombuffer(copied, np.int64)]
                for mark in marks if marks is not None else ():
                    starts.append(mark["start"] + np.flatnonzero(np.frombuffer(mark["copied"], np.uint8)))
                rows.append(summary(doc_id, text, np.concatenate(starts), length))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept_sha256"])

    done = found.where("kind = 'done'").select("doc_id", "n_bytes", "spans", "kept_sha256")
    return done.unionByName(opened.mapInPandas(finish, SUMMARY))
