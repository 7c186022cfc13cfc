"""How two tokenizers cut the same texts, and how common each pair of overlapping tokens is.

Both tokenizers encode a space and the text. Two tokens are linked where their
bytes overlap; the places where both end a token cut them into groups. A pair's
count is the number of documents that hold it linked.

The first pass gathers each task's different pairs and their counts, dealt over
a fixed number of buckets. The pairs of a bucket get a minimal perfect hash,
and every task's counts become a dense vector indexed by it. Pairs and vectors
are merged as trees, a bounded number of tasks at a time. The second pass aligns
the documents again and looks the counts up, checking each key.

Neither tokenizer joins a word to a space after it, so texts are cut there and
each different piece is aligned once. Where a sentencepiece vocabulary does join
them, texts are aligned whole.

A NULL or empty text has no tokens, and so has one that a tokenizer changes (its
tokens' bytes are not the text's). Repeated rows count each time. No documents
give no rows. Texts of any length are encoded whole.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.llm.corpus import stored, text_bytes
from hitlog.llm.packing import encoder
from hitlog.llm.perfect_hash import PerfectHash, mixed

# Texts are cut at each space behind a word, which begins the next piece; white space at the very end makes no piece.
PIECE = re.compile(r" (\s*\S*(?:[^\S ]\s*\S*)*(?: \s*\Z)?)")
NOT_AT_EVERY_SPACE = re.compile(r"\s |\s\Z")

BUCKETS = 256
BUCKET_SEED = 1 << 20  # a hash apart from those inside a bucket
FAN_IN = 64  # tasks whose counts are merged at once
LOOKUP_PAIRS = 1 << 23  # counts that one pass over the documents looks up, 16 bytes each
PART_BYTES = 1 << 22
REMEMBERED_CHARS = 1 << 22  # of the pieces whose alignment a task keeps

PAIR_COUNTS = "block long, bucket int, pairs binary, counts binary"
HASHES = "bucket int, sizes binary, words binary, pairs binary"
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class ByteLevel:
    """A byte-level vocabulary file; special tokens written out in a text are plain text."""

    cuts_words = True

    def __init__(self, path: str) -> None:
        self.encoder = encoder(path)
        self.bytes = [self.encoder.decode_single_token_bytes(i) for i in range(self.encoder.n_vocab)]
        self.lengths = np.array(list(map(len, self.bytes)))

    def cut(self, pieces: list[str], whole_texts: bool) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of pieces, each with a space before it, and how many each piece has.

        Pieces are encoded joined, as long as no token could span two of them.
        """
        ends = [i for i, p in enumerate(pieces, 1) if whole_texts or p[-1:].isspace()]
        runs = [" " + " ".join(pieces[i:j]) for i, j in zip([0, *ends], [*ends, len(pieces)]) if i < j]
        ids = np.concatenate([self.encoder.encode_to_numpy(r, disallowed_special=()) for r in runs]).astype(np.int64)
        ends = np.cumsum([1 + len(p.encode()) for p in pieces])
        return ids, np.diff(np.searchsorted(np.cumsum(self.lengths[ids]), ends, "right"), prepend=0)


class SentencePiece:
    """A sentencepiece model, which puts a space before the text by itself."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = map(self.model.id_to_piece, range(self.model.vocab_size()))
        self.bytes = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.lengths = np.array(list(map(len, self.bytes)))
        self.cuts_words = not any(b" " in b.lstrip(b" ") for b in self.bytes)

    def cut(self, pieces: list[str], whole_texts: bool) -> tuple[np.ndarray, np.ndarray]:
        ids = self.model.encode(pieces, num_threads=1)
        return np.fromiter(itertools.chain.from_iterable(ids), np.int64), np.array(list(map(len, ids)))


@functools.cache
def tokenizer(path: str) -> ByteLevel | SentencePiece:
    return SentencePiece(path) if path.endswith(".model") else ByteLevel(path)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order (faster than ``np.unique`` for short arrays)."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + size - 1`` of each span, one span after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Numbers(dict[str, int]):
    """Numbers pieces in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class Aligner:
    """Aligns texts under two vocabulary files, ``a`` and ``b``, and remembers the pieces it has seen.

    Piece ``i`` has the links ``links[starts[i]:starts[i] + sizes[i]]``, each
    ``a << 32 | b`` of two token ids, and its numbers of tokens and groups in
    ``table[i]``, all zero for a piece that a tokenizer changes. If ``spell`` is
    set, ``groups[i]`` spells its groups as ``a1,a2|b1;a3|b2``.
    """

    def __init__(self, a: str, b: str, spell: bool) -> None:
        self.a, self.b, self.spell = tokenizer(a), tokenizer(b), spell
        self.cuts_words = self.a.cuts_words and self.b.cuts_words
        self.names = [
            np.array([f"{i}{end}" for end in ends for i in range(len(side.bytes))], object)
            for side, ends in ((self.a, ",|"), (self.b, ",;\n"))
            if spell
        ]
        self.forget()

    def forget(self) -> None:
        self.numbers, self.chars = Numbers(), 0
        self.links, self.starts, self.sizes = (np.zeros(0, np.int64) for _ in range(3))
        self.table = np.zeros((0, 3), np.int64)
        self.groups: list[str] = []

    def read(self, texts: Iterable[bytes]) -> list[np.ndarray]:
        """The numbers of each text's pieces, none for an empty text."""
        if self.chars > REMEMBERED_CHARS:
            self.forget()
        known, found = len(self.numbers), []
        for text in map(bytes.decode, texts):
            if not text:
                pieces = []
            elif not self.cuts_words:
                pieces = [text]
            elif NOT_AT_EVERY_SPACE.search(text) or text[0] == " ":
                pieces = PIECE.findall(" " + text)
            else:
                pieces = text.split(" ")
            found.append(np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces)))
        if len(self.numbers) > known:
            self.learn(list(itertools.islice(self.numbers, known, None)))
        return found

    def learn(self, pieces: list[str]) -> None:
        """Align new pieces, laid end to end with a space before each."""
        raw, both = [b" " + p.encode() for p in pieces], []
        for side in (self.a, self.b):
            ids, sizes = side.cut(pieces, not self.cuts_words)
            both.append((ids, sizes, [side.bytes[i] for i in ids.tolist()]))
        self.chars += sum(map(len, raw))
        changed = np.zeros(len(pieces), bool)
        for _, sizes, tokens in both:
            if b"".join(tokens) != b"".join(raw):
                ends = np.cumsum(sizes).tolist()
                changed |= [b"".join(tokens[i:j]) != r for i, j, r in zip([0, *ends], ends, raw)]
        (a, sizes_a), (b, sizes_b) = ((ids[np.repeat(~changed, n)], np.where(changed, 0, n)) for ids, n, _ in both)
        piece_ends = np.cumsum(np.where(changed, 0, list(map(len, raw))))
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        last = np.diff(ends, append=-1) != 0
        shared, ends = ends[~last], ends[last]
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        sizes, n_groups = (np.diff(np.searchsorted(e, piece_ends, "right"), prepend=0) for e in (ends, shared))
        self.starts = np.concatenate([self.starts, len(self.links) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.links = np.concatenate([self.links, a[at_a] << 32 | b[at_b]])
        self.table = np.concatenate([self.table, np.stack([sizes_a, sizes_b, n_groups], 1)])
        if self.spell:
            spelt = iter(self.spelt(a, b, ends_a, ends_b, shared, piece_ends))
            self.groups += [next(spelt) if n else "" for n in sizes.tolist()]

    def spelt(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, shared: np.ndarray, piece_ends: np.ndarray) -> list[str]:
        """The groups of each piece, from the tokens, the places where they end, and those that both share."""
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        closes_a, closes_b = shared[group_a] == ends_a, shared[group_b] == ends_b
        before_b = np.append(0, np.flatnonzero(closes_b) + 1)  # tokens of b before each group
        upto_a = np.flatnonzero(closes_a) + 1
        signs = np.empty(len(a) + len(b), object)
        signs[np.arange(len(a)) + before_b[group_a]] = self.names[0][a + len(self.a.bytes) * closes_a]
        piece_closes = piece_ends[np.searchsorted(piece_ends, ends_b)] == ends_b
        signs[np.arange(len(b)) + upto_a[group_b]] = self.names[1][b + len(self.b.bytes) * (1 * closes_b + piece_closes)]
        return "".join(signs.tolist()).split("\n")[:-1]


@functools.lru_cache(maxsize=1)
def aligner(a: str, b: str, spell: bool = True) -> Aligner:
    """The aligner of two vocabulary files; each Python worker keeps one."""
    return Aligner(a, b, spell)


def parts(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """A batch in parts of bounded text."""
    part = batch["text"].map(len).cumsum() // PART_BYTES
    return (rows for _, rows in batch.groupby(part))


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in ascending order, each with the sum of its counts."""
    unique, at = np.unique(np.concatenate(keys), return_inverse=True)
    return unique, np.bincount(at, np.concatenate(counts), len(unique)).astype(np.int64)


def bucket_of(pairs: np.ndarray) -> np.ndarray:
    return (mixed(pairs, BUCKET_SEED) % np.uint64(BUCKETS)).astype(np.int64)


def count_pairs(a: str, b: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For ``mapInPandas``: a task's different pairs and how many of its documents hold each, by bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = aligner(a, b, spell=False)
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in itertools.chain.from_iterable(map(parts, batches)):
            found = [pairs]
            for numbers in both.read(batch["text"]):
                numbers = distinct(numbers)
                if both.sizes[numbers].all():
                    found.append(distinct(both.links[spans(both.starts[numbers], both.sizes[numbers])]))
            once = np.ones(sum(map(len, found[1:])), np.int64)
            pairs, counts = summed(found, [counts, once])
        if not len(pairs):
            return
        buckets = bucket_of(pairs)
        order = np.argsort(buckets, kind="stable")
        cuts = np.flatnonzero(np.diff(buckets[order])) + 1
        rows = [
            (TaskContext.get().partitionId(), buckets[at[0]], pairs[at].tobytes(), counts[at].tobytes())
            for at in np.split(order, cuts)
        ]
        yield pd.DataFrame(rows, columns=["block", "bucket", "pairs", "counts"])

    return count


def longs(values: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(v, np.int64) for v in values]


def merge_pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The different pairs of several tasks."""
    return pd.DataFrame({"block": [key[1]], "bucket": [key[0]], "pairs": [np.unique(np.concatenate(longs(rows["pairs"]))).tobytes()]})


def add_vectors(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The sum of several dense vectors of one bucket."""
    return pd.DataFrame({"block": [key[1]], "bucket": [key[0]], "counts": [np.sum(longs(rows["counts"]), axis=0).tobytes()]})


def merged(rows: DataFrame, blocks: int, merge: Callable, schema: str, fan_in: int) -> DataFrame:
    """One row per bucket, merged from its blocks as a tree: at most ``fan_in`` of them at a time."""
    while blocks > 1:
        above = F.floor(F.col("block") / fan_in).alias("block")
        rows = rows.select("bucket", above, *[c for c in rows.columns if c not in ("bucket", "block")])
        rows = rows.groupBy("bucket", "block").applyInPandas(merge, schema)
        blocks = -(-blocks // fan_in)
    return rows


def hash_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The perfect hash of each bucket's pairs, and the pairs in the order of their numbers."""
    for batch in batches:
        rows = []
        for bucket, pairs in zip(batch["bucket"], longs(batch["pairs"])):
            numbers = PerfectHash.of(pairs)
            ordered = np.empty_like(pairs)
            ordered[numbers.number(pairs)] = pairs
            rows.append((bucket, numbers.sizes.tobytes(), numbers.words.tobytes(), ordered.tobytes()))
        yield pd.DataFrame(rows, columns=["bucket", "sizes", "words", "pairs"])


def read_hash(sizes: bytes, words: bytes) -> PerfectHash:
    return PerfectHash(np.frombuffer(sizes, np.int64), np.frombuffer(words, np.uint64))


def dense_vector(key: tuple, counted: pd.DataFrame, hashed: pd.DataFrame) -> pd.DataFrame:
    """The counts of several tasks as one dense vector indexed by their bucket's hash."""
    if counted.empty:
        return pd.DataFrame({"block": [], "bucket": [], "counts": []})
    numbers, pairs = read_hash(hashed["sizes"][0], hashed["words"][0]), longs(hashed["pairs"])[0]
    vector = np.zeros(len(pairs), np.int64)
    for found, counts in zip(longs(counted["pairs"]), longs(counted["counts"])):
        vector[numbers.number(found)] += counts  # a task holds each pair once
    return pd.DataFrame({"block": [key[1]], "bucket": [key[0]], "counts": [vector.tobytes()]})


def pair_counts(docs: DataFrame, a: str, b: str, fan_in: int = FAN_IN) -> DataFrame:
    """``(bucket, sizes, words, pairs, counts)``: each bucket's hash, its pairs and their document counts."""
    partial = stored(docs.select(text_bytes().alias("text")).mapInPandas(count_pairs(a, b), PAIR_COUNTS), "pairs")
    blocks = (partial.agg(F.max("block")).first()[0] or 0) + 1
    unions = merged(partial.drop("counts"), blocks, merge_pairs, "block long, bucket int, pairs binary", fan_in)
    hashes = stored(unions.select("bucket", "pairs").mapInPandas(hash_pairs, HASHES), "pair-hashes")
    groups = -(-blocks // fan_in)
    above = F.floor(F.col("block") / fan_in).alias("block")
    spread = hashes.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    vectors = (
        partial.select("bucket", above, "pairs", "counts").groupBy("bucket", "block")
        .cogroup(spread.groupBy("bucket", "block"))
        .applyInPandas(dense_vector, "block long, bucket int, counts binary")
    )
    totals = merged(vectors, groups, add_vectors, "block long, bucket int, counts binary", fan_in)
    return stored(hashes.join(totals.select("bucket", "counts"), "bucket"), "pair-counts")


def best_counts(counted: DataFrame) -> np.ndarray:
    """The highest count of any pair of each ``a`` token, by id: as long as the vocabulary at most."""

    def highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pairs, counts in zip(longs(batch["pairs"]), longs(batch["counts"])):
                yield pd.DataFrame({"a": pairs >> 32, "best": counts}).groupby("a", as_index=False).max()

    found = counted.select("pairs", "counts").mapInPandas(highest, "a long, best long")
    ids, counts = np.array(found.groupBy("a").agg(F.max("best")).collect(), np.int64).reshape(-1, 2).T
    best = np.zeros(ids.max(initial=0) + 1, np.int64)
    best[ids] = counts
    return best


class Lookup:
    """Counts of the pairs in some buckets."""

    def __init__(self, rows: list[tuple]) -> None:
        self.buckets = {
            bucket: (read_hash(sizes, words), np.frombuffer(pairs, np.int64), np.frombuffer(counts, np.int64))
            for bucket, sizes, words, pairs, counts in rows
        }

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair, 0 for pairs of other buckets."""
        found, buckets = np.zeros(len(pairs), np.int64), bucket_of(pairs)
        order = np.argsort(buckets, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
            if len(at) and buckets[at[0]] in self.buckets:
                numbers, keys, counts = self.buckets[buckets[at[0]]]
                number = numbers.number(pairs[at])
                same = keys[number] == pairs[at]
                found[at[same]] = counts[number[same]]
        return found


def measure(a: str, b: str, rows: Broadcast, best: Broadcast, keep_text: bool) -> Callable:
    """For ``mapInPandas``: add the measures of each text, with the counts that ``rows`` holds."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, lookup, highest = aligner(a, b), Lookup(rows.value), best.value
        both.forget()
        counted = np.zeros((0, 2), np.int64)  # of each piece: links that are the best of their token, sum of counts
        for batch in itertools.chain.from_iterable(map(parts, batches)):
            texts = both.read(batch["text"])
            if len(counted) > len(both.sizes) or not len(both.sizes):
                counted = counted[:0]
            at = slice(len(counted), None)
            if len(both.sizes[at]):
                links = both.links[both.starts[at][0] :]
                counts = lookup.counts(links)
                sums = [np.append(0, np.cumsum(x)) for x in (counts == highest[links >> 32], counts)]
                ends = np.cumsum(both.sizes[at])
                counted = np.concatenate([counted, np.stack([x[ends] - x[ends - both.sizes[at]] for x in sums], 1)])
            measured, digests = np.zeros((len(texts), len(MEASURES)), np.int64), []
            for i, at in enumerate(texts):
                if not len(at) or not both.sizes[at].all():
                    digests.append("")
                    continue
                measured[i, :3] = both.table[at].sum(axis=0)
                measured[i, 3] = both.sizes[at].sum()
                measured[i, 4:] = counted[at].sum(axis=0)
                digests.append(hashlib.sha256(";".join([both.groups[x] for x in at.tolist()]).encode()).hexdigest())
            out = pd.DataFrame(measured, columns=MEASURES, index=batch.index)
            out["groups_sha256"], out["doc_id"] = digests, batch["doc_id"]
            out["n_best"] += batch["n_best"]
            out["count_sum"] += batch["count_sum"]
            yield out.assign(text=batch["text"]) if keep_text else out

    return run


def alignments(docs: DataFrame, a: str, b: str, lookup_pairs: int = LOOKUP_PAIRS, fan_in: int = FAN_IN) -> DataFrame:
    """Each document's tokens, groups and links under the vocabulary files ``a`` and ``b``.

    ``count_sum`` adds up the counts of a document's links, and ``n_best`` tells
    how many of them are the commonest of their ``a`` token. ``groups_sha256``
    is a digest of the groups. The counts are broadcast, at most
    ``lookup_pairs`` at a time; where there are more, the documents are read
    once for each part.
    """
    counted = pair_counts(docs, a, b, fan_in)
    context = docs.sparkSession.sparkContext
    best = context.broadcast(best_counts(counted))
    sizes = counted.select("bucket", (F.octet_length("pairs") / 8).alias("n")).orderBy("bucket").collect()
    parts: list[list[int]] = [[]]
    room = lookup_pairs
    for bucket, n in sizes:
        if parts[-1] and n > room:
            parts.append([])
            room = lookup_pairs
        parts[-1].append(bucket)
        room -= n
    zero = F.lit(0).cast("long")
    rows = docs.select("doc_id", text_bytes().alias("text"), zero.alias("n_best"), zero.alias("count_sum"))
    schema = ", ".join(f"{m} long" for m in MEASURES) + ", groups_sha256 string, doc_id long"
    for i, buckets in enumerate(parts):
        counts = context.broadcast([tuple(r) for r in counted.where(F.col("bucket").isin(buckets)).collect()])
        last = i == len(parts) - 1
        rows = rows.mapInPandas(measure(a, b, counts, best, not last), schema if last else schema + ", text binary")
        if not last:
            rows = stored(rows, "partly-counted")
    return rows.select("doc_id", *MEASURES, "groups_sha256")
