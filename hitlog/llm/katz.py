"""Scoring texts with a Katz backoff model of the corpus's own word sequences.

Tokens are lower-cased words and one end mark per text. An n-gram seen ``r``
times in training counts as less: by Good-Turing's estimate up to ``RELIABLE``
times, by half a count beyond. The freed mass of each context goes to the words
never seen after it, in proportion to the model one order lower, with a weight
that makes the context's probabilities sum to one exactly. At the lowest order
it goes to one symbol that stands for every unknown word.

Documents are read once into blocks of hashed tokens, stored as a table. Each
block asks for the counts of its different n-grams; the n-grams are dealt over
all tasks by hash, counted there, and answered. An n-gram reaches a task at most
once per block, so frequent ones gather nowhere. Backoff weights are summed per
context and joined to the places that need them.

A NULL or empty text is its end mark alone. Every input row gets one row, also
when a ``doc_id`` repeats. Without training texts each token has probability 1.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlog.llm.corpus import stored, text_bytes

ORDER = 2
RELIABLE = 5
BLOCK_TOKENS = 1 << 20
END, START = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
STEP = np.uint64(0xD6E8FEB86659FD93)

BLOCKS = "block long, doc_ids binary, training binary, lengths binary, words binary, tokens binary"
ASKED = "bucket int, block long, level int, keys binary, counts binary"
ANSWERS = "bucket int, block long, level int, answers binary, times array<long>"
# One table for three kinds of rows; a column that a kind does not use is 0.
PARTS = {
    "kind": "string", "block": "long", "place": "long", "doc_id": "long", "held_out": "boolean",
    "n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double",
    "context": "long", "seen_mass": "double", "lower_mass": "double",
}


def planes(values: np.ndarray) -> bytes:
    """Numbers with all first bytes first, then all second bytes, ...: sorted ones compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def token_blocks(docs: DataFrame, training: Column) -> DataFrame:
    """The corpus as rows of about ``BLOCK_TOKENS`` tokens: word hashes, and tokens as numbers of words."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        docs_held, tokens, index = [], [], defaultdict()
        index.default_factory = index.__len__

        def block() -> pd.DataFrame:
            ids, train, lengths = zip(*docs_held)
            words = np.fromiter((xxhash.xxh64_intdigest(w) for w in index), np.uint64, len(index))
            words[0] = END
            row = (
                number, np.array(ids, np.int64).tobytes(), np.array(train, bool).tobytes(),
                np.array(lengths, np.int64).tobytes(), words.tobytes(), np.concatenate(tokens).tobytes(),
            )
            return pd.DataFrame([row], columns=["block", "doc_ids", "training", "lengths", "words", "tokens"])

        held = 0
        for batch in batches:
            for doc_id, train, text in batch.itertuples(index=False):
                if not index:
                    index[b" "]  # number 0, which no word can be: the end mark
                words = text.lower().split()
                words.append(b" ")
                tokens.append(np.fromiter(map(index.__getitem__, words), np.uint32, len(words)))
                docs_held.append((doc_id, train, len(words)))
                held += len(words)
                if held >= BLOCK_TOKENS:
                    yield block()
                    number, held = number + 1, 0
                    docs_held.clear(), tokens.clear(), index.clear()
        if docs_held:
            yield block()

    rows = docs.select("doc_id", training.alias("training"), text_bytes().alias("text"))
    return stored(rows.mapInPandas(build, BLOCKS), "token-blocks")


class Block:
    """One stored block, with the keys of its n-grams by level (1: words, 2: pairs, ...)."""

    def __init__(self, row: pd.Series, order: int) -> None:
        self.number = row["block"]
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.training = np.frombuffer(row["training"], bool)
        self.lengths = np.frombuffer(row["lengths"], np.int64)
        self.tokens = np.frombuffer(row["tokens"], np.uint32)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.keys = [np.frombuffer(row["words"], np.uint64)[self.tokens]]
        for level in range(2, order + 1):
            mixed = self.before(self.keys[-1], START + np.uint64(level)) * STEP
            self.keys.append((mixed ^ (mixed >> np.uint64(29))) * STEP + self.keys[0])

    def before(self, values: np.ndarray, at_start: object) -> np.ndarray:
        """Each position's value one token earlier, ``at_start`` for the first token of a text."""
        moved = np.roll(values, 1)
        moved[self.starts] = at_start
        return moved

    def different(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The block's different keys, sorted, and where each position's key is among them."""
        return np.unique(self.keys[level - 1], return_inverse=True)


def ask(blocks: DataFrame, order: int, buckets: int) -> DataFrame:
    """For each block, level and bucket: the different keys and how often training texts have them."""
    width = (1 << 64) // buckets + 1

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                block = Block(row, order)
                trained = np.repeat(block.training, block.lengths)
                for level in range(1, order + 1):
                    keys, at = block.different(level)
                    counts = np.bincount(at[trained], minlength=len(keys)).astype(np.uint32)
                    edges = np.searchsorted(keys, np.array([b * width for b in range(buckets)], np.uint64))
                    rows = [
                        (b, block.number, level, planes(keys[i:j]), planes(counts[i:j]))
                        for b, (i, j) in enumerate(zip(edges, [*edges[1:], len(keys)])) if i < j
                    ]
                    yield pd.DataFrame(rows, columns=["bucket", "block", "level", "keys", "counts"])

    return blocks.mapInPandas(split, ASKED)


def answer(key: tuple, asked: pd.DataFrame) -> pd.DataFrame:
    """Total counts of one bucket's keys for each block that asked.

    An answer is twice the count, plus one in the first block that has the
    n-gram, which speaks for it when contexts are summed. ``times`` holds how
    many n-grams occur once, twice, ..., their number and their total.
    """
    asked = asked.sort_values("block")
    keys = [from_planes(k, np.uint64) for k in asked["keys"]]
    different, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    counts = np.concatenate([from_planes(c, np.uint32) for c in asked["counts"]])
    totals = np.bincount(at, counts, len(different)).astype(np.int64)
    answers = 2 * totals[at]
    answers[first] += 1
    ends = np.cumsum([len(k) for k in keys])
    parts = [planes(part) for part in np.split(answers, ends[:-1])]
    often = np.bincount(np.minimum(totals, RELIABLE + 2), minlength=RELIABLE + 3)[1 : RELIABLE + 2]
    times = np.array([*often, (totals > 0).sum(), totals.sum()], np.int64)
    out = pd.DataFrame({"bucket": key[0], "block": asked["block"].to_numpy(), "level": key[1], "answers": parts})
    return out.assign(times=[times] + [None] * (len(out) - 1))


def discounts(often: np.ndarray) -> np.ndarray:
    """What a count of 0 to ``RELIABLE`` is worth, from the numbers of n-grams seen once, twice, ...

    Good-Turing's estimates, scaled so that counts beyond keep their worth. If
    the corpus is too small or too regular for them, half a count is taken off.
    """
    r = np.arange(1, RELIABLE + 1)
    halved = np.array([0.0, *(r - 0.5)])
    if not often[: RELIABLE + 1].all():
        return halved
    beyond = (RELIABLE + 1) * often[RELIABLE] / often[0]
    if beyond >= 1:
        return halved
    worth = ((r + 1) * often[1 : RELIABLE + 1] / often[:RELIABLE] - r * beyond) / (1 - beyond)
    return np.array([0.0, *worth]) if ((worth > 0) & (worth < r)).all() else halved


class Model:
    """The corpus-wide numbers: tokens, words and training texts, and the worth of counts by level."""

    def __init__(self, times: dict[int, np.ndarray], texts: int) -> None:
        self.texts = texts
        self.words, self.tokens = (int(x) for x in times[1][-2:])
        self.worth = {level: discounts(t) for level, t in times.items()}
        often = times[1]
        rare = int((np.arange(1, RELIABLE + 1) * often[:RELIABLE]).sum())
        kept = (self.worth[1][1:] * often[:RELIABLE]).sum() + self.tokens - rare
        kept -= 0.5 * (self.words - often[:RELIABLE].sum())
        self.unknown = 1 - kept / self.tokens if self.tokens else 1.0

    def discounted(self, level: int, counts: np.ndarray) -> np.ndarray:
        return np.where(counts <= RELIABLE, self.worth[level][np.minimum(counts, RELIABLE)], counts - 0.5)


def part(kind: str, block: int, rows: int, **columns: np.ndarray) -> pd.DataFrame:
    """``rows`` rows of one kind, with the columns of :data:`PARTS`."""
    zero = {"long": np.int64, "double": np.float64, "boolean": bool}
    values = {c: columns.get(c, np.zeros(rows, zero.get(t, object))) for c, t in PARTS.items()}
    return pd.DataFrame(values | {"kind": kind, "block": block})


def score_block(block: Block, answers: dict[int, np.ndarray], model: Model, order: int) -> Iterator[pd.DataFrame]:
    """Scores of a block's texts without backoff weights, the sums behind those weights, and where they apply."""
    at = {level: block.different(level)[1] for level in range(1, order + 1)}
    counts = {level: answers[level][at[level]] >> 1 for level in at}
    place = np.repeat(np.arange(len(block.lengths)), block.lengths)
    known = counts[1] > 0
    likely = np.where(known, model.discounted(1, counts[1]) / max(model.tokens, 1), model.unknown)
    for level in range(2, order + 1):
        seen = counts[level] > 0
        context = block.before(block.keys[level - 2], START + np.uint64(level)).view(np.int64)
        context_count = block.before(counts[level - 1], model.texts)
        direct = model.discounted(level, counts[level]) / np.maximum(context_count, 1)
        # Each different n-gram speaks once in the corpus: at its first position in its first block.
        speaks = np.zeros(len(seen), bool)
        speaks[np.unique(at[level], return_index=True)[1]] = True
        speaks &= seen & (answers[level][at[level]] & 1 == 1)
        contexts, of = np.unique(context[speaks], return_inverse=True)
        n = len(contexts)
        seen_mass, lower_mass = np.bincount(of, direct[speaks], n), np.bincount(of, likely[speaks], n)
        yield part("context", block.number, n, context=contexts, seen_mass=seen_mass, lower_mass=lower_mass)
        missing = ~seen & (context_count > 0)
        yield part("backoff", block.number, missing.sum(), place=place[missing], context=context[missing])
        likely = np.where(seen, direct, likely)
    n = len(block.lengths)
    base = np.log10((counts[1] + 1) / (model.tokens + model.words + 1))
    yield part(
        "text", block.number, n, place=np.arange(n), doc_id=block.doc_ids, held_out=~block.training,
        n_tokens=block.lengths, n_known=np.bincount(place[known], minlength=n),
        base_score=np.bincount(place, base, n), score=np.bincount(place, np.log10(likely), n),
    )


def score(docs: DataFrame, training: Column, order: int = ORDER) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` of every text.

    ``training`` picks the documents to learn from. ``score`` is the model's
    log10 probability of the text, ``base_score`` that of its single words with
    one added to every count.
    """
    blocks = token_blocks(docs, training)
    size = blocks.agg(F.sum(F.octet_length("tokens"))).first()[0] or 0
    asked = ask(blocks, order, size // (4 * BLOCK_TOKENS) + 1)
    answers = stored(asked.groupBy("bucket", "level").applyInPandas(answer, ANSWERS), "ngram-counts")

    sums = [F.coalesce(F.sum(F.get("times", F.lit(i))), F.lit(0)) for i in range(RELIABLE + 3)]
    times = {level: np.zeros(RELIABLE + 3, np.int64) for level in range(1, order + 1)}
    times |= {r[0]: np.array(r[1:], np.int64) for r in answers.groupBy("level").agg(*sums).collect()}
    texts = docs.where(training).count()
    model = Model(times, texts)

    def combine(block: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        parts = answered.sort_values(["level", "bucket"]).groupby("level")["answers"]
        found = {level: np.concatenate([from_planes(a, np.int64) for a in p]) for level, p in parts}
        return pd.concat(score_block(Block(block.iloc[0], order), found, model, order), ignore_index=True)

    schema = ", ".join(f"{c} {t}" for c, t in PARTS.items())
    both = blocks.groupBy("block").cogroup(answers.drop("times").groupBy("block"))
    parts = stored(both.applyInPandas(combine, schema), "scored-blocks")

    free, lower_free = 1 - F.sum("seen_mass"), 1 - F.sum("lower_mass")
    weights = parts.where("kind = 'context'").groupBy("context").agg(F.log10(free / lower_free).alias("weight"))
    backoffs = parts.where("kind = 'backoff'").groupBy("block", "place", "context").count()
    weighted = (
        backoffs.join(weights, "context").groupBy("block", "place")
        .agg(F.sum(F.col("count") * F.col("weight")).alias("weight"))
    )
    texts_scored = parts.where("kind = 'text'").join(weighted, ["block", "place"], "left")
    return texts_scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", (F.col("score") + F.coalesce("weight", F.lit(0.0))).alias("score"),
    )
