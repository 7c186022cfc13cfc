"""Backoff scores against a plain dictionary version, on small made-up texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitlog.llm import katz

# Made up for the test.
TEXTS = [
    "the cat sat on the mat", "the cat ate the fish", "The dog sat", "", None, "the the the the",
    "a dog ate a cat on the mat today", "the cat sat on the mat", "unseen words only here", "fish",
]


def plain_scores(texts, held_out):
    """Katz probabilities from dictionaries, each context summed over the whole vocabulary."""
    split = [[*(t or "").lower().split(), "</s>"] for t in texts]
    train = [t for t, out in zip(split, held_out) if not out]
    counts = {1: Counter((w,) for t in train for w in t), 2: Counter(p for t in train for p in zip(["<s>", *t], t))}
    tokens = sum(counts[1].values())

    def worth(level, r):
        often = np.bincount(np.minimum(list(counts[level].values()), 7), minlength=8)[1:7]
        return katz.discounts(often)[r] if r <= 5 else r - 0.5

    single = {w: worth(1, c) / tokens for (w,), c in counts[1].items()}
    single["<unk>"] = 1 - sum(single.values())
    context = Counter()
    for (a, _), c in counts[2].items():
        context[a] += c

    def probability(a, b):
        b = b if b in single else "<unk>"
        if not context[a]:
            return single[b]
        seen = {w: worth(2, c) / context[a] for (x, w), c in counts[2].items() if x == a}
        return seen.get(b) or single[b] * (1 - sum(seen.values())) / (1 - sum(single[w] for w in seen))

    for a in [*context, "nowhere"]:
        assert sum(probability(a, w) for w in single) == pytest.approx(1)
    return [sum(math.log10(probability(a, b)) for a, b in zip(["<s>", *t], t)) for t in split]


def test_scores_equal_plain_version(spark):
    held_out = [i % 4 == 2 for i in range(len(TEXTS))]
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    rows = {r["doc_id"]: r for r in katz.score(docs, F.col("doc_id") % 4 != 2).collect()}
    expected = plain_scores(TEXTS, held_out)
    assert [rows[i]["score"] for i in range(len(TEXTS))] == pytest.approx(expected)
    assert [rows[i]["held_out"] for i in range(len(TEXTS))] == held_out
    assert rows[4]["n_tokens"] == 1


def test_no_texts_and_no_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    assert katz.score(docs.where("false"), F.lit(True)).count() == 0
    rows = katz.score(docs, F.lit(False)).collect()
    assert [(r["score"], r["n_known"], r["train_tokens"]) for r in rows] == [(0.0, 0, 0)] * 2
