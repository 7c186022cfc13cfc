"""Repeated passages against a dictionary of all strings, on random texts made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd
import pytest

from hitlog.llm import repeats


def plain(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(data)))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def some_texts(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randrange(10, 90))) for _ in range(8)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "a" * 99, 3: "a" * 100, 4: "a" * 350, 5: "ab" * 300}
    for i in range(6, 90):
        parts = [rng.choice(passages)[rng.randrange(30) :] if rng.random() < 0.6 else word() * 3 for _ in range(rng.randrange(9))]
        texts[i] = " ".join(parts)
    texts[90] = texts[20]
    return texts


@pytest.mark.parametrize("crowded", [8192, 2])
def test_equals_plain_version(spark, crowded):
    texts = some_texts(crowded)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = repeats.repeated_passages(docs, crowded=crowded).collect()
    got = {r["doc_id"]: (r["n_bytes"], sum(s["length"] for s in r["spans"]), len(r["spans"]), r["kept_sha256"]) for r in found}
    assert got == plain(texts, repeats.LENGTH)
    assert sum(g[1] for g in got.values()) > 1000


def test_empty_table(spark):
    assert repeats.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_block_asks_about_each_context_once():
    texts = [b"one short text that very many documents copy word for word " * 2] * 500 + [b"a" * 20_000]
    row = {
        "block": 0,
        "doc_ids": np.arange(len(texts))[::-1].astype(np.int64).tobytes(),
        "lengths": np.array([len(t) for t in texts], np.int64).tobytes(),
        "texts": b"".join(texts),
    }
    block = repeats.Block(pd.Series(row), 100)
    assert len(block.anchors) > 10_000 and len(block.first) < 10
    assert set(block.doc_ids[block.place[block.first]]) == {0, 1}


def test_suffixes_in_their_place_are_not_sorted_again(monkeypatch):
    rng = random.Random(11)
    contexts = [rng.randbytes(200) for _ in range(200)]
    contexts[7] = contexts[3][:160] + contexts[7][160:]
    n, sizes, sort = sum(len(c) + 1 for c in contexts), [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda values, **options: sizes.append(len(values)) or sort(values, **options))
    assert repeats.earlier_starts(contexts, 100).sum() == 61
    assert sum(sizes) < 5 * n
