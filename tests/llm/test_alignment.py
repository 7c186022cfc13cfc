"""Token alignments against a plain version that encodes whole texts with the public libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from hitlog.llm import alignment
from hitlog.llm.perfect_hash import PerfectHash

# Made up for the test.
TEXTS = [
    "The cat sat on the mat.", "the cat  sat\n on the mat \n", " ", "", None, "naïve café, 你好世界 👩‍👩‍👧 don't",
    "changed by ▁ this", "<|endoftext|> and <s>", "x" * 3000, "\tTabs\tand odd spaces \n\n end  ",
    "The cat sat on the mat.", "word " * 2000, "a\x1cb \x85c\r\nd",
]


def plain_alignments(texts, a_file, b_file):
    a_side = tokenizers.Tokenizer.from_file(a_file)
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=b_file)
    bytes_of = alignment.ByteLevel(a_file).bytes, alignment.SentencePiece(b_file).bytes
    found, counts = [], Counter()
    for text in texts:
        ids = a_side.encode(" " + (text or ""), add_special_tokens=False).ids, b_side.encode(text or "")
        joined = [b"".join(names[i] for i in side) for names, side in zip(bytes_of, ids)]
        if not text or {*joined} != {(" " + text).encode()}:
            found.append(([], [], [], []))
            continue
        owners = [np.repeat(np.arange(len(s)), [len(names[i]) for i in s]).tolist() for names, s in zip(bytes_of, ids)]
        links = [(ids[0][i], ids[1][j]) for i, j in sorted(set(zip(*owners)))]
        groups, start = [], (0, 0)
        for i, j, next_i, next_j in zip(*owners, [*owners[0][1:], -1], [*owners[1][1:], -1]):
            if i != next_i and j != next_j:
                sides = (",".join(map(str, side[s : e + 1])) for side, s, e in zip(ids, start, (i, j)))
                groups.append("|".join(sides))
                start = i + 1, j + 1
        found.append((*ids, groups, links))
        counts.update(set(links))
    best = Counter()
    for (a, _), count in counts.items():
        best[a] = max(best[a], count)
    return [
        (len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[0]] for x in links),
         sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
        for a, b, groups, links in found
    ]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize(("lookup_pairs", "fan_in"), [(alignment.LOOKUP_PAIRS, alignment.FAN_IN), (100, 2)])
def test_alignments_equal_plain_version(spark, files, lookup_pairs, fan_in):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(5)
    found = alignment.alignments(docs, *files, lookup_pairs, fan_in).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == plain_alignments(TEXTS, *files)


def test_no_documents_and_no_texts(spark, files):
    docs = spark.createDataFrame([(1, None), (1, None)], "doc_id long, text string")
    assert alignment.alignments(docs.where("false"), *files).count() == 0
    assert [tuple(r) for r in alignment.alignments(docs, *files).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * 2


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 100_000])
def test_perfect_hash_numbers_every_key_once(size):
    keys = np.unique(np.random.default_rng(size).integers(0, 1 << 60, size))
    numbers = PerfectHash.of(keys)
    assert sorted(numbers.number(keys)) == list(range(len(keys)))
    assert 64 * len(numbers.words) < 4 * len(keys) + 1000
