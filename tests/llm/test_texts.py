"""Quality rules, token counts and packing against plain versions, on small made-up texts."""

from __future__ import annotations

import os
import random
import textwrap
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hitlog.llm import bpe, packing, quality

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts(count: int) -> list[str | None]:
    """Random texts of words, spaces, special tokens and unusual characters."""
    rng = random.Random(5)
    parts = ["the", " cat", "s's", " ", "\n", "\t\t", "é", "漢字", "9", "🙂", "\x85", "--", "<|endoftext|>", "aaaa", "Zürich "]
    made = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(count)]
    return [None, "", "a" * 3000, "word " * 5000, *made]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(odd_texts(300))]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_token_counts_equal_the_library(odd_docs):
    library = Tokenizer.from_file(VOCABULARY)
    rows = odd_docs.select("text", bpe.token_count(VOCABULARY).alias("n")).collect()
    expected = library.encode_batch([r["text"] or "" for r in rows], add_special_tokens=False)
    assert [r["n"] for r in rows] == [len(e.ids) for e in expected]


def test_packing_keeps_every_token_once(odd_docs):
    library = Tokenizer.from_file(VOCABULARY)
    pieces = packing.pack(odd_docs, VOCABULARY, window_tokens=256, open_windows=4).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append((p["start"], bytes(p["ids"])))
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], len(p["ids"]) // 4))
    for doc_id, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids + [packing.END_TOKEN]
        own = sorted(by_doc[doc_id])
        assert [s for s, _ in own] == [sum(len(x) // 4 for _, x in own[:i]) for i in range(len(own))]
        assert b"".join(x for _, x in own) == b"".join(i.to_bytes(4, "little") for i in ids)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256


def test_packing_an_empty_table(odd_docs):
    assert packing.pack(odd_docs.where("false"), VOCABULARY).count() == 0


def test_quality_rules(spark):
    good = "\n".join(" ".join(f"word{i}{c}" for c in "abcdefgh") + "." for i in range(12))
    menu = "\n".join(f"home{i} | shop{i} | help{i} | about{i}" for i in range(12))
    texts = [None, "", good, menu, good + "\nAll rights reserved by us.", "same words here " * 40, good + "\n" + good]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    rows = {r["doc"]["doc_id"]: r for r in quality.apply_quality_rules(docs).collect()}
    assert [rows[i]["kept"] for i in range(len(texts))] == [False, False, True, False, True, False, False]
    assert rows[4]["measures"]["clean_text"] == good and rows[4]["measures"]["n_removed_lines"] == 1
    assert rows[6]["measures"]["n_dup_lines"] == 12
    assert quality.kept_documents(docs).columns == docs.columns


def test_repetition_does_not_depend_on_length():
    rng = random.Random(3)
    common = [b"word%d" % i for i in range(2000)]
    prose = rng.choices(common, [1 / (i + 5) for i in range(2000)], k=20_000)
    assert 3 * len(set(prose)) < len(prose)
    assert not quality.repetitive(prose)
    assert quality.clean(b" ".join(prose) + b".").n_removed_words == 0
    passage = prose[:500]
    assert not quality.repetitive(passage * 2)
    assert quality.repetitive(passage * 10)
    assert quality.repetitive([b"buy", b"it", b"now"] * 2000)


def test_a_phrase_removes_only_lines_that_say_little_else():
    prose = " ".join(f"word{i}" for i in range(300))
    assert quality.clean(f"{prose} read more {prose}.".encode()).n_removed_words == 0
    assert quality.clean(b"Click here to read more about it.").n_removed_lines == 1
    assert quality.clean(b"All rights reserved.").n_removed_lines == 1


def test_wrapped_prose_keeps_its_lines():
    rng = random.Random(4)
    sentences = [" ".join("x" * rng.randrange(1, 12) for _ in range(25)) + "." for _ in range(20)]
    wrapped = "\n\n".join(textwrap.fill(" ".join(sentences[i : i + 4]), 72) for i in range(0, 20, 4))
    assert quality.clean(wrapped.encode()).n_removed_lines == 0
    cut = wrapped.replace(".", "")
    assert quality.clean(cut.encode()).n_removed_words > 450
    items = "\n".join(f"item {i} of the list {'x' * (i * 7 % 40)}" for i in range(20))
    assert quality.clean(items.encode()).n_removed_lines == 20


def test_repeated_words_equal_plain_count():
    rng = random.Random(2)
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randrange(12))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality.repeated_words(words) == len(covered)


def test_quality_rules_on_many_repeated_lines():
    started = time.monotonic()
    found = quality.clean(b"\n".join([b"read more about the weather of today and tomorrow"] * 100_000))
    assert found.n_dup_lines == 99_999
    assert time.monotonic() - started < 30


def test_sentence_ends_of_other_scripts():
    # Made up for the test: a Hindi, an Arabic, an Armenian and a Chinese sentence.
    for line in ("यह एक साधारण वाक्य है जो पढ़ा जाता है।", "هل هذه جملة عادية يمكن قراءتها اليوم؟", "Սա մի պարզ նախադասություն է այսօր։", "这 是 一个 简单 的 句子 。"):
        text = "\n".join(f"{i} {line}" for i in range(20))
        assert quality.clean(text.encode()).n_removed_lines == 0
        assert quality.clean(text.replace(line[-1], "").encode()).n_removed_lines == 20
