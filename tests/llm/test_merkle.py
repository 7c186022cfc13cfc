"""Merkle fingerprints on small made-up texts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from hitlog.llm import merkle

# Made up for the test: (old, new, numbers of the new text's changed paragraphs).
EDITS = [
    ("a b c.\nsecond one\n\nthird. yes\nfourth", "a b c.\nsecond two\n\nthird. yes\nnew line\nfourth", [1, 4]),
    ("same\ntext", "same\ntext", []),
    ("", "now a text", [0]),
    (None, "", []),
    ("你好。世界！\nनमस्ते।", "你好。世界！\nनमस्ते। फिर", [1]),
    ("one/two,three.four:five", "one/two,three.four:six", [0]),
    ("\n".join(f"line {i}" for i in range(5000)), "\n".join(f"line {i}" for i in range(5000) if i != 70) + "\nend", [4999]),
]


def marks(text):
    return {s for line in (text or "").split("\n") for s in re.findall(merkle.STRETCH, line)}


@pytest.fixture(scope="module")
def compared(spark):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(EDITS)], "id int, text string, b string")
    rows = merkle.with_fingerprint(merkle.with_fingerprint(rows.withColumn("root", F.lit(1))), "b", "other")
    a, b = F.col("fingerprint"), F.col("other")
    columns = [merkle.likeness(a, b).alias("likeness"), merkle.changed_paragraphs(a, b).alias("changed")]
    return rows.select("*", *columns).orderBy("id").collect()


def test_equal_texts_have_equal_fingerprints(compared):
    assert [r["fingerprint"] == r["other"] for r in compared] == [(a or "") == b for a, b, _ in EDITS]


def test_changed_paragraphs_are_located(compared):
    assert [r["changed"] for r in compared] == [changed for _, _, changed in EDITS]


def test_likeness_is_the_share_of_common_stretches(compared):
    for row, (a, b, _) in zip(compared, EDITS):
        mine, other = marks(a), marks(b)
        share = 1 if (a or "") == b else 2 * len(mine & other) / max(len(mine) + len(other), 1)
        assert row["likeness"] == pytest.approx(share, abs=0.001)  # marks of different stretches rarely agree


def test_insertion_keeps_other_sections(spark):
    lines = [f"paragraph number {i}" for i in range(400)]
    texts = [("\n".join(lines),), ("\n".join([*lines[:100], "inserted", *lines[100:]]),)]
    rows = merkle.with_fingerprint(spark.createDataFrame(texts, "text string")).collect()
    old, new = (set(r["fingerprint"].split("/")[1:]) for r in rows)
    assert len(old) > 10 and len(new - old) <= 2


def test_long_line_and_no_rows(spark):
    docs = spark.createDataFrame([("word " * 400_000,)], "text string")
    assert merkle.with_fingerprint(docs).select(F.length("fingerprint")).first()[0] > 300_000
    assert merkle.with_fingerprint(docs.where("false")).count() == 0
