"""Repeated lines against a plain comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from hitlog.llm import fuzzy_lines


def repeated(spark, lines: list[str]) -> set[int]:
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return {r["doc_id"] for r in fuzzy_lines.repeated_lines(docs).collect()}


@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.95])
def test_nearly_all_similar_lines_are_found(spark, similarity):
    rng = random.Random(6)
    lines, copies = [], 0
    for size in (5, 10, 20, 50, 100):
        changed = int((1 - similarity) * size + 1e-6)
        for _ in range(60 if changed else 0):
            words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            lines.append(" ".join(words))
            for i in rng.sample(range(size), changed):
                words[i] = f"w{rng.randrange(10**6)}"
            lines.append(" ".join(words))
            copies += 1
    found = repeated(spark, lines)
    assert all(i % 2 for i in found)
    assert len(found) >= 0.95 * copies


def test_equal_lines_of_any_length_are_repeats(spark):
    lines = ["Menu", "a\tb\tc\td\te\tf", "今天天气很好我们一起去公园散步吧", "\r", ""]
    assert repeated(spark, lines * 2) == {5, 6, 7}


def test_similar_lines_without_spaces_are_repeats(spark):
    assert repeated(spark, ["今天天气很好我们一起去公园散步吧", "今天天气很好我们一起去公园散步了", "明天", "后天"]) == {1}


def test_very_long_lines_are_compared(spark):
    words = [f"w{i}" for i in range(20_000)]
    near = words[:100] + ["other"] + words[101:]
    assert repeated(spark, [" ".join(words), " ".join(near), " ".join(words[::-1])]) == {1}


def test_lines_around_a_common_passage_are_told_apart(spark):
    rng = random.Random(8)
    passage = [f"common{i}" for i in range(15)]
    lines = []
    for _ in range(60):
        own = [f"w{rng.randrange(10**6)}" for _ in range(10)]
        lines += [" ".join(own[:5] + passage + own[5:]), " ".join(own[:5] + passage + own[5:9] + ["other"])]
    found = repeated(spark, lines)
    assert all(i % 2 for i in found)
    assert len(found) >= 57


def crowded_lines() -> list[str]:
    rng = random.Random(9)
    passage = [f"passage{i}" for i in range(22)]
    lines = []
    for _ in range(150):  # made-up lines, two thirds of them the same, and near copies with a sixth replaced
        own = [f"w{rng.randrange(10**6)}" for _ in range(14)]
        lines.append(" ".join(own[:7] + passage + own[7:]))
        for i in rng.sample(range(14), 6):
            own[i] = f"w{rng.randrange(10**6)}"
        lines.append(" ".join(own[:7] + passage + own[7:]))
    return lines


def test_no_similar_lines_are_lost_in_a_crowd(spark):
    assert repeated(spark, crowded_lines()) == set(range(1, 300, 2))


def test_the_line_stage_keeps_one_of_each_pair_in_a_crowd(spark):
    lines = crowded_lines()
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, lines[0])], "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert kept == {1: "\n".join(lines[::2]), 2: ""}


def test_only_lines_that_may_be_similar_meet_around_a_common_passage(spark):
    rng = random.Random(10)
    passage = [chr(0x4E00 + i) for i in range(56)]
    texts = []
    for i in range(0, 60, 2):  # made-up lines of 100 words, and a copy of each with ten words replaced
        own = [chr(0x4E00 + 100 + n) for n in rng.sample(range(15_000), 44)]
        texts.append((i, i, "".join(own[:20] + passage + own[20:])))
        own[5:15] = [chr(0x4E00 + 16_000 + 10 * i + n) for n in range(10)]
        texts.append((i + 1, i + 1, "".join(own[:20] + passage + own[20:])))
    forms = spark.createDataFrame(texts, "form_id long, root long, letters string")
    pairs = {tuple(r) for r in fuzzy_lines.possible_pairs(forms, 0.8).collect()}
    assert {(i, i + 1) for i in range(0, 60, 2)} <= pairs
    assert len(pairs) < 60


def test_a_group_of_near_copies_is_not_compared_line_by_line(spark):
    base = [chr(0x4E00 + i) for i in range(100)]
    fresh = (chr(0x5000 + i) for i in range(1000))

    def changed(words, start, count):
        return words[:start] + [next(fresh) for _ in range(count)] + words[start + count:]

    outlying = changed(base, 70, 15)
    group = [base, *[changed(base, i, 1) for i in range(40)], outlying]
    alone = [changed(outlying, 85, 15), *[changed(base, 70, 30) for _ in range(10)]]  # only the first is similar, to the outlying one
    texts = [(i, 0, "".join(words)) for i, words in enumerate(group)]
    texts += [(i, i, "".join(words)) for i, words in enumerate(alone, len(group))]
    forms = spark.createDataFrame(texts, "form_id long, root long, letters string")
    links = spark.createDataFrame([(0, i) for i in range(1, len(group))], "a long, b long")
    placed = fuzzy_lines.around_centres(forms, links)
    pairs = fuzzy_lines.pairs_within_reach(fuzzy_lines.possible_pairs(forms, 0.8), placed, 0.8)
    compared = {tuple(sorted(r)) for r in pairs.collect()}
    assert (len(group) - 1, len(group)) in compared
    assert len(compared) < 20
    assert fuzzy_lines.similar(pairs, forms, 0.8).count() == 1


def test_lines_that_are_mostly_a_common_passage_do_not_all_meet(spark):
    rng = random.Random(11)
    passage = [chr(0x4E00 + i) for i in range(60)]
    texts = []
    for i in range(0, 160, 2):  # made-up lines of 80 words, and a copy of each with ten words replaced
        own = [chr(0x4E00 + 100 + n) for n in rng.sample(range(15_000), 20)]
        texts.append((i, i, "".join(own[:10] + passage + own[10:])))
        own[:10] = [chr(0x4E00 + 16_000 + 10 * i + n) for n in range(10)]
        texts.append((i + 1, i + 1, "".join(own[:10] + passage + own[10:])))
    forms = spark.createDataFrame(texts, "form_id long, root long, letters string")
    pairs = {tuple(r) for r in fuzzy_lines.possible_pairs(forms, 0.8).collect()}
    assert {(i, i + 1) for i in range(0, 160, 2)} <= pairs
    assert len(pairs) < 320


def test_lines_just_beyond_a_large_group_are_not_compared_with_all_of_it(spark):
    base = [chr(0x4E00 + i) for i in range(100)]
    fresh = (chr(0x5000 + i) for i in range(5000))

    def changed(words, start, count):
        return words[:start] + [next(fresh) for _ in range(count)] + words[start + count:]

    group = [base, *[changed(base, i, 8) for i in range(60)]]  # made-up near copies
    alone = [changed(base, 70, 24) for _ in range(30)]  # 24 words from the first of them, and similar to none
    alone.append(changed(group[60], 70, 20))  # similar to the last copy only
    texts = [(i, 0, "".join(words)) for i, words in enumerate(group)]
    texts += [(i, i, "".join(words)) for i, words in enumerate(alone, len(group))]
    forms = spark.createDataFrame(texts, "form_id long, root long, letters string")
    links = spark.createDataFrame([(0, i) for i in range(1, len(group))], "a long, b long")
    met = spark.createDataFrame([(0, i) for i in range(len(group), len(texts))], "a long, b long")
    pairs = fuzzy_lines.pairs_within_reach(met, fuzzy_lines.around_centres(forms, links), 0.8)
    assert pairs.count() < 300
    assert {frozenset(r) for r in fuzzy_lines.similar(pairs, forms, 0.8).collect()} >= {frozenset((60, 91))}
