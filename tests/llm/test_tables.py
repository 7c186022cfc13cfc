"""Mixing, sharding, near-duplicates, repeated lines and neighbours on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitlog.llm import components, fuzzy_lines, mixing, neighbours, sharding, simhash

DOCS = "doc_id long, text string, source string, size int, doc string"


def made_docs(spark, count: int = 400):
    """Documents of which a third have one source; some are NULL, empty or repeated."""
    rng = random.Random(3)
    rows = []
    for i in range(count):
        words = " ".join(rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(rng.randrange(60)))
        rows.append((i, None if i % 50 == 7 else words, rng.choice(["hot", "hot", "b", "c", "d", None]), 0, "x"))
    return spark.createDataFrame(rows + rows[:3], DOCS).repartition(5)


def test_mix_meets_its_targets(spark):
    rows = mixing.mix(made_docs(spark), (5.0, 2.0, 1.0), block_words=10, shard_words=3000).collect()
    assert len(rows) == 403
    for source in ("hot", "b", "c", "d", None):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.05)
    assert all(r["taken"] <= 2 * r["size"] for r in rows)


def test_mix_gives_a_rare_source_of_short_documents_its_share(spark):
    rows = [(i, "a " * 100, "large") for i in range(3000)] + [(3000 + i, "b " * (5 + i % 30), "rare") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = [r for r in mixing.mix(docs, (1.0, 1.0), shard_words=3000).collect() if r["source"] == "rare"]
    assert taken[0]["target"] == 2 * taken[0]["source_size"]
    assert sum(r["taken"] for r in taken) == taken[0]["target"]
    lone = mixing.mix(docs.where("doc_id IN (1, 3000)"), (1.0, 1.0)).where("source = 'rare'").first()
    assert lone["taken"] == 10


def test_mixed_documents_hold_the_words_taken(spark):
    docs = made_docs(spark).dropDuplicates(["doc_id"])
    taken = mixing.mix(docs, (3.0, 1.0)).agg(F.sum("taken")).first()[0]
    mixed = mixing.mixed_documents(docs, (3.0, 1.0))
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == taken


def test_mix_of_an_empty_table(spark):
    assert mixing.mix(made_docs(spark).where("false"), (1.0,)).count() == 0


@pytest.mark.parametrize("shards", [1, 7])
def test_shards_are_even_and_numbered(spark, shards):
    items = made_docs(spark).select("doc_id", "source", (F.length(F.coalesce("text", F.lit(""))) + 16).alias("weight"))
    items = sharding.with_place(items, "source", "place")
    near = {"weight": F.col("weight"), "source": F.col("place")}
    rows = sharding.kd_shards(items, "doc_id", "weight", near, shards).collect()
    weights, slots = [0] * shards, [[] for _ in range(shards)]
    for r in rows:
        weights[r["shard"]] += r["item"]["weight"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots) and len(rows) == 403
    assert max(weights) - min(weights) < 0.1 * sum(weights) / shards + 200


def test_shards_tell_values_with_a_common_start_apart(spark):
    rows = [(i, f"common-{'ab'[i % 2]}", 10) for i in range(200)] + [(200, None, 10)]
    items = sharding.with_place(spark.createDataFrame(rows, "doc_id long, source string, weight long"), "source", "place")
    assert {tuple(r) for r in items.select("source", "place").collect()} == {("common-a", 1), ("common-b", 2), (None, 0)}
    placed = sharding.kd_shards(items, "doc_id", "weight", {"source": F.col("place")}, 2).collect()
    assert len({(r["item"]["source"], r["shard"]) for r in placed}) <= 4
    mixed = sum(r["shard"] == 0 and r["item"]["source"] == "common-b" for r in placed)
    assert mixed <= 2 and len(placed) == 201


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(-100, 100), rng.randrange(-100, 100)) for _ in range(90)]
    root = {n: n for n in range(-100, 100)}
    for _ in range(200):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = components.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {n: root[n] for a, b in links if a != b for n in (a, b)}


@pytest.mark.parametrize("largest", [1 << 15, 2])
def test_near_duplicates_equal_all_pairs(spark, largest):
    rng = random.Random(6)
    texts = [" ".join(str(rng.randrange(1000)) for _ in range(200)) for _ in range(30)]
    varied = [f"{text} {rng.randrange(9)}" for text in texts for _ in range(4)]
    rows = [(i, t) for i, t in enumerate([None, "", *texts, *varied])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    rows = simhash.near_duplicates(docs, width=1, largest_bucket=largest).collect()
    prints = np.array([r["fingerprint"] for r in rows], np.int64).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    root = np.array([r["doc_id"] for r in rows])
    for _ in range(len(rows)):
        root = np.where(near, root[None, :], 1 << 40).min(1)
    assert [r["component_id"] for r in rows] == root.tolist()
    assert len(rows) == 152 and 20 < len(set(root)) < 100


def test_repeated_lines(spark):
    line = "the committee met on tuesday and talked about the new bridge over the river for three hours"
    texts = [
        f"A first line that is only here today.\n{line}", f"{line.upper()}\nshort line", f"{line} again", None, "", "short line",
    ]
    docs = spark.createDataFrame([(i, t, "a", 0, "x") for i, t in enumerate(texts)], DOCS)
    removed = {(r["doc_id"], r["line_no"]) for r in fuzzy_lines.repeated_lines(docs).collect()}
    assert {(1, 0), (5, 0)} <= removed <= {(1, 0), (2, 0), (5, 0)}
    kept = fuzzy_lines.without_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()}[1] == "short line"


def test_neighbours_find_nearly_all(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 16)) * rng.choice([1.0, 3.0], (400, 1))
    vectors[50:90] = vectors[49]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16), (960, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for query in range(0, 400, 20):
        scores = (vectors[query] * vectors).sum(1)
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:10]
        own = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _ in own] == list(range(1, 11))
        hits += len(set(best) & {i for _, i in own})
    assert len(found) == 200 and hits >= 180
