"""The prefix tree of conversations against dictionaries of all openings, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from hitlog.llm import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, node string"


def made_up_turns(seed, conversations=120):
    """Chat turns made up for the test: few different ones, so that many openings are shared."""
    pick = random.Random(seed)
    rows = []
    for conv_id in range(conversations):
        length = pick.choice([1, 1, 2, 3, 5, 9])
        rows += [(conv_id, i, pick.choice(["user", None]), pick.choice(["hi", "a b", "", None]), "x") for i in range(length)]
    rows += [(1000 + i, t, "user", "the same words again", "x") for i in range(300) for t in range(3)]
    rows += [(2000 + i, 0, "user", f"turn {i}", "x") for i in range(300)]  # more than 256 different first turns
    return rows


def plain_nodes(rows, others=()):
    talks = defaultdict(list)
    for conv_id, _, role, text, _ in sorted(rows, key=lambda r: r[:2]):
        talks[conv_id].append((role or "", text or ""))
    talks |= {i: [] for i in others}
    members = defaultdict(list)
    for conv_id, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    ends = {n: ",".join(str(i) for i in sorted(m) if len(talks[i]) == len(n)) for n, m in members.items()}
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n],
         hashlib.sha256(ends[n].encode()).hexdigest())
        for n, m in members.items()
    )


def found_nodes(nodes):
    return sorted(tuple(-1 if v is None else v for v in row) for row in nodes.collect())


@pytest.mark.parametrize("slice_turns", [1, 7, 100, 10**6])
def test_nodes_equal_plain_version(spark, slice_turns):
    rows = made_up_turns(slice_turns)
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    others = spark.createDataFrame([(5000,), (5001,), (None,), (3,)], "conv_id long")
    nodes = prefix_tree.prefix_nodes(turns, others, slice_turns)
    assert found_nodes(nodes) == plain_nodes(rows, [5000, 5001])


def test_null_turns_repeats_and_missing_conversations(spark):
    rows = [(1, None, "user", "a", None), (1, 2, "user", "b", None), (1, 2, "user", "b", None), (None, 1, "user", "c", None)]
    nodes = prefix_tree.prefix_nodes(spark.createDataFrame(rows, TURNS))
    assert [(r["depth"], r["n_convs"], r["saved_tokens"]) for r in nodes.orderBy("depth").collect()] == [
        (0, 1, 0), (1, 1, 0), (2, 1, 0), (3, 1, 0),
    ]
    assert prefix_tree.prefix_nodes(spark.createDataFrame([], TURNS)).count() == 0


def test_node_layouts_grow():
    root = prefix_tree.Node(b"")
    keys = [bytes([i]) + b"rest" for i in random.Random(1).sample(range(256), 256)]
    layouts = set()
    for number, key in enumerate(keys):
        root.add(key, number)
        layouts.add(type(root.children))
    assert layouts == {prefix_tree.Few, prefix_tree.Some, prefix_tree.Many}
    assert [n.path for n in root.children.ordered()] == sorted(keys)
    assert all(root.children.get(key[0]).ends == [number] for number, key in enumerate(keys))
