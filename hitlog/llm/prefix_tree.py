"""A prefix tree over conversations: which openings they share, and what sharing them saves.

Every turn gets a 16-byte id, the start of a digest of its role and text, so a
conversation is a byte string that sorts like its turns. Conversations are
sorted over the cluster. Each task reads its part in slices and puts each slice
into an adaptive radix tree: nodes hold a compressed path and a child table that
grows with its number of children. Only depths that end a turn become nodes of
the result; branches inside an id do not.

Slices are cut anywhere, so a very common opening is spread over many tasks. Only
openings of a slice's first and last conversation can go on in a neighbouring
slice. These come out as partial rows that can be added up, one per slice, and
are merged afterwards.

A NULL role or text counts as empty, and turns of equal number come in a fixed
order. Rows without a conversation are left out. Repeated turn rows are further
turns. No conversations give no rows, not even a root. A conversation's turn ids
have to fit into memory (24 bytes a turn); its texts need not.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlog.llm.corpus import frozen, stored, word_count
from hitlog.session import broadcast_if_small

TURN_BYTES = 16
SLICE_TURNS = 200_000  # turns that one tree holds, unless a single conversation has more

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
# `node` and `parent` name openings that go on in other slices; other rows are final.
PARTS = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, "
    + ", ".join(f"{c} long" for c in SUMS)
    + ", first_end long, ends string, ends_sha256 string"
)
COLUMNS = [c.split(" ")[0] for c in PARTS.split(", ")]


class Few:
    """Up to 16 children: their first bytes in order, and the children beside them."""

    most = 16

    def __init__(self) -> None:
        self.firsts, self.nodes = bytearray(), []

    def get(self, first: int) -> Node | None:
        at = self.firsts.find(first)
        return self.nodes[at] if at >= 0 else None

    def put(self, first: int, node: Node) -> None:
        at = bisect.bisect_left(self.firsts, first)
        known = self.firsts[at : at + 1] == bytes([first])
        self.firsts[at : at + known] = bytes([first])
        self.nodes[at : at + known] = [node]

    def ordered(self) -> list[Node]:
        return self.nodes


class Some(Few):
    """Up to 48 children: a table of 256 places that point into a list."""

    most = 48

    def __init__(self) -> None:
        self.places, self.nodes = bytearray(256), []

    def get(self, first: int) -> Node | None:
        place = self.places[first]
        return self.nodes[place - 1] if place else None

    def put(self, first: int, node: Node) -> None:
        if place := self.places[first]:
            self.nodes[place - 1] = node
        else:
            self.nodes.append(node)
            self.places[first] = len(self.nodes)

    def ordered(self) -> list[Node]:
        return [self.nodes[place - 1] for place in self.places if place]


class Many(Few):
    """Up to 256 children, each at its first byte."""

    most = 256

    def __init__(self) -> None:
        self.nodes = [None] * 256

    def get(self, first: int) -> Node | None:
        return self.nodes[first]

    def put(self, first: int, node: Node) -> None:
        self.nodes[first] = node

    def ordered(self) -> list[Node]:
        return [n for n in self.nodes if n]


class Node:
    """A compressed path, the conversations that end behind it, and the children after it."""

    __slots__ = ("path", "ends", "children")

    def __init__(self, path: bytes) -> None:
        self.path, self.ends, self.children = path, [], None

    def put(self, node: Node) -> None:
        """Add a child, or replace the one with the same first byte."""
        first = node.path[0]
        if self.children is None:
            self.children = Few()
        elif len(self.children.nodes) == self.children.most and not self.children.get(first):
            larger = Some() if self.children.most == Few.most else Many()
            for child in self.children.ordered():
                larger.put(child.path[0], child)
            self.children = larger
        self.children.put(first, node)

    def add(self, key: bytes, number: int) -> None:
        """Add conversation ``number`` with turn ids ``key`` below this node."""
        above, node, at = None, self, 0
        while True:
            if not key.startswith(node.path, at):
                same = shared(node.path, key[at : at + len(node.path)])
                upper = Node(node.path[:same])
                node.path = node.path[same:]
                upper.put(node)
                above.put(upper)
                node = upper
            at += len(node.path)
            if at == len(key):
                node.ends.append(number)
                return
            above, node = node, node.children and node.children.get(key[at])
            if node is None:
                leaf = Node(key[at:])
                leaf.ends.append(number)
                above.put(leaf)
                return


def shared(a: bytes, b: bytes) -> int:
    """Length of the common start of two byte strings."""
    both = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, both) != np.frombuffer(b, np.uint8, both))
    return int(differ[0]) if len(differ) else both


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two conversations share at their start, -1 if there is only one."""
    return -1 if a is None or b is None else shared(a, b) // TURN_BYTES


class Slice:
    """The tree of one slice of sorted conversations, between the keys ``before`` and ``after`` it."""

    def __init__(self, rows: list[tuple], before: int, after: int) -> None:
        self.rows, self.before, self.after = rows, before, after
        self.root = Node(b"")
        for number, (key, _, _) in enumerate(rows):
            self.root.add(key, number)

    def nodes(self) -> Iterator[tuple]:
        """The result rows of the tree, children before their parents."""
        found: dict[int, tuple] = {}
        stack = [(self.root, 0, False)]
        while stack:
            node, start, ready = stack.pop()
            children = node.children.ordered() if node.children else []
            end = start + len(node.path)
            if not ready:
                stack.append((node, start, True))
                stack.extend((child, end, False) for child in children)
                continue
            yield from self.close(node, start, end, [found.pop(id(child)) for child in children], found)
        yield from (row for row, _ in found.pop(id(self.root))[-1])

    def close(self, node: Node, start: int, end: int, below: list[tuple], found: dict) -> Iterator[tuple]:
        """Turn one tree node into rows for the turns that end on its path.

        ``found`` gets what the node above needs: the first and last
        conversation, their number and smallest id, leaves and tokens so far, how
        many of the topmost rows are new, and these rows, which wait for their
        parent.
        """
        ends = node.ends
        numbers = [ends[0], ends[-1]] if ends else []
        first = min([*numbers[:1], *(b[0] for b in below)])
        last = max([*numbers[1:], *(b[1] for b in below)])
        count = len(ends) + sum(b[2] for b in below)
        least = min([*(self.rows[i][1] for i in ends), *(b[3] for b in below)])
        leaves, saved, new = (sum(b[k] for b in below) for k in (4, 5, 6))
        waiting = list(chain.from_iterable(b[7] for b in below))
        key, words = self.rows[first][0], self.rows[first][2]
        top = -1 if node is self.root else start // TURN_BYTES
        for depth in range(end // TURN_BYTES, top, -1):
            earlier = first == 0 and depth <= self.before
            later = last == len(self.rows) - 1 and depth <= self.after
            name = hashlib.sha256(key[: depth * TURN_BYTES]).digest() if earlier or later or depth == 0 else None
            for row, is_open in waiting:
                yield (row[0], name, *row[2:4], None if name else least, *row[5:])
            leaves += not waiting and not later
            if depth:
                saved += (count - (not earlier)) * int(words[depth - 1])
            here = [self.rows[i][1] for i in ends] if depth * TURN_BYTES == end else []
            spelt = ",".join(map(str, here))
            digest = None if name else hashlib.sha256(spelt.encode()).hexdigest()
            row = (name, None, least, depth, None, count, new, leaves, saved, here[0] if here else None, spelt if name else None, digest)
            waiting, new = [(row, bool(name))], int(not earlier)
        found[id(node)] = (first, last, count, least, leaves, saved, new, waiting)


def slices(batches: Iterator[pd.DataFrame], most: int) -> Iterator[tuple[int, list[tuple], bytes | None]]:
    """Sorted conversations in lists of about ``most`` turns: ``(task, rows, the next key)``."""
    held, turns, task = [], 0, 0
    for batch in batches:
        for task, *row in zip(batch["task"], batch["key"], batch["conv_id"], batch["words"]):
            if held and turns + len(row[2]) > most:
                yield task, held, row[0]
                held, turns = [], 0
            held.append(tuple(row))
            turns += len(row[2])
    if held:
        yield task, held, None


def grow(borders: dict[int, tuple[int, int]], most: int) -> Callable:
    """For ``mapInPandas``: the rows of all slices of a task; ``borders`` tells what its ends share with others."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for task, rows, after in slices(batches, most):
            first = borders[task][0] if before is None else shared_turns(before, rows[0][0])
            last = borders[task][1] if after is None else shared_turns(rows[-1][0], after)
            before = rows[-1][0]
            yield pd.DataFrame(Slice(rows, first, last).nodes(), columns=COLUMNS).astype(
                {c: "Int64" for c in ("parent_conv_id", "first_end")}
            )

    return run


def add_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the partial rows of each opening, which follow each other in the order of their ends."""

    def done(row: dict, digest: hashlib._Hash) -> dict:
        return row | {"ends_sha256": digest.hexdigest(), "ends": None}

    row, digest = None, None
    for batch in batches:
        out = []
        for part in batch.to_dict("records"):
            if row is None or part["node"] != row["node"]:
                if row:
                    out.append(done(row, digest))
                row, digest, ended = part, hashlib.sha256(), False
            else:
                row |= {c: row[c] + part[c] for c in SUMS}
                row["conv_id"] = min(row["conv_id"], part["conv_id"])
                row["parent"] = row["parent"] or part["parent"]
            if part["ends"]:
                digest.update((b"," if ended else b"") + part["ends"].encode())
                ended = True
        yield pd.DataFrame(out, columns=COLUMNS).astype({c: "Int64" for c in ("parent_conv_id", "first_end")})
    if row:
        yield pd.DataFrame([done(row, digest)], columns=COLUMNS).astype({c: "Int64" for c in ("parent_conv_id", "first_end")})


def turn_keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``(conv_id, key, words)``: the turn ids of each conversation end to end, and the words of each turn."""
    role, text = (F.coalesce(F.col(c).cast("binary"), F.lit(b"")) for c in ("role", "text"))
    size = F.octet_length(role).cast("string").cast("binary")
    digest = F.unhex(F.left(F.sha2(F.concat(size, F.lit(b":"), role, text), 256), F.lit(2 * TURN_BYTES)))
    turn = F.struct("turn", digest.alias("id"), word_count().alias("words"))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", turn.alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL"), allowMissingColumns=True)
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    key = F.unhex(F.array_join(F.transform("entries", lambda t: F.hex(t["id"])), ""))
    return listed.select("conv_id", key.alias("key"), F.col("entries.words").alias("words"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, slice_turns: int = SLICE_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns(conv_id, turn, role, text)``.

    ``conversations(conv_id)`` may name further ones without turns. ``conv_id``
    is an opening's smallest member and ``depth`` its turns. ``n_leaves`` and
    ``saved_tokens`` add up all openings that go on from it: those that none
    continues, and the words that need not be read again because openings are
    shared. ``ends_sha256`` is a digest of the conversations that end there.
    """
    keyed = turn_keys(turns, conversations)
    ordered = keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    ordered = frozen(ordered.withColumn("task", F.spark_partition_id()))
    ends = ordered.groupBy("task").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    near = Window.orderBy("task")  # one row per task
    ends = ends.select("task", "first", "last", F.lag("last").over(near).alias("before"), F.lead("first").over(near).alias("after"))
    borders = {
        r["task"]: (shared_turns(r["before"], r["first"]), shared_turns(r["last"], r["after"]))
        for r in ends.toLocalIterator()
    }
    parts = stored(ordered.mapInPandas(grow(borders, slice_turns), PARTS), "openings")
    split = parts.where("node IS NOT NULL").repartition("node").sortWithinPartitions("node", "first_end")
    merged = stored(split.mapInPandas(add_parts, PARTS), "shared-openings")
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    rows = parts.where("node IS NULL").unionByName(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = rows.where("parent IS NOT NULL").drop("parent_conv_id")
    below = below.join(broadcast_if_small(parents, merged.count()), "parent")
    return rows.where("parent IS NULL").select(*columns).unionByName(below.select(*columns))
