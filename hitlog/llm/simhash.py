"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint has a bit set when over half of the text's word shingles have it
set in their hash. Documents within ``max_distance`` differing bits are linked,
and linked documents form groups.

Candidates come from the pigeonring rule: lay four 16-bit segments in a ring. If
two fingerprints differ in at most 3 bits, then from some segment on, the first
1, 2, 3 and 4 segments together differ in at most 0, 1, 2 and 3 bits. So that
segment is equal and the next one differs in at most one bit, which leaves one
of its halves equal; both make the join key. Longer chains are checked next,
and the whole distance last.

Texts without words have fingerprint 0 and are compared like any other. Equal
fingerprints are compared once, whatever number of documents have them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.llm.components import smallest_reachable
from hitlog.llm.corpus import frozen, text_bytes, whole_groups

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SEGMENTS, SEGMENT_BITS = 4, 16
HASHED_AT_ONCE = 1 << 16
LARGEST_BUCKET = 1 << 15  # fingerprints that are compared with one another in one task


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased words of one UTF-8 text, as an unsigned number."""
    words = text.lower().split()  # of bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    ends = ends[width - 1 :] or ends[-1:]
    set_bits, hashing = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), HASHED_AT_ONCE):
        part = zip(starts[at : at + HASHED_AT_ONCE], ends[at : at + HASHED_AT_ONCE])
        hashes = np.array([hashing(joined[s : e - 1], HASH_SEED) for s, e in part], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)``, the fingerprint as a signed 64-bit number."""

    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", F.pandas_udf(compute, "long")(text_bytes()).alias("fingerprint"))


def segment(values: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Segment ``number`` (taken around the ring) of each value."""
    return (values >> (number % SEGMENTS * SEGMENT_BITS).astype(np.uint64)) & np.uint64((1 << SEGMENT_BITS) - 1)


def ring_keys(prints: DataFrame) -> DataFrame:
    """``(bucket, first, fingerprint)``: for each start segment, two keys of 24 bits."""

    def part(low: int, bits: int):
        return F.shiftrightunsigned("fingerprint", low % 64).bitwiseAND((1 << bits) - 1)

    keys = []
    for first, half in itertools.product(range(SEGMENTS), range(2)):
        low = first * SEGMENT_BITS
        next_half = part(low + SEGMENT_BITS + half * SEGMENT_BITS // 2, SEGMENT_BITS // 2)
        bucket = part(low, SEGMENT_BITS) * 256 + next_half + ((2 * first + half) << 24)
        keys.append(F.struct(bucket.alias("bucket"), F.lit(first).alias("first")))
    return prints.select(F.inline(F.array(*keys)), "fingerprint")


def near_links(rows: pd.DataFrame, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints of each bucket, without the redundant ones.

    ``rows`` is sorted by bucket. Each row is compared with the next one of its
    bucket, then the next but one, and so on; a pair that is already connected
    gives no further link.
    """
    bucket, first = rows["bucket"].to_numpy(), rows["first"].to_numpy()
    value = rows["fingerprint"].to_numpy().view(np.uint64)
    root, links = np.arange(len(rows)), []
    left = np.arange(len(rows) - 1)
    for step in range(1, len(rows)):
        left = left[left + step < len(rows)]
        left = left[bucket[left] == bucket[left + step]]
        if not len(left):
            break
        near = left
        if first[0] >= 0:
            budget = np.zeros(len(near), np.int64)
            for length in range(1, SEGMENTS):
                differing = segment(value[near], first[near] + length) ^ segment(value[near + step], first[near] + length)
                budget = budget + np.bitwise_count(differing)
                stays = budget <= (length + 1) * max_distance // SEGMENTS
                near, budget = near[stays], budget[stays]
        near = near[np.bitwise_count(value[near] ^ value[near + step]) <= max_distance]
        near = near[root[near] != root[near + step]]
        for i in near.tolist():
            a, b = i, i + step
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + step))
        if len(near):
            while (flat := root[root]).tolist() != root.tolist():
                root = flat
    ends = np.array(links, np.int64).reshape(-1, 2)
    return value[ends[:, 0]].view(np.int64), value[ends[:, 1]].view(np.int64)


def linked_in_buckets(keys: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` between near fingerprints that share a bucket."""

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(frames, "bucket"):
            a, b = near_links(rows, max_distance)
            yield pd.DataFrame({"a": a, "b": b})

    return keys.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(link, "a long, b long")


def masked_keys(prints: DataFrame) -> DataFrame:
    """Keys for very large buckets: 13 of 16 four-bit groups equal, in all 560 choices.

    Any two fingerprints within 3 bits share one, and no bucket can hold more
    than 4,096 different fingerprints.
    """
    masks = [sum(15 << 4 * i for i in three) for three in itertools.combinations(range(16), 3)]
    signed = np.array([~m & (1 << 64) - 1 for m in masks], np.uint64).view(np.int64).tolist()
    chosen = prints.select(F.posexplode(F.array(*map(F.lit, signed))).alias("mask", "kept_bits"), "fingerprint")
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("kept_bits")))
    return chosen.select(bucket.alias("bucket"), F.lit(-1).alias("first"), "fingerprint")


def near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    largest_bucket: int = LARGEST_BUCKET,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: the smallest ``doc_id`` of each document's group.

    ``max_distance`` may be at most 3, which the segments are laid out for.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")
    marked = frozen(fingerprints(docs, width))
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    keys = frozen(ring_keys(prints))
    sizes = keys.groupBy("bucket").count().where("count > 1")
    shared = keys.join(sizes, "bucket")
    links = linked_in_buckets(shared.where(F.col("count") <= largest_bucket).drop("count"), max_distance)
    crowded = shared.where(F.col("count") > largest_bucket).select("fingerprint").distinct()
    links = links.unionByName(linked_in_buckets(masked_keys(crowded), max_distance))
    roots = smallest_reachable(links).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    members = grouped.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the near-duplicates of documents with a smaller ``doc_id``, and without repeated rows."""
    firsts = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
