"""Approximate nearest neighbours by cross-polytope hashing.

A vector is rotated at random (three rounds of sign flips and a fast Hadamard
transform) and falls into the cell of the nearest signed axis. Each table has a
rotation of its own. A query looks into the ``probes`` cells nearest to it in
every table and every band of vector lengths, and candidates are ranked by
their exact inner product.

Vectors that are NULL, zero, or hold NULL or non-finite components take no
part. Equal vectors are compared once, with their smallest ids. Ties go to the
smaller id. A query that found too few candidates is compared with all others
of its dimension. Cells and their queries are split so that no task grows with
the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlog.llm.corpus import frozen

TABLES = 2
PROBES = 64
SEED = 29
BANDS_PER_DOUBLING = 4  # of vector length
CELL_ROWS = 4096  # candidates, and queries, that one task compares
COMPARED_AT_ONCE = 512


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation number ``table``, after padding to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    rows = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    signs = np.random.default_rng([SEED, table, size]).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        rows, width = rows * flip, 1
        while width < size:
            pairs = rows.reshape(len(rows), -1, 2, width)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            rows, width = rows.reshape(len(rows), size), 2 * width
    return rows


def nearest_cells(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each rotated vector, nearest first."""
    turned = rotate(vectors, table)
    signed = np.concatenate([-turned, turned], axis=1)
    if count == 1:
        return signed.argmin(1)[:, None]
    return np.argsort(signed, axis=1, kind="stable")[:, :count]


def in_cells(points: DataFrame, tables: int, count: int) -> DataFrame:
    """``points`` repeated for each table and each of its ``count`` nearest cells, as ``(table, axis)``."""

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, rows in frame.groupby(frame["vector"].map(len)):
                vectors = np.stack(rows["vector"].to_numpy())
                for table in range(tables):
                    cells = nearest_cells(vectors, table, count)
                    repeated = rows.loc[rows.index.repeat(cells.shape[1])]
                    yield repeated.assign(table=table, axis=cells.ravel())

    return points.mapInPandas(place, "point long, band int, vector array<double>, table int, axis int")


def compare(queries: pd.DataFrame, candidates: pd.DataFrame, most: int) -> Iterator[pd.DataFrame]:
    """The ``most`` candidates with the largest inner product for each query."""
    found = np.stack(candidates["vector"].to_numpy())
    points = candidates["point"].to_numpy()
    for at in range(0, len(queries), COMPARED_AT_ONCE):
        part = queries.iloc[at : at + COMPARED_AT_ONCE]
        asked = np.stack(part["vector"].to_numpy())
        scores = asked @ found.T
        best = np.argpartition(-scores, min(most, len(found)) - 1, axis=1)[:, :most]
        row = np.repeat(np.arange(len(part)), best.shape[1])
        # Summed anew in a fixed order, so that a pair has the same score wherever it is met.
        exact = (asked[row] * found[best.ravel()]).sum(1)
        yield pd.DataFrame({"asked": part["point"].to_numpy()[row], "found": points[best.ravel()], "score": exact})


def search(asked: DataFrame, candidates: DataFrame, tables: int, probes: int, most: int) -> DataFrame:
    """``(asked, found, score)`` for vectors that share a probed cell."""
    # Their number is limited by the range of floating-point exponents.
    bands = [r["band"] for r in candidates.select("band").distinct().collect()]
    everywhere = asked.withColumn("band", F.lit(0))
    place = F.xxhash64(F.size("vector"), "band", "table", "axis").alias("cell")
    left = in_cells(candidates, tables, 1).select(place, "point", "vector")
    right = in_cells(everywhere, tables, probes).withColumn(
        "band", F.explode(F.array(*map(F.lit, bands)).cast("array<int>"))
    ).select(place, "point", "vector")
    left, right = frozen(left), frozen(right)
    parts = (
        left.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias("slices"))
        .join(right.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias("chunks")), "cell")
    )
    own_slice = F.pmod(F.xxhash64("point"), F.col("slices")).cast("int").alias("slice")
    own_chunk = F.pmod(F.xxhash64("point"), F.col("chunks")).cast("int").alias("chunk")
    left = left.join(parts, "cell").select(
        "cell", own_slice, F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), "point", "vector"
    )
    right = right.join(parts, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), own_chunk, "point", "vector"
    )

    def match(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or found.empty:
            return pd.DataFrame({"asked": [], "found": [], "score": []})
        return pd.concat(compare(queries, found, most), ignore_index=True)

    key = ("cell", "slice", "chunk")
    pairs = right.groupBy(*key).cogroup(left.groupBy(*key)).applyInPandas(match, "asked long, found long, score double")
    return pairs.groupBy("asked", "found").agg(F.max("score").alias("score"))


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    tables: int = TABLES,
    probes: int = PROBES,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other vectors found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    usable = (
        vectors.select("vec_id", is_query.alias("is_query"), vector.alias("vector"))
        .where(F.col("vector").isNotNull() & finite)
        .withColumn("squares", length)
        .where("squares > 0")
        .select(
            "vec_id", "is_query", "vector", F.xxhash64("vector").alias("point"),
            F.floor(F.log2("squares") / 2 * BANDS_PER_DOUBLING + 0.5).cast("int").alias("band"),
        )
    )
    usable = frozen(usable)
    place = F.row_number().over(Window.partitionBy("point").orderBy("vec_id"))
    known = frozen(
        usable.withColumn("place", place).where(F.col("place") <= k + 1)
        .groupBy("point").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"), F.first("band").alias("band"), F.first("vector").alias("vector"))
    )
    candidates = known.select("point", "band", "vector")
    asked = frozen(
        usable.where("is_query").groupBy("point").agg(F.first("band").alias("band"), F.first("vector").alias("vector"))
    )

    def ranked(pairs: DataFrame) -> DataFrame:
        """The first ``k + 1`` ids for each vector asked for: one of them may be the query itself."""
        ids = pairs.join(known.select(F.col("point").alias("found"), "ids"), "found")
        order = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
        each = ids.select("asked", "score", F.explode("ids").alias("vec_id"))
        return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1).drop("rank")

    first = frozen(ranked(search(asked, candidates, tables, probes, k + 1)))
    full = first.groupBy("asked").count().where(F.col("count") > k)
    short = asked.join(full, asked["point"] == full["asked"], "left_anti")
    axes = 2 << 20  # more than any vector has, so that every cell is probed
    rest = ranked(search(frozen(short), candidates, 1, axes, k + 1))
    results = first.join(full.select("asked"), "asked").unionByName(rest)
    queries = usable.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("point").alias("asked")).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        queries.join(results, "asked").where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
