"""Splitting a table into shards of equal weight that stay close in their metadata.

The items are points of a k-d tree. Each node is cut along its widest dimension
at the weighted median, found from histograms over all tasks, until every leaf
holds one shard's weight. A node meant for an odd number of shards is cut in
that proportion, so any number of shards works.

All steps are DataFrame operations. Items with equal metadata are told apart by
a hash of their key, so one value held by a third of all rows is still cut in
two. An empty table stays empty; NULL metadata sorts first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlog.llm.corpus import frozen
from hitlog.operators.ranking import numbered
from hitlog.session import broadcast_if_small

VALUE_BITS, HASH_BITS, DIGIT_BITS = 20, 28, 16
NUMBERED_ROWS = 100_000  # rows that one task numbers


def with_place(items: DataFrame, column: str, name: str) -> DataFrame:
    """Add where each text of ``column`` stands among its different values in alphabetical order; NULL stands first."""
    values = numbered(items.select(column).where(F.col(column).isNotNull()).distinct(), [F.col(column)], name)
    placed = items.join(broadcast_if_small(values, values.count()), column, "left")
    return placed.withColumn(name, F.coalesce(name, F.lit(0)))


def scaled(points: DataFrame, dimensions: list[str]) -> DataFrame:
    """Replace each dimension by its place between least and greatest value, then a hash of ``key``."""
    ends = points.agg(*[f(d).alias(f"{n}_{d}") for d in dimensions for n, f in (("min", F.min), ("max", F.max))]).first()
    spread = F.shiftrightunsigned(F.xxhash64("key"), 64 - HASH_BITS)
    columns = {}
    for d in dimensions:
        low, high = ends[f"min_{d}"] or 0.0, ends[f"max_{d}"] or 0.0
        place = (F.coalesce(F.col(d), F.lit(low)) - low) / ((high - low) or 1.0)
        value = F.floor(place * ((1 << VALUE_BITS) - 1)).cast("long")
        columns[d] = F.shiftleft(value, HASH_BITS).bitwiseOR(spread)
    return points.withColumns(columns)


def along(dimensions: list[str]) -> Column:
    """The coordinate that the cut of the item's node looks at."""
    return F.element_at(F.array(*dimensions), F.col("axis"))


def cuts(points: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """``(node, axis, cut)`` of every node with several shards: items below ``cut`` go left.

    The weighted median is found digit by digit: three histograms of the
    coordinate's 16-bit digits, each within the digit chosen before.
    """
    widths = [F.shiftright(F.max(d) - F.min(d), HASH_BITS) for d in dimensions]
    widest = F.array_position(F.array(*widths), F.greatest(*widths, F.lit(0))).cast("int")
    left = F.floor(F.col("leaves") / 2) / F.col("leaves")
    state = (
        points.where("leaves > 1")
        .groupBy("node", "leaves")
        .agg(F.sum("weight").alias("total"), widest.alias("axis"))
        .select("node", "axis", (F.col("total") * left).alias("want"), F.lit(0).cast("long").alias("cut"), F.lit(0).cast("long").alias("below"))
    )
    own = ["node", "axis", "want", "cut"]
    by_digit = Window.partitionBy("node").orderBy("digit")
    for shift in range(VALUE_BITS + HASH_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        place = F.shiftright(along(dimensions), shift)
        histogram = (
            points.where("leaves > 1").join(broadcast_if_small(state, shards), "node")
            .where(F.shiftright(place, DIGIT_BITS) == F.col("cut"))
            .groupBy(*own, "below", place.alias("digit"))
            .agg(F.sum("weight").alias("here"))
        )
        up_to = F.col("below") + F.sum("here").over(by_digit)
        state = (
            histogram.withColumn("up_to", up_to)
            .where((F.col("up_to") >= F.col("want")) & (F.col("up_to") - F.col("here") < F.col("want")))
            .select("node", "axis", "want", F.col("digit").alias("cut"), (F.col("up_to") - F.col("here")).alias("below"), "up_to")
        )
    closer = (F.col("up_to") - F.col("want") < F.col("want") - F.col("below")).cast("long")
    return state.select("node", "axis", (F.col("cut") + closer).alias("cut"))


def kd_shards(items: DataFrame, key: str, weight: str, dimensions: dict[str, Column], shards: int) -> DataFrame:
    """``items`` as one struct column ``item``, with ``shard`` from 0 and gapless ``slot`` in it.

    ``weight`` names a positive whole-number column; ``dimensions`` are numeric
    expressions over ``items``.
    """
    names = [f"dimension_{i}" for i in range(len(dimensions))]
    points = frozen(
        items.select(
            F.struct("*").alias("item"), F.col(key).alias("key"), F.col(weight).alias("weight"),
            *[column.cast("double").alias(n) for n, column in zip(names, dimensions.values())],
        )
    )
    # A node is named by its first shard.
    tree = scaled(points, names).withColumn("node", F.lit(0)).withColumn("leaves", F.lit(shards))
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        cut = broadcast_if_small(cuts(tree, names, shards), shards)
        left = F.floor(F.col("leaves") / 2).cast("int")
        goes_right = F.col("cut").isNotNull() & (along(names) >= F.col("cut"))
        tree = frozen(
            tree.join(cut, "node", "left").select(
                "item", "key", "weight", *names,
                F.when(goes_right, F.col("node") + left).otherwise(F.col("node")).alias("node"),
                F.when(F.col("cut").isNull(), F.col("leaves")).when(goes_right, F.col("leaves") - left).otherwise(left).alias("leaves"),
            )
        )
    return numbered_within(tree.select("item", "key", F.col("node").alias("shard")))


def numbered_within(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 as ``slot``, in parts that one task can hold."""
    parts = rows.count() // NUMBERED_ROWS + 1
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first")
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key"))
    return (
        dealt.withColumn("within", within)
        .join(firsts, ["shard", "part"])
        .select("item", "shard", (F.col("first") + F.col("within") - 1).alias("slot"))
    )
