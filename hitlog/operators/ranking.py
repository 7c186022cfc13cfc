"""Ordered views of log rows: newest first, most recent n, and per-minute top lists.

Ordering of requests is by ``time`` descending, ties broken by the other stored
columns ascending with NULLs last, so every ordering is total and repeatable;
identical rows take consecutive positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlog.functions.numbers import is_error
from hitlog.functions.timeparse import floor_minute
from hitlog.operators.traffic import row_count
from hitlog.schema import LOG_COLUMNS
from hitlog.session import checkpoint_root

# Tie-breakers after time descending: the other stored columns, in stored order.
TIE_BREAK_COLUMNS = [c for c in LOG_COLUMNS if c != "time"]

# Bits of monotonically_increasing_id() that hold the row position in a partition.
ROW_BITS = 33


def newest_first_order() -> list[Column]:
    """Sort order of requests: time descending, then the other columns ascending, NULLs last."""
    return [F.col("time").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS
    ]


def numbered(rows: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..N in ``order`` without moving them into one task.

    A plain ``row_number()`` over an unpartitioned window sends every row to a
    single task. Here the rows are range-partitioned and sorted by ``order``
    (a distributed sort), each row gets ``monotonically_increasing_id()`` —
    partition index in the high bits, position in the low bits — and the sorted
    rows are checkpointed so every later read sees the same partitions. Per
    partition counts (one row per partition) give each partition's starting
    offset, which is joined back.
    """
    checkpoint_root(rows.sparkSession)
    sorted_rows = rows.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    frozen = sorted_rows.checkpoint(eager=True)
    located = frozen.select(
        "*",
        F.shiftright("_row_id", ROW_BITS).alias("_part"),
        F.col("_row_id").bitwiseAND((1 << ROW_BITS) - 1).alias("_pos"),
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    joined = located.join(offsets, "_part")
    position = (F.col("_start") + F.col("_pos") + F.lit(1)).alias(name)
    return joined.select(position, *rows.columns)


def newest_first(rows: DataFrame) -> DataFrame:
    """All rows numbered by :func:`newest_first_order` as ``rank`` (BIGINT), newest first.

    The numbers are sorted once more, because the join that adds them may move rows.
    """
    return numbered(rows, newest_first_order()).orderBy("rank")


def most_recent(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest rows with a 1-based INT ``rank`` (``TakeOrderedAndProject``)."""
    order = newest_first_order()
    top = rows.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *rows.columns)


def minute_window(order: list[Column]) -> Window:
    return Window.partitionBy("time_minute").orderBy(*order)


def top_urls_per_minute(rows: DataFrame, k: int) -> DataFrame:
    """For each UTC minute, its ``k`` most requested URLs with rank 1..k.

    Counts are pre-aggregated per (minute, URL); the rank filter is a
    ``row_number() <= k`` that Spark turns into a group limit before the
    shuffle, so at most ``k`` rows per minute leave each task.
    """
    counted = (
        rows.where(F.col("time").isNotNull() & F.col("url").isNotNull())
        .groupBy(floor_minute(F.col("time")).alias("time_minute"), "url")
        .agg(row_count())
    )
    rank = F.row_number().over(minute_window([F.desc("count"), F.asc("url")]))
    ranked = counted.select("time_minute", rank.alias("rank"), "url", "count")
    return ranked.where(F.col("rank") <= k)


def error_distribution_per_minute(rows: DataFrame) -> DataFrame:
    """For each UTC minute, error responses per status text and their share of that minute's errors."""
    counted = (
        rows.where(F.col("time").isNotNull() & is_error(F.col("response")))
        .groupBy(floor_minute(F.col("time")).alias("time_minute"), "response")
        .agg(row_count())
    )
    total = F.sum("count").over(Window.partitionBy("time_minute"))
    return counted.select(
        "time_minute", "response", "count", (F.col("count") / total).alias("share")
    )


def recent_per_minute(rows: DataFrame, n: int) -> DataFrame:
    """For each UTC minute, its ``n`` newest rows with rank 1..n (a group limit before the shuffle)."""
    dated = rows.where(F.col("time").isNotNull()).withColumn(
        "time_minute", floor_minute(F.col("time"))
    )
    rank = F.row_number().over(minute_window(newest_first_order()))
    ranked = dated.select("time_minute", rank.alias("rank"), *LOG_COLUMNS)
    return ranked.where(F.col("rank") <= n)
