"""Traffic aggregates over log rows: counts per minute, method, URL and status, and latency.

Every aggregate is a hash aggregate with a partial step before the shuffle, so
a hot key (one monitoring host, one health URL) is pre-counted inside each task
and never concentrates raw rows in one place. Each drops rows whose grouping
key is NULL. Text keys compare exactly: ``GET``, ``get`` and ``GET `` differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlog.functions.numbers import is_error
from hitlog.functions.timeparse import floor_minute
from hitlog.session import checkpoint_root

def interval(text: str) -> Column:
    """An interval literal such as ``1 MINUTE``."""
    return F.expr(f"INTERVAL {text}")


def row_count() -> Column:
    """COUNT(*) as a BIGINT named ``count``."""
    return F.count(F.lit(1)).alias("count")


def requests_by_minute_method(rows: DataFrame) -> DataFrame:
    """Requests per UTC minute (floor of ``time``) and method; absent pairs get no row."""
    keyed = rows.where(F.col("time").isNotNull() & F.col("method").isNotNull())
    return keyed.groupBy(floor_minute(F.col("time")).alias("time_minute"), "method").agg(
        row_count()
    )


def counts_by(rows: DataFrame, key: str) -> DataFrame:
    """Rows per non-NULL value of ``key``, largest count first, ties by key ascending."""
    counted = rows.where(F.col(key).isNotNull()).groupBy(key).agg(row_count())
    return counted.orderBy(F.desc("count"), F.asc(key))


def method_counts(rows: DataFrame) -> DataFrame:
    """Requests per HTTP method, largest first."""
    return counts_by(rows, "method")


def url_counts(rows: DataFrame) -> DataFrame:
    """Requests per exact URL text, largest first (no decoding, case folding or trimming)."""
    return counts_by(rows, "url")


def top_urls(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` most requested URLs with their 1-based ``rank``; ties broken by URL.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``: each
    task keeps its own top ``k`` and only those reach the final merge. The rank
    is numbered afterwards over at most ``k`` rows.
    """
    counted = rows.where(F.col("url").isNotNull()).groupBy("url").agg(row_count())
    top = counted.orderBy(F.desc("count"), F.asc("url")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("url")))
    return top.select(rank.alias("rank"), "url", "count")


def error_distribution(rows: DataFrame) -> DataFrame:
    """Error responses per status text with each one's ``share`` of all errors.

    The share is computed over the aggregated rows (one per distinct status
    text), never over raw requests. Largest count first.
    """
    counted = rows.where(is_error(F.col("response"))).groupBy("response").agg(row_count())
    total = F.sum("count").over(Window.partitionBy())
    shares = counted.select("response", "count", (F.col("count") / total).alias("share"))
    return shares.orderBy(F.desc("count"), F.asc("response"))


def minute_spine(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Every minute from ``lo`` to ``hi`` inclusive, as ``time_minute``.

    Days are exploded first and spread over tasks, then each day's minutes, so
    a stray timestamp far from the rest never builds one huge array in one task.
    Empty bounds (NULL) give no rows.
    """
    days = bounds.select(
        F.explode(
            F.sequence(F.date_trunc("day", F.col(lo)), F.date_trunc("day", F.col(hi)), interval("1 DAY"))
        ).alias("day"),
        F.col(lo),
        F.col(hi),
    )
    day_end = F.col("day") + interval("1 DAY") - interval("1 MINUTE")
    return days.repartition("day").select(
        F.explode(
            F.sequence(F.greatest("day", F.col(lo)), F.least(day_end, F.col(hi)), interval("1 MINUTE"))
        ).alias("time_minute")
    )


def latency_per_minute(rows: DataFrame) -> DataFrame:
    """Mean latency per UTC minute, with a row for every minute from first to last.

    ``avg_latency`` skips NULL latencies and is NULL for a minute with no rows
    or only NULL latencies. Rows without a time are dropped; empty input gives
    no rows. The per-minute aggregate (one row per minute) is checkpointed and
    feeds both the spine's bounds and the join, so the input is scanned once.
    """
    per_minute = (
        rows.where(F.col("time").isNotNull())
        .groupBy(floor_minute(F.col("time")).alias("time_minute"))
        .agg(F.avg("latency").alias("avg_latency"))
    )
    checkpoint_root(rows.sparkSession)
    per_minute = per_minute.checkpoint(eager=True)
    bounds = per_minute.agg(F.min("time_minute").alias("lo"), F.max("time_minute").alias("hi"))
    filled = minute_spine(bounds).join(per_minute, "time_minute", "left")
    return filled.select("time_minute", "avg_latency")


def latency_points(rows: DataFrame) -> DataFrame:
    """One ``(time, latency)`` point per request with a time, by time ascending."""
    points = rows.where(F.col("time").isNotNull()).select("time", "latency")
    return points.orderBy("time")
