"""Per-minute summaries kept as sums, so that further deliveries can be added to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlog.functions.numbers import is_error
from hitlog.functions.timeparse import floor_minute

SUMS = ["requests", "errors", "latency_sum", "latency_count"]
SUMS_SCHEMA = T.StructType(
    [T.StructField("time_minute", T.TimestampType()), *[T.StructField(c, T.LongType()) for c in SUMS]]
)


def minute_sums(rows: DataFrame) -> DataFrame:
    """Requests, errors and latency sums per UTC minute; rows without a time are left out."""
    dated = rows.where(F.col("time").isNotNull())
    return dated.groupBy(floor_minute(F.col("time")).alias("time_minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(is_error(F.col("response")), True)).alias("errors"),
        F.sum(F.col("latency").cast("long")).alias("latency_sum"),
        F.count("latency").alias("latency_count"),
    )


def summarised(sums: DataFrame) -> DataFrame:
    """One row per minute from the sums of all deliveries; the mean latency is NULL where none is known."""
    total = sums.groupBy("time_minute").agg(*[F.sum(c).alias(c) for c in SUMS])
    mean = F.when(F.col("latency_count") > 0, F.col("latency_sum") / F.col("latency_count"))
    return total.select("time_minute", "requests", "errors", mean.alias("avg_latency"))
