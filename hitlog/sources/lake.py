"""Date- and hour-partitioned Parquet folders: the log table, the lake and the raw archive.

Layout: ``<root>/log_date=YYYY-MM-DD/log_hour=H/load=NAME/part-*.parquet``, UTC
date and hour of the event time; rows without a time land in the NULL partition
(``__HIVE_DEFAULT_PARTITION__``). The minute key stays an ordinary column: a
folder per minute would mean over half a million folders a year.

``load`` names the delivery that a row came with. A write replaces only the
partitions of its own load (dynamic partition overwrite), so rerunning it leaves
one copy of each row, and further deliveries add to the hours they share. The
caller names each load: two writes under one name are versions of the same rows.
Small deliveries of a stream may have been merged since (:mod:`hitlog.sources.folds`);
readers see each row once. Range reads add predicates on the partition columns so
that only the partitions a range overlaps are read.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlog.functions.timeparse import as_utc, utc_date, utc_hour
from hitlog.operators.filters import time_range
from hitlog.schema import BUCKET_FORMAT, LAKE_SCHEMA, PARTITION_COLUMNS
from hitlog.sources.folds import LOAD_COLUMN, LOAD_FIELD, listed_folds, visible


def with_partitions(rows: DataFrame, ts: str = "time", names: list[str] = PARTITION_COLUMNS) -> DataFrame:
    """Add the UTC date and hour of ``ts`` as partition columns (NULL when ``ts`` is NULL)."""
    date_name, hour_name = names
    return rows.withColumn(date_name, utc_date(F.col(ts))).withColumn(hour_name, utc_hour(F.col(ts)))


def write_partitioned(rows: DataFrame, path: str, load: str, names: list[str] = PARTITION_COLUMNS) -> None:
    """Add one delivery to a folder partitioned by ``names``, replacing an earlier write of the same one.

    ``load`` names the delivery, the last partition column. Hours that an earlier
    write of the same delivery had and this one has not keep their old rows.

    Rows are rebalanced by the partition columns before the write. Without it
    every task writes one file per hour its rows touch, and late or
    clock-skewed records touch many hours, so files multiply with the task
    count. With it, adaptive execution merges small hours into one task and
    splits a large or hot hour over several, each task writing about the
    advisory partition size.
    """
    (
        rows.withColumn(LOAD_COLUMN, F.lit(load))
        .hint("rebalance", *names)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*names, LOAD_COLUMN)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema=LAKE_SCHEMA) -> DataFrame:
    """Read a partitioned folder with its declared schema (partition columns included)."""
    stored = T.StructType([*(f for f in schema.fields if f.name != LOAD_COLUMN), LOAD_FIELD])
    return spark.read.schema(stored).parquet(path).where(visible(listed_folds(spark, path))).drop(LOAD_COLUMN)


def archive_rows(rows: DataFrame, path: str, load: str) -> None:
    """Add log rows to a lake folder partitioned by UTC date and hour of ``time``."""
    write_partitioned(with_partitions(rows), path, load)


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a lake folder: the ten log columns plus ``log_date`` and ``log_hour``."""
    return read_partitioned(spark, path, LAKE_SCHEMA)


def hour_partitions(start: datetime | str, end: datetime | str) -> Column:
    """Predicate on ``log_date``/``log_hour`` selecting the hours that ``[start, end)`` overlaps.

    Catalyst cannot derive partition values from a predicate on ``time``, so
    this is what lets the scan skip partitions (``PartitionFilters``).
    """
    first = as_utc(start)
    last = as_utc(end) - timedelta(microseconds=1)
    date, hour = F.col("log_date"), F.col("log_hour")
    d0, h0, d1, h1 = first.date(), first.hour, last.date(), last.hour
    if last < first:
        return F.lit(False)
    if d0 == d1:
        return (date == F.lit(d0)) & hour.between(h0, h1)
    return (
        ((date == F.lit(d0)) & (hour >= h0))
        | ((date > F.lit(d0)) & (date < F.lit(d1)))
        | ((date == F.lit(d1)) & (hour <= h1))
    )


def read_lake_range(spark: SparkSession, path: str, start: datetime | str, end: datetime | str) -> DataFrame:
    """Lake rows with ``start <= time < end``, reading only the partitions the range overlaps."""
    return time_range(read_lake(spark, path).where(hour_partitions(start, end)), start, end)


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
    schema=LAKE_SCHEMA,
) -> None:
    """Write a compact copy of a partitioned folder to a new folder, same rows and hours.

    The source is only read, with ``schema``, the one its table is declared
    with. Rows are rebalanced by hour, so small hours share a task and a hot
    hour is split over several, and sorted by time within a file. With ``start``
    and ``end`` only the hours overlapping that range are copied (whole hours,
    no row is cut off), which is how a large lake is compacted a day at a time.

    The copy is one delivery of its own. Compact only closed hours: writing one
    of the original deliveries into the copy again would repeat its rows.
    """
    rows = read_partitioned(spark, source, schema)
    if start is not None and end is not None:
        rows = rows.where(hour_partitions(start, end))
    ordered = rows.hint("rebalance", *PARTITION_COLUMNS).sortWithinPartitions(*PARTITION_COLUMNS, "time")
    named = ordered.withColumn(LOAD_COLUMN, F.lit("compacted"))
    named.write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS, LOAD_COLUMN).parquet(target)


def archive_records(records: DataFrame, path: str, load: str) -> None:
    """Keep raw topic records unchanged, partitioned by UTC arrival date and hour.

    Payload bytes are stored as they came (NULL and empty included); a rerun
    over the same delivery replaces it, adding no duplicates.
    """
    kept = records.select("partition", "offset", "timestamp", "value")
    write_partitioned(
        with_partitions(kept, "timestamp", ["arrive_date", "arrive_hour"]),
        path,
        load,
        ["arrive_date", "arrive_hour"],
    )


def read_bucket(spark: SparkSession, path: str, bucket: str, schema=LAKE_SCHEMA) -> DataFrame:
    """Rows of one minute key from a table whose keys were derived from ``time`` in UTC.

    The key names its hour, so only that hour's partition is read. Use
    :func:`hitlog.operators.filters.bucket_rows` instead for tables whose keys
    may disagree with ``time`` (a writer in a wrong zone).
    """
    start = datetime.strptime(bucket, BUCKET_FORMAT)
    rows = read_partitioned(spark, path, schema).where(hour_partitions(start, start + timedelta(minutes=1)))
    return rows.where(F.col("time_bucket") == F.lit(bucket))
