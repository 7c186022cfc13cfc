"""Row filters over log rows: cutoffs, calendar minutes, time ranges, minute keys and errors.

Each filter compares the typed ``time`` column with an instant literal, so on a
Parquet-backed table the predicate reaches the scan (``PushedFilters``) and
row groups outside the range are skipped.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.functions.numbers import is_error
from hitlog.functions.timeparse import floor_minute, instant, minute_start


def since_cutoff(rows: DataFrame, cutoff: datetime | str) -> DataFrame:
    """Rows with ``time >= cutoff`` (inclusive); rows without a time are dropped."""
    return rows.where(F.col("time") >= instant(cutoff))


def time_range(rows: DataFrame, start: datetime | str, end: datetime | str) -> DataFrame:
    """Rows with ``start <= time < end``; rows without a time are dropped."""
    return rows.where((F.col("time") >= instant(start)) & (F.col("time") < instant(end)))


def current_minute(rows: DataFrame, as_of: datetime | str) -> DataFrame:
    """Rows of the UTC calendar minute containing ``as_of`` (not the 60 s before it).

    Rows are chosen by ``time``, not by the stored minute key, so rows whose key
    was written in a wrong zone still count. ``time_minute`` is added.
    """
    start = minute_start(as_of)
    in_minute = time_range(rows, start, start + timedelta(minutes=1))
    return in_minute.withColumn("time_minute", floor_minute(F.col("time")))


def bucket_rows(rows: DataFrame, bucket: str) -> DataFrame:
    """Rows whose stored minute key equals ``bucket`` exactly, as the serving table is read.

    The equality reaches the Parquet scan as a pushed filter.
    """
    return rows.where(F.col("time_bucket") == F.lit(bucket))


def error_rows(rows: DataFrame) -> DataFrame:
    """Requests that ended in a client or server error: status text of at least 400.

    A NULL or non-integer status (``oops``, ``2OO``, empty) is not an error and
    never fails the job.
    """
    return rows.where(is_error(F.col("response")))
