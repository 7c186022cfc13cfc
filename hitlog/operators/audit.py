"""Data-quality audits: minute-key drift, late arrivals, payload defects and rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlog.functions.numbers import is_integer_text
from hitlog.functions.timeparse import floor_minute, iso_instant, minute_bucket
from hitlog.functions.wire import payload_text, read_object, whole_object
from hitlog.schema import LOG_COLUMNS, WIRE_SCHEMA

# Payload defects counted by :func:`payload_defect_counts`, in report order.
DEFECTS = ["not_object", "no_time", "bad_bytes", "bad_latency", "bad_response"]

MICROS_PER_SECOND = 1_000_000

# The wire fields with a latency wide enough for any integer that producers send.
CHECKED_FIELDS = T.StructType(
    [T.StructField(f.name, T.LongType()) if f.name == "latency" else f for f in WIRE_SCHEMA.fields]
)


def bucket_mismatch_rows(rows: DataFrame) -> DataFrame:
    """Rows whose stored minute key is missing or differs from the UTC minute of ``time``.

    A writer running in a wrong time zone produces such keys, and the live view
    (which fetches a minute by its key) then misses those rows. Rows without a
    time are left out. Adds ``expected_bucket``.
    """
    expected = minute_bucket(F.col("time"))
    dated = rows.where(F.col("time").isNotNull()).withColumn("expected_bucket", expected)
    drifted = F.col("time_bucket").isNull() | (F.col("time_bucket") != F.col("expected_bucket"))
    return dated.where(drifted).select(*LOG_COLUMNS, "expected_bucket")


def with_utc_buckets(rows: DataFrame) -> DataFrame:
    """``rows`` with the UTC minute key of their time; rows without a time keep the stored key."""
    key = F.coalesce(minute_bucket(F.col("time")), F.col("time_bucket"))
    return rows.withColumn("time_bucket", key)


def dated_arrivals(parsed: DataFrame) -> DataFrame:
    """``(time_minute, timestamp, time)`` of the parsed records that have a time."""
    return parsed.where(F.col("time").isNotNull()).select(
        floor_minute(F.col("time")).alias("time_minute"), "timestamp", "time"
    )


def lateness_measures() -> list[Column]:
    """Aggregates of :func:`dated_arrivals` for one minute: records, late records, largest delay."""
    minute_end = F.col("time_minute") + F.expr("INTERVAL 1 MINUTE")
    delay = (F.unix_micros("timestamp") - F.unix_micros("time")) / F.lit(MICROS_PER_SECOND)
    return [
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("timestamp") >= minute_end, True)).alias("late_records"),
        F.max(delay).alias("max_delay_seconds"),
    ]


def late_rows_by_minute(parsed: DataFrame) -> DataFrame:
    """Per event minute: records, records that arrived after the minute ended, and the largest delay.

    ``parsed`` holds parsed records with their arrival ``timestamp``. A record
    is late when it arrived at or after ``time_minute + 1 minute``; a live view
    of that minute never showed it. ``max_delay_seconds`` is negative when a
    client clock runs ahead of the broker.
    """
    return dated_arrivals(parsed).groupBy("time_minute").agg(*lateness_measures())


def payload_defect_counts(records: DataFrame) -> DataFrame:
    """How many records have each payload defect; exactly one row per defect, zero when none.

    * ``not_object``: NULL, empty, non-UTF-8, malformed or non-object payload;
    * ``no_time``: object whose time is missing, null or not ISO-8601 text;
    * ``bad_bytes``: object with a non-null ``bytes`` that is not integer text;
    * ``bad_latency``: object with a non-null ``latency`` that is not a JSON integer;
    * ``bad_response``: object whose response is missing, null or not integer text.

    One pass: every record yields five flags, summed in a single global
    aggregate (partial sums per task, one row at the end), then unpivoted.
    Only a JSON integer is read as a latency, so where none was, the payload is
    looked up once more for the value that was sent.
    """
    staged = records.select(payload_text(F.col("value")).alias("_text"))
    staged = staged.select("_text", read_object(F.col("_text"), CHECKED_FIELDS).alias("_read"))
    staged = staged.select("_text", whole_object(F.col("_read"), F.col("_text")).alias("_wire"))
    wire = F.col("_wire")
    is_object = wire.isNotNull()
    sent_latency = F.when(wire["latency"].isNull(), F.get_json_object("_text", "$.latency"))
    flags = {
        "not_object": ~is_object,
        "no_time": is_object & iso_instant(wire["time"]).isNull(),
        "bad_bytes": is_object & ~F.coalesce(is_integer_text(wire["bytes"]), F.lit(True)),
        "bad_latency": is_object & sent_latency.isNotNull(),
        "bad_response": is_object & ~F.coalesce(is_integer_text(wire["response"]), F.lit(False)),
    }
    totals = staged.agg(
        *[F.count(F.when(flags[name], True)).alias(name) for name in DEFECTS]
    )
    pairs = ", ".join(f"'{name}', {name}" for name in DEFECTS)
    return totals.selectExpr(f"stack({len(DEFECTS)}, {pairs}) AS (problem, messages)")


def quarantined(parsed: DataFrame) -> DataFrame:
    """Records that cannot be placed in time, with their payload text for inspection and replay.

    ``parsed`` holds parsed records with ``partition``, ``offset``,
    ``timestamp`` and ``raw`` (the payload text, kept only for undated records).
    """
    undated = parsed.where(F.col("time").isNull())
    return undated.select("partition", "offset", "timestamp", "raw")
