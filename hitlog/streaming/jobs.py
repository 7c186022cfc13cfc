"""Saved streaming jobs over a tables folder: each takes ``(spark, tables_dir)``.

The topic is stood in for by the record dump ``log_messages.parquet`` in the
tables folder, read as a file stream; stored rows are streamed from
``log_store.parquet`` the same way. Each job starts its query with a trigger
that drains what is available and stops, waits for it, and returns the
result read back from the sink. With a Kafka source and the live trigger the
same functions run continuously.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.functions.timeparse import as_utc, floor_minute, instant
from hitlog.functions.wire import parse_records
from hitlog.operators.filters import time_range
from hitlog.plans.dashboards import ERRORS_PANEL, LATENCY_POINTS_PANEL, RECENT_PANEL, stack_live_charts
from hitlog.plans.ingest import backfill, read_log_table
from hitlog.plans.reports import REVIEW_AS_OF
from hitlog.schema import LOG_SCHEMA, PARTITION_COLUMNS, RAW_ARCHIVE_SCHEMA
from hitlog.session import configure, scratch_path
from hitlog.sources.lake import archive_rows, read_partitioned
from hitlog.sources.tables import (
    LOG_MESSAGES,
    LOG_STORE,
    read_log_messages,
    read_log_store,
    spread,
    stream_location,
)
from hitlog.sources.topic import read_messages_text, record_file_stream
from hitlog.streaming import running
from hitlog.streaming.ingest import (
    DRAIN_TRIGGER,
    start_ingest,
    start_ingest_once,
    start_shared_ingest,
    start_store_ingest,
)
from hitlog.streaming.live import LiveView, log_table_minutes, shown_panels, start_live_refresh, start_live_view
from hitlog.streaming.publish import start_publish_text

STREAM_TOP_K = 10

# The first and last tick of the clock that replays ten minutes of the stored log.
CLOCK_TICKS = ("2025-01-20T14:10:00+00:00", "2025-01-20T14:19:50+00:00")
TICK_SECONDS = 10

# Arrival times that the second part of the backlog covers.
SECOND_BACKFILL = ("2025-01-23T08:00:00+00:00", "2025-01-23T16:00:00+00:00")


def record_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record dump of a tables folder as a stream of topic records."""
    folder, glob = stream_location(tables_dir, LOG_MESSAGES)
    return record_file_stream(spark, folder, glob=glob)


def stored_row_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log rows of a tables folder as a stream."""
    folder, glob = stream_location(tables_dir, LOG_STORE)
    reader = spark.readStream.schema(LOG_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def _finish(query) -> None:
    query.awaitTermination()


def ingest_stream(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream every record into the partitioned log table and read the table back."""
    configure(spark)
    path = table_path or scratch_path(spark, "stream-table")
    ck = checkpoint or scratch_path(spark, "stream-checkpoint")
    _finish(start_ingest(record_stream(spark, tables_dir), path, ck, DRAIN_TRIGGER))
    return read_log_table(spark, path)


def backfills_then_stream(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Load a backlog in two parts, let the stream go on in the same table, and repeat the second part."""
    configure(spark)
    path = table_path or scratch_path(spark, "log-table")
    ck = checkpoint or scratch_path(spark, "stream-checkpoint")
    records, arrival = read_log_messages(spark, tables_dir), F.col("timestamp")
    start, end = (instant(t) for t in SECOND_BACKFILL)
    backfill(records.where(arrival < start), path, "backfill-1")
    backfill(records.where((arrival >= start) & (arrival < end)), path, "backfill-2")
    rest = record_stream(spark, tables_dir).where(arrival.isNull() | (arrival >= end))
    _finish(start_ingest(rest, path, ck, DRAIN_TRIGGER))
    backfill(records.where((arrival >= start) & (arrival < end)), path, "backfill-2")
    return read_log_table(spark, path)


def ingest_without_retries(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream the records into a log table that keeps one row for a request sent several times."""
    configure(spark)
    path = table_path or scratch_path(spark, "requests-once")
    ck = checkpoint or scratch_path(spark, "requests-once-checkpoint")
    _finish(start_ingest_once(record_stream(spark, tables_dir), path, ck, DRAIN_TRIGGER))
    return read_log_table(spark, path)


def store_rows(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """The rows that the ingest stream sends to a key-value serving store, here a Parquet folder."""
    configure(spark)
    path = table_path or scratch_path(spark, "store-rows")
    ck = checkpoint or scratch_path(spark, "store-rows-checkpoint")
    _finish(start_store_ingest(record_stream(spark, tables_dir), "parquet", {"path": path}, ck, DRAIN_TRIGGER))
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def records_per_store(
    spark: SparkSession, tables_dir: str, folder: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Feed the serving table, the lake and the raw archive from one stream, and count each by date and hour."""
    configure(spark)
    root = folder or scratch_path(spark, "stores")
    ck = checkpoint or scratch_path(spark, "stores-checkpoint")
    serving, lake, raw = (f"{root}/{name}" for name in ("serving", "lake", "raw"))
    _finish(start_shared_ingest(record_stream(spark, tables_dir), serving, lake, raw, ck, DRAIN_TRIGGER))
    arrived = read_partitioned(spark, raw, RAW_ARCHIVE_SCHEMA)
    arrived = arrived.withColumnsRenamed({"arrive_date": "log_date", "arrive_hour": "log_hour"})
    stores = {"serving": read_partitioned(spark, serving), "lake": read_partitioned(spark, lake), "raw": arrived}
    counts = [
        rows.groupBy(F.lit(name).alias("destination"), *PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("records"))
        for name, rows in stores.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _running(spark: SparkSession, tables_dir: str, aggregate: running.RunningAggregate, label: str) -> DataFrame:
    configure(spark)
    store = scratch_path(spark, f"{label}-partials")
    ck = scratch_path(spark, f"{label}-checkpoint")
    records = record_stream(spark, tables_dir)
    _finish(aggregate.start(records, store, ck, DRAIN_TRIGGER, per_batch=parsed_batch))
    return aggregate.result(spark, store)


def parsed_batch(batch: DataFrame) -> DataFrame:
    """The log rows of one micro-batch of records, with their arrival ``timestamp``."""
    return parse_records(spread(batch), keep=["timestamp"])


def stream_late_rows_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts per event minute of the records that arrived only after it had ended."""
    return _running(spark, tables_dir, running.late_rows_by_minute(), "late-rows")


def stream_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running requests per method over the message stream."""
    return _running(spark, tables_dir, running.method_counts(), "method-counts")


def stream_requests_by_minute_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running requests per event minute and method over the message stream."""
    return _running(spark, tables_dir, running.requests_by_minute_method(), "minute-method")


def stream_latency_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean latency per event minute over the message stream."""
    return _running(spark, tables_dir, running.latency_per_minute(), "minute-latency")


def stream_error_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running error counts per status, with shares, over the message stream."""
    return _running(spark, tables_dir, running.error_distribution(), "errors")


def stream_top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running top URLs of the message stream."""
    return _running(spark, tables_dir, running.top_urls(STREAM_TOP_K), "top-urls")


def publish_logs_stream(
    spark: SparkSession, tables_dir: str, folder: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Publish stored rows as they arrive to a text folder and read the messages back."""
    configure(spark)
    path = folder or scratch_path(spark, "published-stream")
    ck = checkpoint or scratch_path(spark, "published-checkpoint")
    _finish(start_publish_text(stored_row_stream(spark, tables_dir), path, ck, DRAIN_TRIGGER))
    return read_messages_text(spark, path)


def stored_minutes(spark: SparkSession, tables_dir: str) -> Callable[[datetime, datetime], DataFrame]:
    """How the live view reads a minute of the stored log."""
    return lambda start, end: time_range(read_log_store(spark, tables_dir), start, end)


def hourly_minutes(spark: SparkSession, tables_dir: str) -> Callable[[datetime, datetime], DataFrame]:
    """The same for many refreshes: the stored log is laid out by hour first, and each refresh reads one hour."""
    table = scratch_path(spark, "live-log")
    archive_rows(read_log_store(spark, tables_dir), table, "stored")
    return log_table_minutes(spark, table)


def live_refresh(
    spark: SparkSession, tables_dir: str, results: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Keep the live panels of the reviewed minute fresh from a stream over the stored log.

    The clock is pinned to the reviewed instant so the refreshed minute is
    reproducible; the chart panels are read back from their result tables and
    stacked.
    """
    configure(spark)
    out = results or scratch_path(spark, "live-panels")
    ck = checkpoint or scratch_path(spark, "live-checkpoint")
    view = LiveView(spark, stored_minutes(spark, tables_dir), out)
    changes = stored_row_stream(spark, tables_dir)
    _finish(start_live_refresh(changes, view, ck, clock=lambda: REVIEW_AS_OF, trigger=DRAIN_TRIGGER))
    return stack_live_charts(shown_panels(spark, out))


def live_refresh_by_clock(
    spark: SparkSession, tables_dir: str, results: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Let the clock run over ten minutes of the stored log, and report what the live view shows after each tick.

    The clock is a stream whose timestamp moves on by ten seconds from one
    micro-batch to the next, without waiting for them to pass.
    """
    configure(spark)
    out = results or scratch_path(spark, "live-panels")
    ck = checkpoint or scratch_path(spark, "live-checkpoint")
    first, last = (as_utc(t) for t in CLOCK_TICKS)
    millis = int(first.timestamp() * 1000)
    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1)
    clock = clock.option("startTimestamp", millis).option("advanceMillisPerBatch", 1000 * TICK_SECONDS).load()
    shown: list[tuple] = []
    done = threading.Event()

    def look(tick: datetime) -> None:
        if tick <= last:
            panels = shown_panels(spark, out)
            newest = F.lit(None).cast("timestamp")
            measures = [
                panels[LATENCY_POINTS_PANEL].select(F.lit(1).alias("requests"), F.lit(0).alias("errors"), newest.alias("time")),
                panels[ERRORS_PANEL].select(F.lit(0), "count", newest),
                panels[RECENT_PANEL].select(F.lit(0), F.lit(0), "time"),
            ]
            total = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("requests", "errors")]
            both = reduce(DataFrame.union, measures).agg(*total, F.unix_micros(F.max("time")))
            shown.append((int(tick.timestamp()), *both.first()))
        if tick >= last:
            done.set()

    view = LiveView(spark, hourly_minutes(spark, tables_dir), out)
    query = start_live_view(clock, view, ck, {"processingTime": "0 seconds"}, look)
    while query.isActive and not done.wait(0.1):
        pass
    query.stop()
    if query.exception():
        raise query.exception()
    rows = spark.createDataFrame(shown, "tick long, requests long, errors long, last_request long")
    tick = F.timestamp_seconds("tick")
    return rows.select(
        tick.alias("refresh_time"), floor_minute(tick).alias("time_minute"), "requests", "errors",
        F.timestamp_micros("last_request").alias("last_request"),
    )
