"""Saved jobs that write tables and read them back: backfill, lake, raw archive and publishing.

Each takes ``(spark, tables_dir)`` and an optional output path. Without one, a
new folder under the shared checkpoint directory is used (see
:func:`hitlog.session.scratch_path`). The result is the written data read
back, so a caller sees exactly what a later batch query would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlog.functions.wire import encode_wire
from hitlog.plans.dashboards import history_panels
from hitlog.plans.ingest import backfill, read_log_table
from hitlog.schema import RAW_ARCHIVE_SCHEMA
from hitlog.session import configure, scratch_path
from hitlog.sources import lake, topic
from hitlog.sources.tables import LOG_MESSAGES, LOG_STORE, read_log_messages, read_log_store

# The day the lake reports cover: the day of the 2025-01-20 14:00 burst.
LAKE_DAY_START = "2025-01-20T00:00:00+00:00"
LAKE_DAY_END = "2025-01-21T00:00:00+00:00"
LAKE_TOP_K = 5


def ingest_batch(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Backfill the log table from the whole topic dump and read the table back."""
    configure(spark)
    path = table_path or scratch_path(spark, "log-table")
    backfill(read_log_messages(spark, tables_dir), path, LOG_MESSAGES)
    return read_log_table(spark, path)


def lake_archive(spark: SparkSession, tables_dir: str, lake_path: str | None = None) -> DataFrame:
    """Archive every stored row into the date/hour lake and read the lake back."""
    configure(spark)
    path = lake_path or scratch_path(spark, "lake")
    lake.archive_rows(read_log_store(spark, tables_dir), path, LOG_STORE)
    return lake.read_lake(spark, path)


def _archived_lake(spark: SparkSession, tables_dir: str, lake_path: str | None) -> str:
    """An existing lake folder, or a new one holding the stored rows."""
    if lake_path:
        return lake_path
    path = scratch_path(spark, "lake")
    lake.archive_rows(read_log_store(spark, tables_dir), path, LOG_STORE)
    return path


def lake_range_read(spark: SparkSession, tables_dir: str, lake_path: str | None = None) -> DataFrame:
    """Rows of the lake day, reading only that day's hour partitions."""
    configure(spark)
    path = _archived_lake(spark, tables_dir, lake_path)
    return lake.read_lake_range(spark, path, LAKE_DAY_START, LAKE_DAY_END)


def lake_history_dashboard(spark: SparkSession, tables_dir: str, lake_path: str | None = None) -> DataFrame:
    """The five history panels over the lake day, read back from the lake's partitions only."""
    configure(spark)
    path = _archived_lake(spark, tables_dir, lake_path)
    day = lake.read_lake_range(spark, path, LAKE_DAY_START, LAKE_DAY_END)
    return history_panels(day, LAKE_TOP_K)


def raw_message_archive(spark: SparkSession, tables_dir: str, archive_path: str | None = None) -> DataFrame:
    """Keep every raw record, partitioned by arrival date and hour, and read the archive back."""
    configure(spark)
    path = archive_path or scratch_path(spark, "raw-archive")
    lake.archive_records(read_log_messages(spark, tables_dir), path, LOG_MESSAGES)
    return lake.read_partitioned(spark, path, RAW_ARCHIVE_SCHEMA)


def publish_logs(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Render every stored row as a wire message into a text folder and read the messages back."""
    configure(spark)
    path = folder or scratch_path(spark, "published")
    topic.write_messages_text(encode_wire(read_log_store(spark, tables_dir)), path)
    return topic.read_messages_text(spark, path)
