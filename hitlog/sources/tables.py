"""Readers for the log tables kept as Parquet in one folder, each with a declared schema.

A tables folder holds ``<name>.parquet`` per table:

* ``log_messages``: raw topic records (a dump of the log topic),
* ``log_store``: stored log rows (the serving table),
* ``log_extract``: a text extract of log rows.

Declared schemas keep reads stable and let Parquet prune columns; nothing is
inferred from the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hitlog.schema import EXTRACT_TEXT_SCHEMA, LOG_SCHEMA, RECORD_SCHEMA

LOG_MESSAGES = "log_messages"
LOG_STORE = "log_store"
LOG_EXTRACT = "log_extract"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_location(tables_dir: str, name: str) -> tuple[str, str | None]:
    """Where a file stream finds table ``name``: ``(folder, file-name filter)``.

    A table stored as a directory of part files is streamed from that
    directory. A stream cannot read a single file, so a table stored as one
    local file is streamed from its folder with a filter on its file name.
    """
    path = table_path(tables_dir, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return tables_dir.rstrip("/"), f"{name}.parquet"
    return path, None


def read_log_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored log rows, the ten log columns."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(tables_dir, LOG_STORE))


def read_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic records as a batch DataFrame (the record-dump form of the topic)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(tables_dir, LOG_MESSAGES))


def read_log_extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text extract as stored: every column as text."""
    return spark.read.schema(EXTRACT_TEXT_SCHEMA).parquet(table_path(tables_dir, LOG_EXTRACT))


RECORD_KEY = ("partition", "offset")


def task_slots(rows: DataFrame) -> int:
    """Task slots of the cluster running ``rows``."""
    return rows.sparkSession.sparkContext.defaultParallelism


def few_splits(rows: DataFrame, min_partitions: int | None = None) -> bool:
    """True when a scan yields fewer splits than the cluster has task slots."""
    return rows.rdd.getNumPartitions() < (min_partitions or task_slots(rows))


def spread(rows: DataFrame, by: tuple[str, ...] = RECORD_KEY, min_partitions: int | None = None) -> DataFrame:
    """Hash-spread rows over the cluster when the scan yields fewer splits than task slots.

    A dump written as one large Parquet row group is read by a single task, and
    parsing JSON is CPU-bound, so such input is spread before parsing. Hashing
    a unique key (a record's partition and offset) spreads evenly and, unlike a
    round-robin repartition, needs no sort to stay deterministic on retry.
    Large inputs already arrive in many splits and pass through unchanged.
    """
    if not few_splits(rows, min_partitions):
        return rows
    return rows.repartition(min_partitions or task_slots(rows), *by)
