"""Saved jobs that bring stored tables up to date: further deliveries, summaries, repairs and exports.

Each takes ``(spark, tables_dir)`` and an optional output path, by default a
new folder under the shared checkpoint directory, and returns the written data
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlog.functions.wire import parse_records
from hitlog.operators.audit import with_utc_buckets
from hitlog.operators.summary import SUMS_SCHEMA, minute_sums, summarised
from hitlog.schema import LOG_COLUMNS, LOG_SCHEMA
from hitlog.session import configure, scratch_path
from hitlog.sources import lake
from hitlog.sources.extract import read_extract_csv, type_extract, write_extract_csv
from hitlog.sources.tables import LOG_MESSAGES, LOG_STORE, read_log_messages, read_log_store, spread


def delivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record dump as stored log rows, undated and malformed records included."""
    return parse_records(spread(read_log_messages(spark, tables_dir))).select(*LOG_COLUMNS)


def lake_with_delivery(spark: SparkSession, tables_dir: str, lake_path: str | None = None) -> DataFrame:
    """Add the record dump to a lake that holds the stored rows, then deliver it again, which changes nothing."""
    configure(spark)
    path = lake_path or scratch_path(spark, "lake")
    lake.archive_rows(read_log_store(spark, tables_dir), path, LOG_STORE)
    delivery = delivered_rows(spark, tables_dir)
    for _ in range(2):
        lake.archive_rows(delivery, path, LOG_MESSAGES)
    return lake.read_lake(spark, path)


def updated_minute_summary(spark: SparkSession, tables_dir: str, summary_path: str | None = None) -> DataFrame:
    """Summarise the stored rows per minute, then add the record dump without reading the stored rows again.

    The summary table keeps the sums of each delivery apart, so repeating an
    update replaces its own sums and counts nothing twice.
    """
    configure(spark)
    path = summary_path or scratch_path(spark, "minute-summary")
    loads = {LOG_STORE: read_log_store(spark, tables_dir), LOG_MESSAGES: delivered_rows(spark, tables_dir)}
    for load, rows in loads.items():
        lake.write_partitioned(minute_sums(rows), path, load, names=[])
    return summarised(lake.read_partitioned(spark, path, SUMS_SCHEMA))


def repaired_store(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Write a copy of the stored rows whose minute keys follow from their times; the original stays as it is."""
    configure(spark)
    path = table_path or scratch_path(spark, "repaired-store")
    with_utc_buckets(read_log_store(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def exported_extract(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Export the stored rows as a CSV extract and load it again."""
    configure(spark)
    path = folder or scratch_path(spark, "extract")
    write_extract_csv(read_log_store(spark, tables_dir), path)
    return type_extract(read_extract_csv(spark, path, line_breaks=True))
