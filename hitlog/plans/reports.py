"""Saved reports over a tables folder: each takes ``(spark, tables_dir)`` and returns a DataFrame.

They chain a reader from :mod:`hitlog.sources.tables` with operators. Their
fixed parameters are the ones the saved dashboards use:

* the history report starts at :data:`HISTORY_CUTOFF`, the start of the
  2025-01-23 21:00 incident, and shows the top :data:`HISTORY_TOP_K` URLs;
* the live-panel reports review the calendar minute holding
  :data:`REVIEW_AS_OF`, inside the 2025-01-20 14:00 burst, and show the top
  :data:`LIVE_TOP_K` URLs and the :data:`RECENT_ROWS` newest requests;
* the serving-table fetch reads the minute key :data:`REVIEW_BUCKET`.

Each operator is also usable directly with other parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.functions.wire import parse_records
from hitlog.operators import audit, filters, ranking, traffic, visitors
from hitlog.plans.dashboards import history_panels, live_panels, stack_live_charts
from hitlog.session import configure
from hitlog.sources.extract import extract_since, type_extract
from hitlog.sources.tables import read_log_extract_text, read_log_messages, read_log_store, spread

HISTORY_CUTOFF = "2025-01-23T21:00:00+00:00"
HISTORY_TOP_K = 5
REVIEW_AS_OF = "2025-01-20T14:07:30+00:00"
REVIEW_BUCKET = "2025-01-20-14-07"
LIVE_TOP_K = 10
RECENT_ROWS = 10
STORE_TOP_K = 10


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_store(configure(spark), tables_dir)


def _extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_extract(read_log_extract_text(configure(spark), tables_dir))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_log_messages(configure(spark), tables_dir))


# History report over the text extract -------------------------------------


def extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text extract typed: empty text NULL, ISO time as an instant, whole bytes, decimal latency."""
    return _extract(spark, tables_dir)


def extract_since_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed extract rows at or after the history cutoff."""
    return extract_since(read_log_extract_text(configure(spark), tables_dir), HISTORY_CUTOFF)


def history_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five history panels since the cutoff, stacked as (panel, time_minute, label, value)."""
    return history_panels(extract_since_cutoff(spark, tables_dir), HISTORY_TOP_K)


def history_requests_by_minute_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per minute and method since the cutoff."""
    return traffic.requests_by_minute_method(extract_since_cutoff(spark, tables_dir))


def history_latency_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean latency of every minute since the cutoff, empty minutes included."""
    return traffic.latency_per_minute(extract_since_cutoff(spark, tables_dir))


def history_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per method since the cutoff, largest first."""
    return traffic.method_counts(extract_since_cutoff(spark, tables_dir))


def history_top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most requested URLs since the cutoff."""
    return traffic.top_urls(extract_since_cutoff(spark, tables_dir), HISTORY_TOP_K)


def history_error_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error responses per status since the cutoff, with shares of all errors."""
    return traffic.error_distribution(extract_since_cutoff(spark, tables_dir))


# Live panels over one calendar minute of the stored log ---------------------


def review_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of the reviewed calendar minute, chosen by time, with time_minute."""
    return filters.current_minute(_store(spark, tables_dir), REVIEW_AS_OF)


def review_requests_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per method in the reviewed minute, keyed by the minute."""
    return traffic.requests_by_minute_method(review_minute(spark, tables_dir))


def review_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per method in the reviewed minute, largest first."""
    return traffic.method_counts(review_minute(spark, tables_dir))


def review_top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most requested URLs of the reviewed minute."""
    return traffic.top_urls(review_minute(spark, tables_dir), LIVE_TOP_K)


def review_error_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error responses of the reviewed minute per status, with shares of that minute's errors."""
    return traffic.error_distribution(review_minute(spark, tables_dir))


def review_latency_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One latency point per request of the reviewed minute."""
    return traffic.latency_points(review_minute(spark, tables_dir))


def review_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request of the reviewed minute, numbered newest first."""
    rows = review_minute(spark, tables_dir).drop("time_minute")
    return ranking.newest_first(rows)


def review_recent_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest requests of the reviewed minute with all columns and time_minute."""
    rows = review_minute(spark, tables_dir)
    recent = ranking.most_recent(rows.drop("time_minute"), RECENT_ROWS)
    return recent.withColumn("time_minute", F.date_trunc("minute", F.col("time")))


def live_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five chart panels of the live view over the reviewed minute, stacked."""
    minute = review_minute(spark, tables_dir)
    return stack_live_charts(live_panels(minute, LIVE_TOP_K, RECENT_ROWS))


def serving_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row whose minute key is the reviewed key, as the live view fetches it."""
    return filters.bucket_rows(_store(spark, tables_dir), REVIEW_BUCKET)


# Whole-log reports over the stored log -------------------------------------


def requests_by_minute_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC minute and method over the whole stored log."""
    return traffic.requests_by_minute_method(_store(spark, tables_dir))


def method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per method over the whole stored log, largest first."""
    return traffic.method_counts(_store(spark, tables_dir))


def url_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per exact URL over the whole stored log, largest first."""
    return traffic.url_counts(_store(spark, tables_dir))


def top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most requested URLs over the whole stored log."""
    return traffic.top_urls(_store(spark, tables_dir), STORE_TOP_K)


def error_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored requests with a status of 400 or more."""
    return filters.error_rows(_store(spark, tables_dir))


def error_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error responses per status over the whole stored log, with shares of all errors."""
    return traffic.error_distribution(_store(spark, tables_dir))


def latency_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean latency of every minute of the stored log, empty minutes included."""
    return traffic.latency_per_minute(_store(spark, tables_dir))


def latency_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One latency point per stored request with a time."""
    return traffic.latency_points(_store(spark, tables_dir))


def top_urls_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live top-URL panel for every minute of the stored log, in one pass."""
    return ranking.top_urls_per_minute(_store(spark, tables_dir), LIVE_TOP_K)


def error_distribution_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live error-status panel for every minute of the stored log, in one pass."""
    return ranking.error_distribution_per_minute(_store(spark, tables_dir))


def recent_logs_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live recent-requests table for every minute of the stored log, in one pass."""
    return ranking.recent_per_minute(_store(spark, tables_dir), RECENT_ROWS)


def bucket_mismatch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose minute key disagrees with their event time."""
    return audit.bucket_mismatch_rows(_store(spark, tables_dir))


# Reports over the raw topic records -----------------------------------------


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record parsed into a typed log row, with its partition and offset."""
    return parse_records(_messages(spark, tables_dir), keep=["partition", "offset"])


def quarantined_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot be placed in time, with their payload text."""
    parsed = parse_records(_messages(spark, tables_dir), keep=["partition", "offset", "timestamp"])
    return audit.quarantined(parsed)


def parse_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records have each kind of payload defect."""
    return audit.payload_defect_counts(_messages(spark, tables_dir))


def late_rows_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event minute, records that reached the topic only after the minute ended."""
    parsed = parse_records(_messages(spark, tables_dir), keep=["timestamp"])
    return audit.late_rows_by_minute(parsed)


def incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of the stored log in which at least half of all requests failed."""
    return visitors.incidents(_store(spark, tables_dir))


def page_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors and latency percentiles per page of the stored log."""
    return visitors.page_health(_store(spark, tables_dir))


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored requests grouped into visits."""
    return visitors.visits(_store(spark, tables_dir))
