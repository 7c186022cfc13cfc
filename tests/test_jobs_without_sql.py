"""Jobs whose output is JSON text or a stacked view: checked by round trips and by the reports they stack."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from hitlog.functions.wire import parse_records
from hitlog.plans import archive, reports
from hitlog.schema import LOG_COLUMNS
from hitlog.sources.tables import read_log_store
from hitlog.streaming import jobs

SENT = [c for c in LOG_COLUMNS if c != "time_bucket"]


def multiset(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def parsed_back(messages):
    records = messages.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    return parse_records(records).select(*SENT)


def test_publish_logs_round_trip(spark, small_dir):
    published = archive.publish_logs(spark, small_dir)
    stored = read_log_store(spark, small_dir)
    assert published.count() == stored.count()
    dated = F.col("time").isNotNull()
    assert multiset(parsed_back(published).where(dated)) == multiset(stored.select(*SENT).where(dated))


def test_publish_logs_stream_round_trip(spark, small_dir):
    published = jobs.publish_logs_stream(spark, small_dir)
    stored = read_log_store(spark, small_dir)
    assert published.count() == stored.count()
    dated = F.col("time").isNotNull()
    assert multiset(parsed_back(published).where(dated)) == multiset(stored.select(*SENT).where(dated))


def test_live_dashboard_stacks_the_live_panels(spark, small_dir):
    stacked = reports.live_dashboard(spark, small_dir)

    def panel(name):
        return stacked.where(F.col("panel") == name)

    points = multiset(panel("latency_points").select("time", F.col("value").cast("int")))
    assert points == multiset(reports.review_latency_points(spark, small_dir))
    methods = {r["label"]: r["value"] for r in panel("method_counts").collect()}
    assert methods == {r["method"]: r["count"] for r in reports.review_method_counts(spark, small_dir).collect()}
    urls = {r["label"]: r["value"] for r in panel("top_urls").collect()}
    assert urls == {r["url"]: r["count"] for r in reports.review_top_urls(spark, small_dir).collect()}
    errors = {r["label"]: r["value"] for r in panel("error_distribution").collect()}
    assert errors == {r["response"]: r["count"] for r in reports.review_error_distribution(spark, small_dir).collect()}
    per_minute = {(r["time_minute"], r["label"]): r["value"] for r in panel("requests_by_minute_method").collect()}
    want = {(r["time_minute"], r["method"]): r["count"] for r in reports.review_requests_by_method(spark, small_dir).collect()}
    assert per_minute == want
