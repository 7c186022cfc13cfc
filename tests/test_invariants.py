"""Laws that tie reports together, checked over whole tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from hitlog.operators import traffic
from hitlog.plans import reports
from hitlog.session import configure
from hitlog.sources.tables import read_log_store


def test_minute_counts_sum_to_method_counts(spark, small_dir):
    per_minute = reports.requests_by_minute_method(spark, small_dir)
    summed = {r["method"]: r["n"] for r in per_minute.groupBy("method").agg(F.sum("count").alias("n")).collect()}
    dated = read_log_store(configure(spark), small_dir).where(F.col("time").isNotNull())
    assert summed == {r["method"]: r["count"] for r in traffic.method_counts(dated).collect()}


def test_ranked_reports_are_largest_first_with_key_ties(spark, small_dir):
    for job, key in ((reports.error_distribution, "response"), (reports.url_counts, "url"), (reports.method_counts, "method")):
        rows = [(r["count"], r[key]) for r in job(spark, small_dir).collect()]
        assert rows == sorted(rows, key=lambda x: (-x[0], x[1].encode("utf-8"))), job.__name__


def test_error_shares_sum_to_one(spark, small_dir):
    total = reports.error_distribution(spark, small_dir).agg(F.sum("share")).first()[0]
    assert abs(total - 1.0) < 1e-9
    per_minute = reports.error_distribution_per_minute(spark, small_dir)
    sums = per_minute.groupBy("time_minute").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_latency_minutes_have_no_gaps(spark, small_dir):
    minutes = sorted(r["time_minute"] for r in reports.latency_per_minute(spark, small_dir).collect())
    assert all(b - a == timedelta(minutes=1) for a, b in zip(minutes, minutes[1:]))


def test_per_minute_top_lists_agree_with_the_live_panel(spark, small_dir):
    minute = reports.review_minute(spark, small_dir).first()["time_minute"]
    backfilled = reports.top_urls_per_minute(spark, small_dir).where(F.col("time_minute") == F.lit(minute))
    live = reports.review_top_urls(spark, small_dir)
    assert sorted(tuple(r) for r in backfilled.select("rank", "url", "count").collect()) == sorted(
        tuple(r) for r in live.collect()
    )
