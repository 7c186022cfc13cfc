"""Physical plans have the shape the reports rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from hitlog.plans import reports


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(tiny_dir):
    return tiny_dir


def test_minute_filters_reach_the_scan(spark, tables):
    plan = formatted(reports.review_minute(spark, tables))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(time" in pushed and "LessThan(time" in pushed


def test_minute_key_filter_reaches_the_scan(spark, tables):
    plan = formatted(reports.serving_bucket(spark, tables))
    assert "EqualTo(time_bucket,2025-01-20-14-07)" in plan


def test_scans_read_only_needed_columns(spark, tables):
    plan = formatted(reports.method_counts(spark, tables))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert schema == "struct<method:string>"


def test_top_k_is_take_ordered(spark, tables):
    assert "TakeOrderedAndProject" in executed(reports.top_urls(spark, tables))


def test_per_minute_top_lists_limit_before_the_shuffle(spark, tables):
    for job in (reports.top_urls_per_minute, reports.recent_logs_per_minute):
        plan = executed(job(spark, tables))
        assert "WindowGroupLimit" in plan, job.__name__


def test_history_dashboard_scans_the_extract_once(spark, tables):
    df = reports.history_dashboard(spark, tables)
    plan = executed(df)
    assert "Scan parquet" not in plan and "FileScan" not in plan


def test_no_python_evaluation_in_reports(spark, tables):
    for name in ("parse_messages", "history_dashboard", "latency_per_minute", "late_rows_by_minute",
                 "parse_quality_counts", "review_newest_first", "error_distribution_per_minute"):
        plan = executed(getattr(reports, name)(spark, tables))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_parse_reads_json_once(spark, tables):
    for name in ("parse_messages", "quarantined_messages", "late_rows_by_minute"):
        optimized = getattr(reports, name)(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall("from_json", optimized)) == 1, name
