"""Filters, aggregates, rankings and audits over small hand-built log rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hitlog.operators import audit, filters, ranking, traffic
from hitlog.schema import LOG_COLUMNS, LOG_SCHEMA
from hitlog.session import configure


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def row(t, method="GET", url="/a", response="200", latency=10, host="h", bucket=None, bytes_=1):
    key = bucket if bucket is not None else (t.astimezone(timezone.utc).strftime("%Y-%m-%d-%H-%M") if t else None)
    return (host, t, key, method, url, response, bytes_, "-", "ua", latency)


# Made-up requests around 21:00 UTC with repeats, NULLs, case and space variants.
ROWS = [
    row(utc(2025, 1, 23, 20, 59, 59, 999999), response="404", latency=999),
    row(utc(2025, 1, 23, 21, 0, 0), latency=100),
    row(utc(2025, 1, 23, 21, 0, 0), latency=100),
    row(utc(2025, 1, 23, 21, 0, 59, 999999), method="POST", url="/b", response="400", latency=201),
    row(utc(2025, 1, 23, 21, 0, 30), url="/b", response="399", latency=None),
    row(utc(2025, 1, 23, 21, 2, 10), method="PUT", url="/c", response="500", latency=50),
    row(utc(2025, 1, 23, 21, 2, 10), method=None, url=None, response="oops", latency=None, host="h6"),
    row(None, method="get", url="/a", response=" 502 "),
    row(utc(2025, 1, 23, 21, 2, 40), method="GET ", url="/A", response="2OO", bucket="2025-01-23-16-02"),
    row(utc(2025, 1, 23, 21, 2, 41), response=None, latency=-1),
]


@pytest.fixture(scope="module")
def logs(spark):
    configure(spark)
    return spark.createDataFrame(ROWS, LOG_SCHEMA)


def test_since_cutoff_is_inclusive(logs):
    kept = filters.since_cutoff(logs, "2025-01-23T21:00:00Z")
    assert kept.count() == 8


def test_current_minute_is_the_calendar_minute(logs):
    minute = filters.current_minute(logs, utc(2025, 1, 23, 21, 0, 45))
    assert minute.count() == 4
    assert {r["time_minute"].astimezone(timezone.utc) for r in minute.collect()} == {utc(2025, 1, 23, 21, 0)}
    assert filters.current_minute(logs, "2025-01-23T21:01:30Z").count() == 0


def test_bucket_rows_use_the_stored_key(logs):
    assert filters.bucket_rows(logs, "2025-01-23-16-02").count() == 1
    assert filters.bucket_rows(logs, "2025-01-23-21-02").count() == 3


def test_error_rows(logs):
    codes = sorted(r["response"] for r in filters.error_rows(logs).collect())
    assert codes == [" 502 ", "400", "404", "500"]


def test_requests_by_minute_method(logs):
    got = {(r["time_minute"].astimezone(timezone.utc).minute, r["method"]): r["count"]
           for r in traffic.requests_by_minute_method(logs).collect()}
    assert got == {(59, "GET"): 1, (0, "GET"): 3, (0, "POST"): 1, (2, "PUT"): 1, (2, "GET "): 1, (2, "GET"): 1}


def test_method_counts_order_and_nulls(logs):
    got = [(r["method"], r["count"]) for r in traffic.method_counts(logs).collect()]
    assert got == [("GET", 5), ("GET ", 1), ("POST", 1), ("PUT", 1), ("get", 1)]


def test_top_urls_tie_at_the_cut(logs):
    got = [(r["rank"], r["url"], r["count"]) for r in traffic.top_urls(logs, 3).collect()]
    assert got == [(1, "/a", 5), (2, "/b", 2), (3, "/A", 1)]
    assert traffic.top_urls(logs.limit(0), 3).count() == 0


def test_error_shares(logs):
    got = {r["response"]: (r["count"], r["share"]) for r in traffic.error_distribution(logs).collect()}
    assert got == {"404": (1, 0.25), "400": (1, 0.25), "500": (1, 0.25), " 502 ": (1, 0.25)}


def test_latency_per_minute_fills_gaps(logs):
    got = {r["time_minute"].astimezone(timezone.utc).minute: r["avg_latency"]
           for r in traffic.latency_per_minute(logs).collect()}
    assert got == {59: 999.0, 0: 401 / 3, 1: None, 2: (50 + 10 - 1) / 3}
    assert traffic.latency_per_minute(logs.limit(0)).count() == 0


def test_latency_spine_spans_days(spark):
    configure(spark)
    far = spark.createDataFrame([row(utc(2025, 1, 1, 23, 58)), row(utc(2025, 1, 3, 0, 1))], LOG_SCHEMA)
    minutes = traffic.latency_per_minute(far).collect()
    assert len(minutes) == 24 * 60 + 4
    assert len({r["time_minute"] for r in minutes}) == len(minutes)


def test_newest_first_matches_brute_force(spark):
    configure(spark)
    rng = random.Random(7)
    base = utc(2025, 1, 23, 21, 0)
    # Made-up requests for the test, many with equal times and repeated rows.
    made = []
    for i in range(400):
        t = base + timedelta(seconds=rng.randint(0, 20))
        made.append(row(t, method=rng.choice(["GET", "PUT", None]), host=rng.choice(["a", "b", None]), latency=rng.choice([1, 2, None])))
    made += made[:50]
    rows = spark.createDataFrame(made, LOG_SCHEMA).repartition(5)
    got = ranking.newest_first(rows).collect()
    assert [r["rank"] for r in got] == list(range(1, len(made) + 1))

    def normal(values):
        return tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in values)

    def order(values):
        rest = [(v is None, v) for c, v in zip(LOG_COLUMNS, values) if c != "time"]
        return (-values[1].timestamp(), *rest)

    want = [normal(r) for r in sorted(made, key=order)]
    assert [normal(tuple(r)[1:]) for r in got] == want


def test_most_recent(logs):
    got = ranking.most_recent(logs, 3).collect()
    assert [r["rank"] for r in got] == [1, 2, 3]
    assert [r["latency"] for r in got] == [-1, 10, 50]


def test_top_urls_per_minute(logs):
    got = sorted((r["time_minute"].astimezone(timezone.utc).minute, r["rank"], r["url"], r["count"])
                 for r in ranking.top_urls_per_minute(logs, 1).collect())
    assert got == [(0, 1, "/a", 2), (2, 1, "/A", 1), (59, 1, "/a", 1)]


def test_error_distribution_per_minute(logs):
    got = sorted((r["time_minute"].astimezone(timezone.utc).minute, r["response"], r["count"], r["share"])
                 for r in ranking.error_distribution_per_minute(logs).collect())
    assert got == [(0, "400", 1, 1.0), (2, "500", 1, 1.0), (59, "404", 1, 1.0)]


def test_recent_per_minute_keeps_repeats(logs):
    got = ranking.recent_per_minute(logs, 10).where(F.minute("time_minute") == 0).collect()
    assert [r["rank"] for r in got] == [1, 2, 3, 4]
    assert [r["latency"] for r in got][-2:] == [100, 100]


def test_bucket_mismatch(logs):
    got = audit.bucket_mismatch_rows(logs).collect()
    assert [(r["time_bucket"], r["expected_bucket"]) for r in got] == [("2025-01-23-16-02", "2025-01-23-21-02")]


def test_no_python_in_report_plans(logs):
    plans = [
        traffic.latency_per_minute(logs),
        traffic.top_urls(logs, 3),
        ranking.recent_per_minute(logs, 2),
        traffic.error_distribution(logs),
    ]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in text and "ArrowEval" not in text


def test_broadcast_only_within_the_limit(logs):
    from hitlog.session import broadcast_if_small

    small = broadcast_if_small(logs.select("host").distinct(), rows=3, limit=10)
    large = broadcast_if_small(logs.select("host").distinct(), rows=30, limit=10)
    joined_small = logs.join(small, "host")._jdf.queryExecution().optimizedPlan().toString()
    joined_large = logs.join(large, "host")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in joined_small.lower() and "broadcast" not in joined_large.lower()


def test_latency_spine_covers_a_long_local_day(spark):
    configure(spark)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2024-11-03 has 25 hours in New York; the spine must still have no gap.
        edges = [row(utc(2024, 11, 3, 4, 0)), row(utc(2024, 11, 4, 4, 59))]
        minutes = traffic.latency_per_minute(spark.createDataFrame(edges, LOG_SCHEMA)).collect()
        assert len(minutes) == 25 * 60
    finally:
        configure(spark)


def test_persisted_keys_are_utc_in_any_session_zone(spark):
    from hitlog.functions.timeparse import minute_bucket, utc_date, utc_hour

    configure(spark)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(utc(2025, 1, 23, 21, 5, 59, 999999),), (utc(1969, 12, 31, 23, 59),), (None,)], "t timestamp")
        got = df.select(minute_bucket(F.col("t")).alias("b"), utc_date(F.col("t")).alias("d"), utc_hour(F.col("t")).alias("h")).collect()
        assert [(r["b"], str(r["d"]), r["h"]) for r in got] == [
            ("2025-01-23-21-05", "2025-01-23", 21),
            ("1969-12-31-23-59", "1969-12-31", 23),
            (None, "None", None),
        ]
    finally:
        configure(spark)


def test_numbering_across_many_partitions(spark):
    configure(spark)
    rng = random.Random(11)
    base = utc(2025, 1, 23, 21, 0)
    # Made-up requests for the test: 2,000 rows within 50 microseconds, heavily repeated.
    made = [row(base + timedelta(microseconds=rng.randint(0, 50)), host=rng.choice(["a", "b"]), latency=rng.choice([1, None]))
            for _ in range(2000)]
    rows = spark.createDataFrame(made, LOG_SCHEMA).repartition(37)
    got = ranking.numbered(rows, ranking.newest_first_order()).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 2001))

    def key(values):
        return (-values[1].timestamp(), *[(v is None, v) for c, v in zip(LOG_COLUMNS, values) if c != "time"])

    want = sorted(made, key=key)
    by_rank = sorted(got, key=lambda r: r["rank"])
    assert [tuple(r)[1:][0] for r in by_rank] == [w[0] for w in want]
    assert [r["time"].astimezone(timezone.utc) for r in by_rank] == [w[1] for w in want]
