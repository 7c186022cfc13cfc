"""Eight edge-case messages end to end: parse, then every history and live operator."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from hitlog.functions.wire import parse_records
from hitlog.operators import filters, ranking, traffic
from hitlog.schema import RECORD_SCHEMA
from hitlog.session import configure

# Made-up log messages for the test: a cutoff boundary, offsets, spellings, bad values.
MESSAGES = [
    b'{"host":"h1","time":"2025-01-23T20:59:59.999999+00:00","method":"GET","url":"/a","response":"404","bytes":"1","latency":999}',
    b'{"host":"h2","time":"2025-01-23T21:00:00+00:00","method":"GET","url":"/a","response":"200","bytes":"2","referrer":"-","latency":100}',
    b'{"host":"h3","time":"2025-01-23T21:00:59.999999+00:00","method":"POST","url":"/b","response":"400","bytes":"3","referer":"r","latency":201}',
    b'{"host":"h4","time":"2025-01-24T02:30:30+05:30","method":"GET","url":"/b","response":"399","bytes":"12.7","latency":"7"}',
    b'{"host":"h5","time":"2025-01-23T21:02:10+00:00","method":"PUT","url":"/c","response":500,"bytes":"abc","latency":50,"extra":1}',
    b'{"host":"h6","time":"2025-01-23T21:02:10+00:00","response":"oops"}',
    b'{"host":"h7","time":"bad","method":"GET","url":"/a","response":"500","latency":1}',
    b"not json",
]

CUTOFF = "2025-01-23T21:00:00Z"


def minute(m: int) -> datetime:
    return datetime(2025, 1, 23, 21, m, tzinfo=timezone.utc)


def utc(value: datetime) -> datetime:
    return value.astimezone(timezone.utc)


@pytest.fixture(scope="module")
def rows(spark):
    configure(spark)
    records = spark.createDataFrame(
        [(None, v, "web-access", 0, i, datetime(2025, 1, 23, 22), 1) for i, v in enumerate(MESSAGES)],
        RECORD_SCHEMA,
    )
    return parse_records(records)


@pytest.fixture(scope="module")
def kept(rows):
    return filters.since_cutoff(rows, CUTOFF)


def test_all_messages_parse_to_rows(rows):
    assert rows.count() == 8
    undated = rows.where("time IS NULL").collect()
    assert sorted(r["raw"][:11] for r in undated) == ['not json', '{"host":"h7']


def test_cutoff_is_inclusive_and_offset_aware(kept):
    assert sorted(r["host"] for r in kept.collect()) == ["h2", "h3", "h4", "h5", "h6"]


def test_requests_by_minute_method(kept):
    got = {(utc(r["time_minute"]), r["method"]): r["count"] for r in traffic.requests_by_minute_method(kept).collect()}
    assert got == {(minute(0), "GET"): 2, (minute(0), "POST"): 1, (minute(2), "PUT"): 1}


def test_method_counts(kept):
    assert [(r["method"], r["count"]) for r in traffic.method_counts(kept).collect()] == [
        ("GET", 2),
        ("POST", 1),
        ("PUT", 1),
    ]


def test_top_urls_breaks_ties_by_url(kept):
    assert [(r["url"], r["count"]) for r in traffic.top_urls(kept, 2).collect()] == [("/b", 2), ("/a", 1)]


def test_error_distribution(kept):
    got = {r["response"]: (r["count"], r["share"]) for r in traffic.error_distribution(kept).collect()}
    assert got == {"400": (1, 0.5), "500": (1, 0.5)}


def test_latency_per_minute_has_the_gap(kept):
    got = {utc(r["time_minute"]): r["avg_latency"] for r in traffic.latency_per_minute(kept).collect()}
    assert got == {minute(0): 150.5, minute(1): None, minute(2): 50.0}


def test_recent_rows_in_a_minute(rows):
    in_21_00 = filters.current_minute(rows, "2025-01-23T21:00:30Z").drop("time_minute")
    assert [r["host"] for r in ranking.most_recent(in_21_00, 10).collect()] == ["h3", "h4", "h2"]
    in_21_02 = filters.current_minute(rows, "2025-01-23T21:02:59Z").drop("time_minute")
    assert [r["host"] for r in ranking.newest_first(in_21_02).collect()] == ["h5", "h6"]
    assert filters.current_minute(rows, "2025-01-23T21:01:00Z").count() == 0
