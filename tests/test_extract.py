"""Typing rules of text extracts, and reading a CSV extract with a declared schema."""

from __future__ import annotations

import glob
from datetime import datetime, timezone

import pytest

from hitlog.schema import EXTRACT_TEXT_SCHEMA, LOG_COLUMNS
from hitlog.session import configure
from hitlog.sources.extract import read_extract_csv, type_extract, write_extract_csv

# Made-up extract lines for the test: (time, bytes, latency, response, method).
LINES = [
    ("2025-01-23 21:00:00.123456+00:00", "5120", "80", "404", "GET"),
    ("2025-01-23T23:30:00.5+02:30", "5120.0", "80.0", "404.0", "GET "),
    ("2025-01-23 21:00:00", "12.5", "12.5", "5xx", ""),
    ("NaT", "", " 80", "", "get"),
    ("bad", "n/a", "n/a", "oops", None),
    ("", "-3", "-3", " 500", "POST"),
    (None, "1e3", "1e3", None, "PUT"),
]


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def typed(spark):
    configure(spark)
    rows = [("h", t, "b", m, "/u", r, b, "-", "ua", lat) for t, b, lat, r, m in LINES]
    text = spark.createDataFrame(rows, EXTRACT_TEXT_SCHEMA)
    return [r.asDict() for r in type_extract(text).collect()]


def t_utc(value):
    return None if value is None else value.astimezone(timezone.utc)


def test_time(typed):
    assert t_utc(typed[0]["time"]) == utc(2025, 1, 23, 21, 0, 0, 123456)
    assert t_utc(typed[1]["time"]) == utc(2025, 1, 23, 21, 0, 0, 500000)
    assert t_utc(typed[2]["time"]) == utc(2025, 1, 23, 21, 0, 0)
    assert [r["time"] for r in typed[3:]] == [None] * 4


def test_bytes_whole_numbers_only(typed):
    assert [r["bytes"] for r in typed] == [5120, 5120, None, None, None, -3, None]


def test_latency_decimals(typed):
    assert [r["latency"] for r in typed] == [80.0, 80.0, 12.5, 80.0, None, -3.0, None]


def test_text_kept_and_empty_is_null(typed):
    assert [r["method"] for r in typed] == ["GET", "GET ", None, "get", None, "POST", "PUT"]
    assert [r["response"] for r in typed] == ["404", "404.0", "5xx", None, "oops", " 500", None]


def test_csv_round_trip_keeps_microseconds(spark, scratch):
    configure(spark)
    typed_rows = type_extract(spark.createDataFrame([("h", LINES[0][0], "k", "GET", "/u", "404", "7", "-", "ua", "80")], EXTRACT_TEXT_SCHEMA))
    path = f"{scratch}/extract"
    write_extract_csv(typed_rows, path)
    loaded = type_extract(read_extract_csv(spark, path))
    assert loaded.columns == LOG_COLUMNS
    row = loaded.first()
    assert t_utc(row["time"]) == utc(2025, 1, 23, 21, 0, 0, 123456)
    assert row["bytes"] == 7 and row["latency"] == 80.0 and row["response"] == "404"


def test_csv_keeps_commas_and_quotes(spark, scratch):
    configure(spark)
    ua = 'Mozilla/5.0 (X11; Linux x86_64) AppleWebKit/537.36 (KHTML, like Gecko) "quoted"'
    url = '/search?q=a,b&x="y"'
    text = spark.createDataFrame([("h", LINES[0][0], "k", "GET", url, "200", "7", "-", ua, "80")], EXTRACT_TEXT_SCHEMA)
    path = f"{scratch}/quoted"
    write_extract_csv(type_extract(text), path)
    written = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{path}/*.csv"))
    assert '""quoted""' in written
    row = type_extract(read_extract_csv(spark, path)).first()
    assert row["useragent"] == ua and row["url"] == url


def test_cutoff_with_extreme_offsets(spark):
    from hitlog.sources.extract import extract_since

    configure(spark)
    times = [
        "2025-01-23T09:00:00-12:00",
        "2025-01-24T10:59:59+14:00",
        "2025-01-24T11:00:00+14:00",
        "2025-01-23T03:00:00-18:00",
        "2025-01-22T03:00:00-18:00",
        "2025-01-23 20:59:59.999999",
        "2025-01-23 21:00:00",
        "NaT",
        "",
        None,
    ]
    text = spark.createDataFrame([(f"h{i}", t, None, "GET", "/", "200", "1", "-", "ua", "1") for i, t in enumerate(times)], EXTRACT_TEXT_SCHEMA)
    kept = sorted(r["host"] for r in extract_since(text, "2025-01-23T21:00:00Z").collect())
    assert kept == ["h0", "h2", "h3", "h6"]
