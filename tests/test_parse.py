"""Payload parsing: hand-built edge cases, and a brute-force Python parser over whole record dumps."""

from __future__ import annotations

import json
import os
import re
from datetime import datetime, timezone

import pytest

from hitlog.functions.wire import parse_records
from hitlog.schema import RECORD_SCHEMA
from hitlog.session import configure
from hitlog.sources.tables import read_log_messages

ISO = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?", re.ASCII)
INTEGER = re.compile(r"\s*([+-]?\d+)\s*", re.ASCII)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Made-up log messages for the test, one per line, covering boundaries and bad input.
EDGE_MESSAGES = [
    b'{"host":"h1","time":"2025-01-23T20:59:59.999999+00:00","method":"GET","url":"/a","response":"404","bytes":"1","latency":999}',
    b'{"host":"h2","time":"2025-01-23T21:00:00+00:00","method":"GET","url":"/a","response":"200","bytes":"2","referrer":"-","latency":100}',
    b'{"host":"h3","time":"2025-01-23T21:00:59.999999+00:00","method":"POST","url":"/b","response":"400","bytes":"3","referer":"r","latency":201}',
    b'{"host":"h4","time":"2025-01-24T02:30:30+05:30","method":"GET","url":"/b","response":"399","bytes":"12.7","latency":"7"}',
    b'{"host":"h5","time":"2025-01-23T21:02:10+00:00","method":"PUT","url":"/c","response":500,"bytes":"abc","latency":50,"extra":1}',
    b'{"host":"h6","time":"2025-01-23T21:02:10+00:00","response":"oops"}',
    b'{"host":"h7","time":"bad","method":"GET","url":"/a","response":"500","latency":1}',
    b"not json",
    b'{"host":"h9","time":"2025-01-23","bytes":" 512 ","latency":-3}',
    b'{"host":"h10","time":"2025-01-23T21:00:00Z","bytes":512,"latency":12.5}',
    b'{"host":"h11","time":"2025-01-23T21:00:00","bytes":"1e3","latency":null}',
    b'{"host":"h12","time":"2025-01-23 21:00:00.5-08:00","bytes":"-","referer":"x","referrer":"y"}',
    b'{"host":"h13"} trailing',
    b"[]",
    b"",
    None,
    b'{"host":"\xff\xfe","time":"2025-01-23T21:00:00Z"}',
    b'{"host":"h16","time":"2025-01-23T21:00:00Z","url":"/caf\\u00e9","method":"get "}',
    b'{"host": "h17", "time": "2025-01-23T21:00:00+00:00", "meth',
    b"  {\"host\":\"h18\",\"time\":\"2025-02-30T21:00:00Z\"}\n",
]


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def edge_rows(spark):
    configure(spark)
    records = spark.createDataFrame(
        [(None, v, "web-access", 0, i, datetime(2025, 1, 23), 1) for i, v in enumerate(EDGE_MESSAGES)],
        RECORD_SCHEMA,
    )
    rows = parse_records(records, keep=["offset"]).orderBy("offset").collect()
    return {r["offset"]: r for r in rows}


def as_utc(value):
    return None if value is None else value.replace(tzinfo=None).astimezone(timezone.utc)


def test_every_record_gives_one_row(edge_rows):
    assert len(edge_rows) == len(EDGE_MESSAGES)


def test_times_and_offsets(edge_rows):
    assert as_utc(edge_rows[1]["time"]) == utc(2025, 1, 23, 21, 0, 0)
    assert as_utc(edge_rows[3]["time"]) == utc(2025, 1, 23, 21, 0, 30)
    assert as_utc(edge_rows[10]["time"]) == utc(2025, 1, 23, 21, 0, 0)
    assert as_utc(edge_rows[11]["time"]) == utc(2025, 1, 24, 5, 0, 0, 500000)
    assert edge_rows[3]["time_bucket"] == "2025-01-23-21-00"
    for bad in (6, 7, 8, 12, 13, 14, 15, 16, 18, 19):
        assert edge_rows[bad]["time"] is None, bad


def test_referer_spellings(edge_rows):
    assert edge_rows[1]["referer"] == "-"
    assert edge_rows[2]["referer"] == "r"
    assert edge_rows[11]["referer"] == "x"
    assert edge_rows[0]["referer"] is None


def test_numbers(edge_rows):
    assert edge_rows[3]["bytes"] is None and edge_rows[3]["latency"] is None
    assert edge_rows[4]["bytes"] is None and edge_rows[4]["response"] == "500"
    assert edge_rows[8]["bytes"] == 512 and edge_rows[8]["latency"] == -3
    assert edge_rows[9]["bytes"] == 512 and edge_rows[9]["latency"] is None
    assert edge_rows[10]["bytes"] is None
    assert edge_rows[11]["bytes"] is None


def test_text_kept_exactly(edge_rows):
    assert edge_rows[17]["url"] == "/café"
    assert edge_rows[17]["method"] == "get "


def test_non_objects_are_all_null_and_keep_raw(edge_rows):
    for i in (7, 12, 13, 14, 15, 16, 18):
        row = edge_rows[i]
        assert all(row[c] is None for c in ("host", "time", "method", "url", "response", "bytes", "latency")), i
    assert edge_rows[7]["raw"] == "not json"
    assert edge_rows[14]["raw"] == ""
    assert edge_rows[15]["raw"] is None
    assert edge_rows[6]["raw"].startswith('{"host":"h7"')
    assert edge_rows[0]["raw"] is None


def brute_force(value: bytes | None) -> dict:
    """Parse one payload with the standard library, by the same rules."""
    out = dict.fromkeys(
        ["host", "time", "time_bucket", "method", "url", "response", "bytes", "referer", "useragent", "latency", "raw"]
    )
    obj = None
    text = None
    if value is not None:
        try:
            text = value.decode("utf-8")
        except UnicodeDecodeError:
            text = None
    if text:
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
    if isinstance(obj, dict):

        def as_text(v):
            if v is None or isinstance(v, (dict, list)):
                return None if v is None else "<nested>"
            if isinstance(v, bool):
                return "true" if v else "false"
            if isinstance(v, float):
                return repr(v)
            return str(v)

        for key in ("host", "method", "url", "response", "useragent"):
            out[key] = as_text(obj.get(key))
        referer = as_text(obj.get("referer"))
        out["referer"] = referer if referer is not None else as_text(obj.get("referrer"))
        t = obj.get("time")
        if isinstance(t, str) and ISO.fullmatch(t):
            try:
                parsed = datetime.fromisoformat(t.replace("Z", "+00:00"))
                parsed = parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
                out["time"] = parsed.astimezone(timezone.utc)
            except ValueError:
                pass
        b = as_text(obj.get("bytes"))
        m = INTEGER.fullmatch(b) if b is not None else None
        if m and INT_MIN <= int(m.group(1)) <= INT_MAX:
            out["bytes"] = int(m.group(1))
        lat = obj.get("latency")
        if isinstance(lat, int) and not isinstance(lat, bool) and INT_MIN <= lat <= INT_MAX:
            out["latency"] = lat
    if out["time"] is not None:
        out["time_bucket"] = out["time"].strftime("%Y-%m-%d-%H-%M")
    else:
        out["raw"] = text
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_dump_matches_brute_force(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(tables_dir):
        pytest.skip("no such tables folder")
    configure(spark)
    records = read_log_messages(spark, tables_dir)
    raw = {(r["partition"], r["offset"]): r["value"] for r in records.select("partition", "offset", "value").collect()}
    parsed = parse_records(records, keep=["partition", "offset"]).collect()
    assert len(parsed) == records.count()
    mismatches = []
    for row in parsed:
        value = raw[(row["partition"], row["offset"])]
        want = brute_force(None if value is None else bytes(value))
        got = row.asDict()
        got["time"] = as_utc(got["time"])
        for key, expected in want.items():
            if expected == "<nested>":
                continue
            if got[key] != expected:
                mismatches.append((row["partition"], row["offset"], key, got[key], expected))
    assert not mismatches, mismatches[:10]


def test_parse_is_one_projection(spark):
    configure(spark)
    records = spark.createDataFrame([], RECORD_SCHEMA)
    plan = parse_records(records)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_parse_runs_on_a_stream(spark, scratch):
    configure(spark)
    stream = spark.readStream.schema(RECORD_SCHEMA).parquet(scratch)
    assert parse_records(stream).isStreaming


def test_times_mean_utc_in_any_session_zone(spark):
    from pyspark.sql import functions as F

    from hitlog.functions.timeparse import iso_instant

    configure(spark)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        texts = ["2025-01-23T21:00:00", "2025-01-23 21:00:00.5", "2025-01-23T21:00:00Z", "2025-01-23T22:00:00+01:00", "2025-01-23"]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = [r[0] for r in df.select(F.unix_micros(iso_instant(F.col("t")))).collect()]
        base = 1737666000000000
        assert got == [base, base + 500000, base, base, None]
    finally:
        configure(spark)
