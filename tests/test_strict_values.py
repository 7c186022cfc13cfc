"""Payloads that are almost JSON objects, and integers beyond 32 bits."""

from __future__ import annotations

from datetime import datetime

from hitlog.functions.wire import parse_records
from hitlog.operators.audit import payload_defect_counts
from hitlog.operators.filters import error_rows
from hitlog.operators.ranking import newest_first
from hitlog.schema import LOG_SCHEMA, RECORD_SCHEMA
from hitlog.session import configure

TIME = b'"time":"2025-01-23T10:00:00Z"'

# Made-up payloads for the test, each with whether it is one JSON object.
PAYLOADS = [
    (b"{" + TIME + b',"response":"200","bytes":"3000000000","latency":3000000000}', True),
    (b"{" + TIME + b',"response":"200","latency":"67"}', True),
    (b" {" + TIME + b',"response":"99999999999"}\n', True),
    (b"{" + TIME + b"} {" + TIME + b"}", False),
    (b"{" + TIME + b"}}", False),
    (b"{" + TIME + b',"latency":NaN}', False),
    (b"{" + TIME + b'},"x":{}', False),
    (b"{" + TIME + b'},"end":1},{"z":1}', False),
    (b"{" + TIME + b'},{"payload_hash":1}', False),
    (b"{" + TIME + b'}],[{"z":1}', False),
    (b"{" + TIME + b"},{" + TIME + b"}", False),
    (b"\t{" + TIME + b',"response":"200","end":"x","payload_hash":"7"}\r\n', True),
]


def test_only_whole_objects_are_parsed(spark):
    configure(spark)
    rows = [(None, v, "t", 0, i, datetime(2025, 1, 23), 1) for i, (v, _) in enumerate(PAYLOADS)]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    parsed = {r["offset"]: r["time"] is not None for r in parse_records(records, ["offset"]).collect()}
    assert [parsed[i] for i in range(len(PAYLOADS))] == [whole for _, whole in PAYLOADS]
    counts = {r["problem"]: r["messages"] for r in payload_defect_counts(records).collect()}
    assert counts == {"not_object": 8, "no_time": 0, "bad_bytes": 0, "bad_latency": 1, "bad_response": 0}


def test_statuses_have_no_upper_bound(spark):
    made = [(None, None, None, None, None, s, None, None, None, None) for s in ("99999999999", "400", "399", "4e2", None)]
    rows = spark.createDataFrame(made, LOG_SCHEMA)
    assert sorted(r["response"] for r in error_rows(rows).collect()) == ["400", "99999999999"]


def test_newest_first_keeps_its_order_without_broadcasts(spark):
    made = [("h", datetime(2025, 1, 20, 14, 7, i % 60), None, None, f"/{i}", None, i, None, None, None) for i in range(230)]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ranks = [r["rank"] for r in newest_first(spark.createDataFrame(made, LOG_SCHEMA).repartition(7)).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert ranks == list(range(1, 231))
