"""Streams equal batch results across restarts, late deliveries and replayed micro-batches."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from hitlog.functions.wire import parse_records
from hitlog.schema import LOG_SCHEMA, RECORD_SCHEMA
from hitlog.session import configure
from hitlog.sources.topic import read_messages_text, record_file_stream
from hitlog.streaming import running
from hitlog.streaming.ingest import DRAIN_TRIGGER
from hitlog.streaming.publish import start_publish_text

# Made-up log messages for the test; the first four arrive late, after the other four.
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


def records(spark, items):
    rows = [(None, v, "web-access", 0, o, datetime(2025, 1, 23, 22, 0, o), 1) for o, v in items]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def deliver(spark, landing, name, items):
    records(spark, items).coalesce(1).write.parquet(os.path.join(landing, name))


def multiset(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_running_counts_are_not_doubled_by_a_replayed_batch(spark, scratch):
    configure(spark)
    landing, store, ck = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck"
    aggregate = running.requests_by_minute_method()
    deliver(spark, landing, "d1", list(enumerate(MESSAGES))[4:])
    parsed = parse_records(record_file_stream(spark, f"{landing}/*"))
    aggregate.start(parsed, store, ck, DRAIN_TRIGGER).awaitTermination()

    # A crash after writing batch 0 but before committing it: the batch is replayed on restart.
    for name in ("0", ".0.crc"):
        if os.path.exists(os.path.join(ck, "commits", name)):
            os.remove(os.path.join(ck, "commits", name))
    deliver(spark, landing, "d2", list(enumerate(MESSAGES))[:4])
    parsed = parse_records(record_file_stream(spark, f"{landing}/*"))
    aggregate.start(parsed, store, ck, DRAIN_TRIGGER).awaitTermination()
    parsed = parse_records(record_file_stream(spark, f"{landing}/*"))
    aggregate.start(parsed, store, ck, DRAIN_TRIGGER).awaitTermination()

    got = {(str(r["time_minute"]), r["method"]): r["count"] for r in aggregate.result(spark, store).collect()}
    everything = parse_records(records(spark, list(enumerate(MESSAGES))))
    want = {
        (str(r["time_minute"]), r["method"]): r["count"]
        for r in everything.where(F.col("time").isNotNull() & F.col("method").isNotNull())
        .groupBy(F.date_trunc("minute", "time").alias("time_minute"), "method")
        .count()
        .collect()
    }
    assert got == want


def test_running_aggregate_is_readable_before_any_batch(spark, scratch):
    configure(spark)
    aggregate = running.latency_per_minute()
    os.makedirs(f"{scratch}/nothing-yet", exist_ok=True)
    empty = spark.readStream.schema(RECORD_SCHEMA).parquet(f"{scratch}/nothing-yet")
    aggregate.start(parse_records(empty), f"{scratch}/store", f"{scratch}/ck", DRAIN_TRIGGER).awaitTermination()
    assert aggregate.result(spark, f"{scratch}/store").count() == 0


def test_publish_stream_writes_each_row_once(spark, scratch):
    configure(spark)
    landing, out, ck = f"{scratch}/rows", f"{scratch}/out", f"{scratch}/ck"
    # Made-up stored rows for the test: the same request twice.
    stored = [
        ("h1", datetime(2025, 1, 20, 14, 7, 1), "2025-01-20-14-07", "GET", "/a", "200", 5, None, "ua", 3),
        ("h1", datetime(2025, 1, 20, 14, 7, 1), "2025-01-20-14-07", "GET", "/a", "200", 5, None, "ua", 3),
    ]
    rows = spark.createDataFrame(stored, LOG_SCHEMA)
    rows.coalesce(1).write.parquet(f"{landing}/d1")
    stream = spark.readStream.schema(LOG_SCHEMA).parquet(f"{landing}/*")
    start_publish_text(stream, out, ck, DRAIN_TRIGGER).awaitTermination()
    rows.limit(1).coalesce(1).write.parquet(f"{landing}/d2")
    stream = spark.readStream.schema(LOG_SCHEMA).parquet(f"{landing}/*")
    start_publish_text(stream, out, ck, DRAIN_TRIGGER).awaitTermination()
    published = [r["value"] for r in read_messages_text(spark, out).collect()]
    assert len(published) == 3
    assert all('"referrer"' not in v and '"time":"2025-01-20T14:07:01.000000+00:00"' in v for v in published)


def test_live_refresh_equals_live_dashboard(spark, small_dir):
    from hitlog.plans import reports
    from hitlog.streaming import jobs

    refreshed = jobs.live_refresh(spark, small_dir)
    direct = reports.live_dashboard(spark, small_dir)
    assert refreshed.columns == ["panel", "time", "time_minute", "label", "value"]
    assert multiset(refreshed) == multiset(direct)
    panels = Counter(r["panel"] for r in direct.collect())
    assert set(panels) == {"latency_points", "requests_by_minute_method", "method_counts", "top_urls", "error_distribution"}


def test_store_ingest_leaves_out_undated_records(spark, scratch):
    from hitlog.streaming.ingest import start_store_ingest

    configure(spark)
    landing = f"{scratch}/landing"
    deliver(spark, landing, "d1", list(enumerate(MESSAGES)))
    stream = record_file_stream(spark, f"{landing}/*")
    query = start_store_ingest(stream, "parquet", {"path": f"{scratch}/store"}, f"{scratch}/ck", DRAIN_TRIGGER)
    query.awaitTermination()
    stored = spark.read.schema(LOG_SCHEMA).parquet(f"{scratch}/store")
    assert stored.columns == list(LOG_SCHEMA.fieldNames())
    assert stored.count() == 6 and stored.where(F.col("time").isNull()).count() == 0


def test_kafka_options():
    from hitlog.sources.topic import kafka_sink_options, kafka_source_options

    source = kafka_source_options("broker:9092", "web-access", max_offsets_per_trigger=50000, min_partitions=64)
    assert source["subscribe"] == "web-access" and source["startingOffsets"] == "latest"
    assert source["maxOffsetsPerTrigger"] == "50000" and source["minPartitions"] == "64"
    assert kafka_sink_options("broker:9092", "web-access")["topic"] == "web-access"


def test_compacted_partials_give_the_same_result(spark, scratch):
    configure(spark)
    landing, store, ck = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck"
    aggregate = running.error_distribution()
    for i, part in enumerate((MESSAGES[:3], MESSAGES[3:6], MESSAGES[6:])):
        deliver(spark, landing, f"d{i}", [(MESSAGES.index(m), m) for m in part])
        parsed = parse_records(record_file_stream(spark, f"{landing}/*"))
        aggregate.start(parsed, store, ck, DRAIN_TRIGGER).awaitTermination()
    before = multiset(aggregate.result(spark, store))
    compacted = f"{scratch}/compacted"
    running.compact_partials(spark, aggregate, store, compacted)
    assert multiset(aggregate.result(spark, compacted)) == before
    assert before == Counter({("404", 1, 0.25): 1, ("400", 1, 0.25): 1, ("500", 2, 0.5): 1})
    assert len(os.listdir(compacted)) == 1

    # Restarted on the same checkpoint with the compacted store, the stream continues from there.
    deliver(spark, landing, "d9", [(20, MESSAGES[2]), (21, MESSAGES[4])])
    parsed = parse_records(record_file_stream(spark, f"{landing}/*"))
    aggregate.start(parsed, compacted, ck, DRAIN_TRIGGER).awaitTermination()
    after = multiset(aggregate.result(spark, compacted))
    assert after == Counter({("404", 1, 1 / 6): 1, ("400", 2, 2 / 6): 1, ("500", 3, 3 / 6): 1})


def test_stream_location_for_files_and_directories(tmp_path):
    from hitlog.sources.tables import stream_location

    (tmp_path / "log_messages.parquet").write_bytes(b"")
    (tmp_path / "log_store.parquet").mkdir()
    assert stream_location(str(tmp_path), "log_messages") == (str(tmp_path), "log_messages.parquet")
    assert stream_location(str(tmp_path), "log_store") == (f"{tmp_path}/log_store.parquet", None)
    assert stream_location("s3a://bucket/logs/", "log_store") == ("s3a://bucket/logs/log_store.parquet", None)


def test_running_aggregate_over_several_micro_batches(spark, scratch):
    configure(spark)
    landing, store, ck = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck"
    items = list(enumerate(MESSAGES))
    os.makedirs(landing)
    for i, part in enumerate((items[:3], items[3:6], items[6:])):
        records(spark, part).coalesce(1).write.mode("append").parquet(landing)
    stream = record_file_stream(spark, landing, max_files_per_trigger=1)
    aggregate = running.method_counts()
    aggregate.start(parse_records(stream), store, ck, DRAIN_TRIGGER).awaitTermination()
    batches = [d for d in os.listdir(store) if d.startswith("batch=") and d != "batch=-1"]
    assert len(batches) == 3
    got = {r["method"]: r["count"] for r in aggregate.result(spark, store).collect()}
    assert got == {"GET": 4, "POST": 1, "PUT": 1}


def test_running_totals_are_folded_while_the_query_runs(spark, scratch, monkeypatch):
    configure(spark)
    monkeypatch.setattr(running, "FOLD_BATCHES", 3)
    landing, store, ck = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck"
    os.makedirs(landing)
    aggregate = running.method_counts()

    def run(keep_seconds):
        stream = parse_records(record_file_stream(spark, landing, max_files_per_trigger=1))
        aggregate.start(stream, store, ck, DRAIN_TRIGGER, keep_seconds=keep_seconds).awaitTermination()
        return {r["method"]: r["count"] for r in aggregate.result(spark, store).collect()}

    for _ in range(8):
        records(spark, [(0, MESSAGES[0]), (1, MESSAGES[2])]).coalesce(1).write.mode("append").parquet(landing)
    assert run(0.0) == {"GET": 8, "POST": 8}
    assert sorted(d for d in os.listdir(store) if d.startswith("batch")) == ["batch=-1", "batch=6", "batch=7"]

    # A crash after a batch was folded but before it was committed: it is replayed on restart.
    for n in (5, 6, 7):
        for name in (f"{n}", f".{n}.crc"):
            os.remove(os.path.join(ck, "commits", name)) if os.path.exists(os.path.join(ck, "commits", name)) else None
    assert run(3600.0) == {"GET": 8, "POST": 8}
    records(spark, [(2, MESSAGES[0])]).coalesce(1).write.mode("append").parquet(landing)
    assert run(3600.0) == {"GET": 9, "POST": 8}
