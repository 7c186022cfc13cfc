"""Partitioned writes: backfill reruns, lake round trips, range pruning, compaction and the raw archive."""

from __future__ import annotations

import glob
import os
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from hitlog.functions.wire import encode_wire, parse_records
from hitlog.schema import LOG_COLUMNS, LOG_SCHEMA, PARTITION_COLUMNS, RAW_ARCHIVE_SCHEMA, RECORD_SCHEMA
from hitlog.session import configure
from hitlog.sources import lake
from hitlog.sources.tables import read_log_store


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def multiset(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def local(path: str) -> str:
    return path.replace("file:", "")


# Made-up stored rows for the test: an hour boundary, a repeat, a NULL time, a drifted key.
STORE_ROWS = [
    ("h1", utc(2025, 1, 19, 23, 59, 59), "2025-01-19-23-59", "GET", "/a", "200", 1, "-", "ua", 5),
    ("h1", utc(2025, 1, 19, 23, 59, 59), "2025-01-19-23-59", "GET", "/a", "200", 1, "-", "ua", 5),
    ("h2", utc(2025, 1, 20, 0, 0, 0), "2025-01-19-19-00", "POST", "/b", "404", None, None, "", -1),
    ("h3", utc(2025, 1, 20, 13, 30, 0), "2025-01-20-13-30", "GET", "/c", "500", 3, "-", "ua", None),
    (None, None, None, None, None, None, None, None, None, None),
    ("h4", utc(2025, 1, 21, 0, 0, 0), "2025-01-21-00-00", "GET", "/d", "200", 4, "-", "ua", 7),
]


@pytest.fixture(scope="module")
def store(spark):
    configure(spark)
    return spark.createDataFrame(STORE_ROWS, LOG_SCHEMA)


def test_archive_round_trip(spark, store, scratch):
    path = f"{scratch}/lake"
    lake.archive_rows(store, path, "store")
    back = lake.read_lake(spark, path)
    assert back.columns == LOG_COLUMNS + PARTITION_COLUMNS
    assert multiset(back.select(*LOG_COLUMNS)) == multiset(store)
    null_part = back.where(F.col("time").isNull()).select(*PARTITION_COLUMNS).collect()
    assert [tuple(r) for r in null_part] == [(None, None)]
    assert glob.glob(f"{local(path)}/log_date=__HIVE_DEFAULT_PARTITION__/*")


def test_range_read_prunes_partitions(spark, store, scratch):
    path = f"{scratch}/lake"
    lake.archive_rows(store, path, "store")
    day = lake.read_lake_range(spark, path, "2025-01-20T00:00:00Z", "2025-01-21T00:00:00Z")
    assert sorted(r["host"] for r in day.collect()) == ["h2", "h3"]
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "log_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    # An unreadable file outside the range: the read succeeds only if that partition is skipped.
    outside = glob.glob(f"{local(path)}/log_date=2025-01-21/log_hour=0/load=*")[0]
    with open(f"{outside}/part-99999-corrupt.parquet", "wb") as fh:
        fh.write(b"not parquet")
    again = lake.read_lake_range(spark, path, "2025-01-20T00:00:00Z", "2025-01-21T00:00:00Z")
    assert again.count() == 2


def test_hour_partition_predicate_across_days():
    expr = str(lake.hour_partitions("2025-01-19T22:30:00Z", "2025-01-21T01:00:00Z")._jc.toString())
    assert "2025-01-19" in expr and "2025-01-21" in expr


def test_compaction_keeps_rows_and_cuts_files(spark, tiny_dir, scratch):
    configure(spark)
    source = f"{scratch}/small"
    rows = lake.with_partitions(read_log_store(spark, tiny_dir)).repartition(4)
    rows.write.partitionBy(*PARTITION_COLUMNS).parquet(source)
    before = sorted(glob.glob(f"{local(source)}/**/*.parquet", recursive=True))
    target = f"{scratch}/compact"
    lake.compact(spark, source, target)
    assert multiset(lake.read_lake(spark, target)) == multiset(lake.read_lake(spark, source))
    after = glob.glob(f"{local(target)}/**/*.parquet", recursive=True)
    per_partition = Counter(os.path.dirname(f) for f in after)
    assert len(after) < len(before) and max(per_partition.values()) <= 2
    assert sorted(glob.glob(f"{local(source)}/**/*.parquet", recursive=True)) == before


def test_raw_archive_keeps_bytes_and_reruns_cleanly(spark, scratch):
    configure(spark)
    # Made-up topic records for the test: a JSON payload, invalid bytes, empty and NULL values.
    made = [
        (None, b'{"a":1}', "t", 0, 1, datetime(2025, 1, 23, 23, 59, 59), 1),
        (None, b"\xff\x00", "t", 0, 2, datetime(2025, 1, 24, 0, 0, 0), 1),
        (None, b"", "t", 1, 1, datetime(2025, 1, 24, 0, 0, 1), 1),
        (None, None, "t", 1, 2, datetime(2025, 1, 24, 0, 0, 1), 1),
    ]
    records = spark.createDataFrame(made, RECORD_SCHEMA)
    path = f"{scratch}/raw"
    lake.archive_records(records, path, "first")
    lake.archive_records(records, path, "first")
    back = lake.read_partitioned(spark, path, RAW_ARCHIVE_SCHEMA).collect()
    assert sorted((r["partition"], r["offset"], None if r["value"] is None else bytes(r["value"])) for r in back) == [
        (0, 1, b'{"a":1}'),
        (0, 2, b"\xff\x00"),
        (1, 1, b""),
        (1, 2, None),
    ]
    assert sorted({(str(r["arrive_date"]), r["arrive_hour"]) for r in back}) == [("2025-01-23", 23), ("2025-01-24", 0)]


def test_wire_round_trip(spark, small_dir):
    configure(spark)
    rows = read_log_store(spark, small_dir)
    messages = encode_wire(rows)
    records = messages.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    back = parse_records(records).select(*[c for c in LOG_COLUMNS if c != "time_bucket"])
    dated = rows.select(*[c for c in LOG_COLUMNS if c != "time_bucket"])
    assert multiset(back.where(F.col("time").isNotNull())) == multiset(dated.where(F.col("time").isNotNull()))
    texts = messages.select(
        F.sum(F.col("value").contains('"referrer"').cast("int")).alias("referrer"),
        F.sum(F.col("value").contains('"time_bucket"').cast("int")).alias("bucket"),
        F.sum(F.col("value").rlike('"time":"[0-9-]{10}T[0-9:]{8}[.][0-9]{6}[+]00:00"').cast("int")).alias("wire_time"),
    ).first()
    dated_count = rows.where(F.col("time").isNotNull()).count()
    assert texts["referrer"] > 0 and texts["bucket"] == 0 and texts["wire_time"] == dated_count


def test_read_bucket_reads_one_hour(spark, store, scratch):
    path = f"{scratch}/lake"
    lake.archive_rows(store, path, "store")
    rows = lake.read_bucket(spark, path, "2025-01-20-13-30")
    assert [r["host"] for r in rows.collect()] == ["h3"]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PushedFilters: [" in plan and "time_bucket" in plan


def test_compaction_of_one_day(spark, store, scratch):
    path, target = f"{scratch}/lake", f"{scratch}/day"
    lake.archive_rows(store, path, "store")
    lake.compact(spark, path, target, start="2025-01-20T00:00:00Z", end="2025-01-21T00:00:00Z")
    assert sorted(r["host"] for r in lake.read_lake(spark, target).collect()) == ["h2", "h3"]


def test_partitioned_writes_rebalance_by_hour(spark, scratch):
    configure(spark)
    # Made-up requests for the test: one busy hour and one quiet hour, spread over many tasks.
    busy = [("h%d" % i, utc(2025, 1, 20, 14, i % 60, i % 60), None, "GET", "/health", "200", i, "-", "ua", 1) for i in range(400)]
    quiet = [("c", utc(2025, 1, 20, 3, 0, 0), None, "GET", "/", "200", 1, "-", "ua", 1)]
    rows = spark.createDataFrame(busy + quiet, LOG_SCHEMA).repartition(16)
    path = f"{scratch}/lake"
    lake.archive_rows(rows, path, "store")
    files = Counter(os.path.dirname(f) for f in glob.glob(f"{local(path)}/*/*/*/*.parquet"))
    assert len(files) == 2 and max(files.values()) == 1
    assert lake.read_lake(spark, path).count() == 401


# Made-up deliveries for the test: both touch the same hour and hold a record that cannot be dated.
DELIVERIES = [
    [b'{"host":"a","time":"2025-01-23T10:00:00Z"}', b'{"host":"b","time":"2025-01-23T11:00:00Z"}', b"junk"],
    [b'{"host":"c","time":"2025-01-23T10:59:00Z"}', b"more junk"],
]


def delivery(spark, number: int):
    rows = [(None, v, "t", number, i, datetime(2025, 1, 23, 12), 1) for i, v in enumerate(DELIVERIES[number])]
    return spark.createDataFrame(rows, RECORD_SCHEMA)
