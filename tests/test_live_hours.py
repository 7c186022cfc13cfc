"""The live view reads one hour of the stored log, not all of it."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hitlog.schema import LOG_SCHEMA
from hitlog.session import configure
from hitlog.streaming import jobs


def test_a_refresh_reads_one_hour_of_the_stored_log(spark, scratch):
    configure(spark)
    noon = datetime(2025, 1, 20, 12, 0, tzinfo=timezone.utc)
    # Made-up requests: two in the minute, one an hour later, one without a time.
    times = [noon, noon + timedelta(seconds=59), noon + timedelta(hours=1), None]
    rows = [("h", time, None, "GET", "/a", "200", 5, "-", "-", 9) for time in times]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{scratch}/log_store.parquet")
    minute = jobs.hourly_minutes(spark, scratch)(noon, noon + timedelta(minutes=1))
    assert minute.count() == 2
    plan = minute._jdf.queryExecution().executedPlan().toString()
    assert "log_hour" in plan.split("PartitionFilters: [")[1].split("]")[0]
