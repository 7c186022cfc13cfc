"""The live view: six panels of the current minute, renewed by the clock.

A browser that polls a store every few seconds is replaced by a stream of clock
ticks. At every tick the minute that holds the clock's instant is read once and
all its panels are computed, with or without new rows, so a quiet minute shows
as empty and never as an old one. A stream over the log table can take the
clock's place, to refresh whenever rows arrive.

Each refresh writes its panels to one file in a new folder and then puts it in force
with a note (:mod:`hitlog.sources.notes`), so readers always find six panels of
one refresh. Replaced panels stay for a while for readers that began before.

This is deliberately not an append-mode windowed aggregation: a watermark
would hold back exactly the newest minutes the live view exists to show.
Recomputing needs no state and is safe to replay.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hitlog.functions.timeparse import as_utc, floor_minute, minute_start
from hitlog.plans.dashboards import live_panels
from hitlog.schema import BUCKET_FORMAT
from hitlog.sources.lake import read_lake_range
from hitlog.sources.notes import Notes
from hitlog.streaming.ingest import LIVE_TRIGGER

KEEP_SECONDS = 120.0  # how long replaced panels stay for readers that began before


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def log_table_minutes(spark: SparkSession, table_path: str) -> Callable[[datetime, datetime], DataFrame]:
    """A ``read_rows`` for :class:`LiveView` over the partitioned log table.

    Each refresh reads only the hour partition holding the minute.
    """
    return lambda start, end: read_lake_range(spark, table_path, start, end)


class LiveView:
    """Keeps the panels of one minute in ``results``.

    ``read_rows(start, end)`` returns the log rows with ``start <= time < end``
    (a pruned read of the log table).
    """

    def __init__(
        self,
        spark: SparkSession,
        read_rows: Callable[[datetime, datetime], DataFrame],
        results: str,
        top_k: int = 10,
        recent: int = 10,
    ) -> None:
        self.read_rows, self.results, self.top_k, self.recent = read_rows, results.rstrip("/"), top_k, recent
        self.notes = Notes(spark, results)
        self.shown: str | None = None

    def refresh(self, as_of: datetime | str) -> None:
        """Compute all panels of the minute holding ``as_of``, then show them in place of the last ones."""
        start = minute_start(as_of)
        rows = self.read_rows(start, start + timedelta(minutes=1))
        minute = rows.withColumn("time_minute", floor_minute(F.col("time"))).coalesce(1).persist()
        folder = f"{self.results}/refresh-{uuid.uuid4().hex[:12]}"
        key = F.lit(start.strftime(BUCKET_FORMAT)).alias("time_bucket_shown")
        panels = live_panels(minute, self.top_k, self.recent)
        rows = [panel.select(F.lit(name).alias("panel"), "*", key) for name, panel in panels.items()]
        together = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), rows)
        try:
            together.coalesce(1).write.parquet(folder)
        finally:
            minute.unpersist()
        columns = {name: [*panel.columns, "time_bucket_shown"] for name, panel in panels.items()}
        note = {"folder": folder, "refreshed": as_utc(as_of).isoformat(), "schema": together.schema.jsonValue()}
        self.notes.write(note | {"columns": columns})
        if self.shown:
            self.notes.replace([self.shown], KEEP_SECONDS)
        self.shown = folder


def shown_panels(spark: SparkSession, results: str) -> dict[str, DataFrame]:
    """The panels that the live view in ``results`` shows now, all of one refresh."""
    note = Notes(spark, results).newest()
    rows = spark.read.schema(T.StructType.fromJson(note["schema"])).parquet(note["folder"])
    return {name: rows.where(F.col("panel") == name).select(*columns) for name, columns in note["columns"].items()}


def clock_ticks(spark: SparkSession) -> DataFrame:
    """A stream that always has a new ``timestamp``, whatever happens to the log."""
    return spark.readStream.format("rate").load()


def start_live_view(
    ticks: DataFrame,
    view: LiveView,
    checkpoint: str,
    trigger: dict | None = None,
    after: Callable[[datetime], None] = lambda tick: None,
) -> StreamingQuery:
    """Refresh the live view at every micro-batch of ``ticks``, for its latest ``timestamp``; then call ``after``."""

    def on_tick(batch: DataFrame, batch_id: int) -> None:
        micros = batch.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        if micros is not None:
            tick = datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)
            view.refresh(tick)
            after(tick)

    return (
        ticks.writeStream.foreachBatch(on_tick)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )


def start_live_refresh(
    changes: DataFrame,
    view: LiveView,
    checkpoint: str,
    clock: Callable[[], datetime | str] = utc_now,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Refresh the live view after every micro-batch of ``changes`` (a stream over the log table)."""
    return (
        changes.writeStream.foreachBatch(lambda batch, batch_id: view.refresh(clock()))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )
