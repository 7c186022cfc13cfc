"""Running aggregates over the message stream, kept as idempotent per-batch partial results.

A running count per event minute must accept records hours or days late, so a
watermark (which would drop them) is not an option, and an unwatermarked
state store would keep every minute ever seen in state and rewrite it in each
checkpoint. Instead each micro-batch is pre-aggregated on its own — a partial
aggregate per task, one small shuffle — and written to ``<store>/batch=<id>``
with overwrite. The streaming checkpoint marks batches done; a batch that is
replayed after a failure rewrites its own folder, so nothing is counted twice.

The current result is a batch aggregate over the partials (sums of counts and
of latency totals), which is exact and cheap: partials hold one row per key per
batch, not one per record.

So that partials don't pile up, the running query folds them: every
``FOLD_BATCHES`` batches it adds them to the last snapshot, writes the sums as a
new one, and puts it in force with a note (:mod:`hitlog.sources.notes`). Results
read one snapshot and the batches after it. A replayed batch that the snapshot
covers is written again and not read. :func:`compact_partials` writes the sums to
another store instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hitlog.functions.numbers import is_error
from hitlog.functions.timeparse import floor_minute
from hitlog.operators.audit import dated_arrivals, lateness_measures
from hitlog.sources.notes import KEEP_SECONDS, Notes
from hitlog.streaming.ingest import LIVE_TRIGGER


# How many partials a result reads beside a snapshot.
FOLD_BATCHES = 50
SNAPSHOTS = "_snapshots"


class RunningAggregate:
    """A keyed aggregate maintained from a stream of parsed log rows.

    ``prepare`` selects and keys the rows of one batch, ``measures`` are
    additive aggregates (counts and sums) of one batch, or maxima for the
    columns named in ``maxima``, ``schema`` is the
    schema of a partial result and ``finish`` turns summed partials into the
    reported result.
    """

    def __init__(
        self,
        prepare: Callable[[DataFrame], DataFrame],
        keys: list[str],
        measures: list[Column],
        schema: T.StructType,
        finish: Callable[[DataFrame], DataFrame],
        maxima: tuple[str, ...] = (),
    ):
        self.prepare = prepare
        self.keys = keys
        self.measures = measures
        self.schema = schema
        self.finish = finish
        self.maxima = maxima

    def partial(self, rows: DataFrame) -> DataFrame:
        """The additive partial result of one batch of rows."""
        return self.prepare(rows).groupBy(*self.keys).agg(*self.measures)

    def start(
        self,
        stream: DataFrame,
        store: str,
        checkpoint: str,
        trigger: dict | None = None,
        per_batch: Callable[[DataFrame], DataFrame] | None = None,
        keep_seconds: float = KEEP_SECONDS,
    ) -> StreamingQuery:
        """Start maintaining partials in ``store`` from a stream of log rows.

        ``per_batch`` turns each micro-batch into log rows first (for example
        parsing raw records); it runs on the batch as an ordinary DataFrame, so
        it may use batch-only steps such as spreading a small batch over the
        cluster. An empty seed partial (``batch=-1``, left alone if present)
        makes the result readable before the first batch completes.
        """
        seed = stream.sparkSession.createDataFrame([], self.schema)
        seed.write.mode("ignore").parquet(f"{store}/batch=-1")

        notes = Notes(stream.sparkSession, store)
        made: list[str] = []

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            rows = per_batch(batch) if per_batch else batch
            self.partial(rows).write.mode("overwrite").parquet(f"{store}/batch={batch_id}")
            made.append(f"{store}/batch={batch_id}")
            if batch_id - notes.newest().get("upto", -1) >= FOLD_BATCHES:
                self.fold(stream.sparkSession, store, notes, batch_id)
                notes.replace(made[:], keep_seconds)
                made[:] = [f"{store}/{notes.newest()['snapshot']}"]

        return (
            stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or LIVE_TRIGGER))
            .start()
        )

    def fold(self, spark: SparkSession, store: str, notes: Notes, upto: int) -> None:
        """Put the sums of all batches up to ``upto`` in their place."""
        snapshot = f"{SNAPSHOTS}/{upto}-{uuid.uuid4().hex[:8]}"
        self.totals(spark, store).write.parquet(f"{store}/{snapshot}")
        notes.write({"upto": upto, "snapshot": snapshot})

    def totals(self, spark: SparkSession, store: str) -> DataFrame:
        """The snapshot and the partials after it, combined per key."""
        note = Notes(spark, store).newest()
        batches = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])
        parts = spark.read.schema(batches).parquet(store).where(F.col("batch") > note.get("upto", -2)).drop("batch")
        if note:
            parts = parts.unionByName(spark.read.schema(self.schema).parquet(f"{store}/{note['snapshot']}"))
        measures = [c for c in self.schema.fieldNames() if c not in self.keys]
        combined = [(F.max if c in self.maxima else F.sum)(c).alias(c) for c in measures]
        return parts.groupBy(*self.keys).agg(*combined)

    def result(self, spark: SparkSession, store: str) -> DataFrame:
        """The current reported result."""
        return self.finish(self.totals(spark, store))


def compact_partials(spark: SparkSession, aggregate: RunningAggregate, store: str, target: str) -> None:
    """Fold all partials of ``store`` into one snapshot partial written to a new ``target`` store.

    Run it while the query is stopped; restart the query on its checkpoint
    with ``target`` as the store.
    """
    aggregate.totals(spark, store).write.mode("errorifexists").parquet(f"{target}/batch=-1")


def _count_field() -> T.StructField:
    return T.StructField("count", T.LongType())


def _by_count(key: str) -> Callable[[DataFrame], DataFrame]:
    return lambda totals: totals.select(key, "count").orderBy(F.desc("count"), F.asc(key))


def method_counts() -> RunningAggregate:
    """Requests per method over the whole stream, whatever the record's time."""
    return RunningAggregate(
        prepare=lambda rows: rows.where(F.col("method").isNotNull()),
        keys=["method"],
        measures=[F.count(F.lit(1)).alias("count")],
        schema=T.StructType([T.StructField("method", T.StringType()), _count_field()]),
        finish=_by_count("method"),
    )


def requests_by_minute_method() -> RunningAggregate:
    """Requests per event minute and method; late records count in their own minute."""
    return RunningAggregate(
        prepare=lambda rows: rows.where(
            F.col("time").isNotNull() & F.col("method").isNotNull()
        ).withColumn("time_minute", floor_minute(F.col("time"))),
        keys=["time_minute", "method"],
        measures=[F.count(F.lit(1)).alias("count")],
        schema=T.StructType(
            [
                T.StructField("time_minute", T.TimestampType()),
                T.StructField("method", T.StringType()),
                _count_field(),
            ]
        ),
        finish=lambda totals: totals.select("time_minute", "method", "count"),
    )


def latency_per_minute() -> RunningAggregate:
    """Mean latency per event minute holding records; NULL when all its latencies are NULL."""
    return RunningAggregate(
        prepare=lambda rows: rows.where(F.col("time").isNotNull()).withColumn(
            "time_minute", floor_minute(F.col("time"))
        ),
        keys=["time_minute"],
        measures=[
            F.sum(F.col("latency").cast("long")).alias("latency_sum"),
            F.count("latency").alias("latency_count"),
        ],
        schema=T.StructType(
            [
                T.StructField("time_minute", T.TimestampType()),
                T.StructField("latency_sum", T.LongType()),
                T.StructField("latency_count", T.LongType()),
            ]
        ),
        finish=lambda totals: totals.select(
            "time_minute",
            F.when(
                F.col("latency_count") > 0, F.col("latency_sum") / F.col("latency_count")
            ).alias("avg_latency"),
        ),
    )


def late_rows_by_minute() -> RunningAggregate:
    """Records, late records and the largest delay per event minute; needs the records' ``timestamp``."""
    return RunningAggregate(
        prepare=dated_arrivals,
        keys=["time_minute"],
        measures=lateness_measures(),
        schema=T.StructType(
            [
                T.StructField("time_minute", T.TimestampType()),
                T.StructField("records", T.LongType()),
                T.StructField("late_records", T.LongType()),
                T.StructField("max_delay_seconds", T.DoubleType()),
            ]
        ),
        finish=lambda totals: totals,
        maxima=("max_delay_seconds",),
    )


def _error_shares(totals: DataFrame) -> DataFrame:
    share = F.col("count") / F.sum("count").over(Window.partitionBy())
    return totals.select("response", "count", share.alias("share")).orderBy(
        F.desc("count"), F.asc("response")
    )


def error_distribution() -> RunningAggregate:
    """Error records per status text with shares of all error records."""
    return RunningAggregate(
        prepare=lambda rows: rows.where(is_error(F.col("response"))),
        keys=["response"],
        measures=[F.count(F.lit(1)).alias("count")],
        schema=T.StructType([T.StructField("response", T.StringType()), _count_field()]),
        finish=_error_shares,
    )


def top_urls(k: int) -> RunningAggregate:
    """The ``k`` most requested URLs of the stream so far, with rank 1..k."""

    def finish(totals: DataFrame) -> DataFrame:
        order = [F.desc("count"), F.asc("url")]
        top = totals.orderBy(*order).limit(k)
        return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "url", "count")

    return RunningAggregate(
        prepare=lambda rows: rows.where(F.col("url").isNotNull()),
        keys=["url"],
        measures=[F.count(F.lit(1)).alias("count")],
        schema=T.StructType([T.StructField("url", T.StringType()), _count_field()]),
        finish=finish,
    )
