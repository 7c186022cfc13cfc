"""Continuous ingest: topic records to the partitioned log table, every 10 seconds.

The stream applies the same transform as the batch backfill and adds to the same
table (:func:`hitlog.plans.ingest.backfill`). Each micro-batch is a delivery
named after the stream and the batch, so a batch that is replayed after a crash
replaces its own rows, and backfills and other streams can write to the table
too. The checkpoint records which offsets (or files) each batch covered. Readers
may briefly see part of a batch that is being written. No state is kept, so a
record hours late simply lands in its own event-time partition. While the stream
runs, its small deliveries are merged (:mod:`hitlog.streaming.folding`).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hitlog.functions.wire import parse_records
from hitlog.plans.ingest import backfill
from hitlog.schema import INGEST_SCHEMA, LOG_COLUMNS, PARTITION_COLUMNS
from hitlog.session import configure
from hitlog.sources.lake import LOAD_COLUMN, archive_records, archive_rows, with_partitions, write_partitioned
from hitlog.sources.tables import spread
from hitlog.streaming.folding import StreamFolds

# The trigger of the live ingest: one micro-batch every 10 seconds.
LIVE_TRIGGER = {"processingTime": "10 seconds"}

# A trigger that drains everything available, then stops (backlogs and tests).
DRAIN_TRIGGER = {"availableNow": True}

# The column that tells payloads apart in a table without repeated requests.
DIGEST = "payload_sha256"


def stream_name(checkpoint: str, query_name: str | None = None) -> str:
    """What the deliveries of a stream are named after."""
    return query_name or hashlib.sha256(checkpoint.encode()).hexdigest()[:16]


def start_ingest(
    records: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start adding parsed records from a streaming source to the log table.

    ``query_name`` tells this stream's rows from those of other streams; it
    must stay the same across restarts, and a new checkpoint needs a new name,
    because batches count from 0 again. By default it follows from the
    checkpoint's path.
    """
    stream = stream_name(checkpoint, query_name)
    folds = StreamFolds(records.sparkSession, table_path, stream, INGEST_SCHEMA)

    def add(batch: DataFrame, batch_id: int) -> None:
        # Streams turn adaptive execution off; the write needs it to split a hot hour.
        configure(batch.sparkSession)
        backfill(batch, table_path, f"{stream}-{batch_id}")
        folds.after(batch_id)

    writer = (
        records.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_shared_ingest(
    records: DataFrame,
    serving: str,
    lake: str,
    raw: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Feed the serving table, the lake and the raw archive from one stream.

    The serving table gets the dated records, the lake all of them, and the
    archive their unchanged payloads. Each micro-batch is one delivery in every
    destination, so a batch replayed after a stop part-way leaves no gap and no
    copy in any of them.
    """
    stream = stream_name(checkpoint)

    def add(batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        load = f"{stream}-{batch_id}"
        rows = parse_records(spread(batch)).select(*LOG_COLUMNS).persist()
        try:
            archive_rows(rows.where(F.col("time").isNotNull()), serving, load)
            archive_rows(rows, lake, load)
        finally:
            rows.unpersist()
        archive_records(batch, raw, load)

    return (
        records.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )


def start_ingest_once(
    records: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Ingest into a log table that stores a payload sent twice only once, however far apart the copies arrive.

    Equal payloads have equal times, so a batch is compared with the digests
    stored for the hours it touches, not with state that grows for ever. Records
    without a time are all kept. Only one such stream may write to a table.
    """
    stream = stream_name(checkpoint)
    schema = T.StructType([*INGEST_SCHEMA.fields, *[T.StructField(c, T.StringType()) for c in (DIGEST, LOAD_COLUMN)]])
    records.sparkSession.createDataFrame([], schema).write.mode("append").partitionBy(
        *PARTITION_COLUMNS, LOAD_COLUMN
    ).parquet(table_path)

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = configure(batch.sparkSession)
        load = f"{stream}-{batch_id}"
        parsed = with_partitions(parse_records(spread(batch), keep=["value"]))
        rows = parsed.withColumn(DIGEST, F.sha2("value", 256)).drop("value").persist()
        try:
            dated = rows.where(F.col("time").isNotNull())
            hours = dated.select(*PARTITION_COLUMNS).distinct().collect()  # a few, or those of one long backlog
            touched = F.struct(*PARTITION_COLUMNS).isin([F.struct(F.lit(d), F.lit(h)) for d, h in hours])
            stored = spark.read.schema(schema).parquet(table_path)
            stored = stored.where((F.col(LOAD_COLUMN) != load) & touched)
            key = [*PARTITION_COLUMNS, DIGEST]
            new = dated.dropDuplicates([DIGEST]).join(stored.select(*key), key, "left_anti")
            undated = rows.where(F.col("time").isNull())
            write_partitioned(new.select(*rows.columns).unionByName(undated), table_path, load)
        finally:
            rows.unpersist()

    return (
        records.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )


def start_store_ingest(
    records: DataFrame,
    fmt: str,
    options: dict[str, str],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append parsed records to a key-value serving store, such as a Cassandra table.

    ``fmt`` and ``options`` name the store's connector and table (for
    Cassandra, ``org.apache.spark.sql.cassandra`` with ``keyspace`` and
    ``table``); write throttling and consistency are connector options too.
    Records without a time are left out here because such a store keys rows by
    minute and time; the partitioned log table keeps them with their payload.
    """
    rows = parse_records(records).where(F.col("time").isNotNull()).select(*LOG_COLUMNS)
    return (
        rows.writeStream.format(fmt)
        .outputMode("append")
        .options(**options)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )
