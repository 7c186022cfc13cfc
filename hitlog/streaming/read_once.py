"""Publications that can be repeated: messages with an identity, and a reader that keeps each of them once.

A publisher that broke off can't know which messages reached the topic, so it
publishes all its rows again. :func:`with_message_ids` gives each message an
identity that is the same in every attempt, and :func:`start_read_once` stores a
message only when its identity is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hitlog.functions.wire import parse_records
from hitlog.schema import INGEST_SCHEMA, PARTITION_COLUMNS
from hitlog.session import configure
from hitlog.sources.lake import LOAD_COLUMN, with_partitions, write_partitioned
from hitlog.sources.tables import spread
from hitlog.streaming.ingest import LIVE_TRIGGER, stream_name

MESSAGE_ID = "message_id"
COPIES_AT_ONCE = 10_000  # equal messages written out from one row


def with_message_ids(messages: DataFrame) -> DataFrame:
    """``messages`` (JSON objects in column ``value``) with a ``message_id`` as their first member.

    It is a digest of the message and a number that tells equal messages apart,
    which therefore stay separate. Equal messages are counted and written out
    again from their count, so that frequent ones need not meet in one task first.
    """
    counted = messages.groupBy("value").agg(F.count(F.lit(1)).alias("copies"))
    first = F.explode(F.sequence(F.lit(1).cast("long"), "copies", F.lit(COPIES_AT_ONCE).cast("long"))).alias("first")
    last = F.least("copies", F.col("first") + COPIES_AT_ONCE - 1)
    each = counted.select("value", "copies", first).select("value", F.explode(F.sequence("first", last)).alias("number"))
    members = F.col("value").substr(F.lit(2), F.length("value"))
    return each.select(
        F.concat(
            F.lit(f'{{"{MESSAGE_ID}":"'), F.sha2("value", 256), F.lit("-"), F.col("number").cast("string"),
            F.when(members == "}", '"').otherwise('",'), members,
        ).alias("value")
    )


def start_read_once(
    messages: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start storing each published message once, however often and far apart its copies arrive.

    Copies have equal times, so a batch is compared with the identities stored
    for the hours it touches, not with state that grows for ever. Messages without
    an identity are all kept. Only one such stream may write to a table.
    """
    stream = stream_name(checkpoint)
    schema = T.StructType([*INGEST_SCHEMA.fields, *[T.StructField(c, T.StringType()) for c in (MESSAGE_ID, LOAD_COLUMN)]])
    messages.sparkSession.createDataFrame([], schema).write.mode("append").partitionBy(
        *PARTITION_COLUMNS, LOAD_COLUMN
    ).parquet(table_path)

    def add(batch: DataFrame, batch_id: int) -> None:
        # Streams turn adaptive execution off; the write needs it to split a hot hour.
        spark = configure(batch.sparkSession)
        load = f"{stream}-{batch_id}"
        parsed = with_partitions(parse_records(spread(batch, by=("value",)), keep=["value"]))
        identity = F.get_json_object(F.col("value").cast("string"), f"$.{MESSAGE_ID}")
        rows = parsed.withColumn(MESSAGE_ID, identity).drop("value").persist()
        try:
            hours = rows.where("time IS NOT NULL").select(*PARTITION_COLUMNS).distinct().collect()  # one row an hour
            touched = F.struct(*PARTITION_COLUMNS).isin([F.struct(F.lit(d), F.lit(h)) for d, h in hours])
            stored = spark.read.schema(schema).parquet(table_path)
            stored = stored.where((F.col(LOAD_COLUMN) != load) & (F.col(PARTITION_COLUMNS[0]).isNull() | touched))
            named = rows.where(F.col(MESSAGE_ID).isNotNull()).dropDuplicates([MESSAGE_ID])
            new = named.join(stored.select(MESSAGE_ID), MESSAGE_ID, "left_anti").select(*rows.columns)
            write_partitioned(new.unionByName(rows.where(F.col(MESSAGE_ID).isNull())), table_path, load)
        finally:
            rows.unpersist()

    return (
        messages.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )
