"""Continuous publishing: newly stored log rows to the topic as wire-form JSON messages.

Rows are rendered with :func:`hitlog.functions.wire.encode_wire` and appended
to Kafka or, offline, to a text file sink (one message per line). The text
sink's commit log and the checkpoint give exactly-once output across
restarts; Kafka gives at-least-once, as Kafka sinks do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hitlog.functions.wire import encode_wire
from hitlog.streaming.ingest import LIVE_TRIGGER


def start_publish_text(
    rows: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each new stored row as one message line in ``folder``."""
    return (
        encode_wire(rows)
        .writeStream.format("text")
        .outputMode("append")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )


def start_publish_kafka(
    rows: DataFrame, options: dict[str, str], checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each new stored row as one unkeyed message to the topic in ``options``."""
    return (
        encode_wire(rows)
        .writeStream.format("kafka")
        .outputMode("append")
        .options(**options)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )
