"""The log topic: Kafka, or a folder of record files standing in for it.

Both forms yield the same columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``), so the parsing
transform does not care which one feeds it. The Kafka connector jar must be on
the classpath for the Kafka forms; the file forms need nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlog.schema import RECORD_SCHEMA


def kafka_source_options(
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for reading one topic.

    A first run without a checkpoint starts at the newest offsets; a restarted
    query resumes from its checkpoint instead. ``max_offsets_per_trigger`` caps
    a micro-batch so a backlog is drained in bounded steps, and
    ``min_partitions`` splits large topic partitions over more tasks, so that
    parsing is not limited to one task per topic partition.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    options.update(extra or {})
    return options


def kafka_sink_options(servers: str, topic: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for writing unkeyed messages (a ``value`` column) to one topic."""
    options = {"kafka.bootstrap.servers": servers, "topic": topic}
    options.update(extra or {})
    return options


def kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Records of a Kafka topic as a streaming DataFrame."""
    return spark.readStream.format("kafka").options(**options).load()


def record_file_stream(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records from Parquet files in ``folder`` as a streaming DataFrame (the topic's file stand-in).

    New files are picked up as they appear; ``glob`` limits which file names
    count. The checkpoint remembers which files were processed, so a restart
    neither repeats nor skips a file.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def write_messages_text(messages: DataFrame, folder: str, compression: str = "none") -> None:
    """Publish messages (column ``value``) to a text folder, one message per line.

    Readers recognise compressed files (``"gzip"``) by their names.
    """
    messages.select("value").write.mode("errorifexists").text(folder, compression=compression)


def write_messages_kafka(messages: DataFrame, options: dict[str, str]) -> None:
    """Publish messages (column ``value``, no key) to a Kafka topic."""
    messages.select("value").write.format("kafka").options(**options).save()


def read_messages_text(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of a text folder, one per line, as column ``value``."""
    return spark.read.text(folder)


def message_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of text folders, one per line, as a stream; ``folder`` may be a pattern."""
    return spark.readStream.text(folder)
