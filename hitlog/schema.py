"""Schemas of the log data in its four forms, and the minute-key format.

1. A topic record: what a Kafka source (or its file stand-in) delivers.
2. A wire message: the JSON object inside a record's ``value``.
3. A log row: one typed request, as stored in the log (serving) table.
4. An extract line: the same columns as text, as a CSV export holds them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Minute key written beside each row and used by the live view to fetch a minute:
# yyyy-MM-dd-HH-mm of the UTC minute, as a Python strftime/strptime pattern.
BUCKET_FORMAT = "%Y-%m-%d-%H-%M"

# Wire form of an instant: UTC with microseconds and an explicit +00:00 offset.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

# A record as a Kafka source exposes it.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Keys read from a wire message. Text fields are read as strings, so a JSON
# number arrives as its text; ``latency`` is read as an integer so that only a
# JSON integer yields a value. Producers spell the referrer key both ways.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("bytes", T.StringType()),
        T.StructField("referer", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("useragent", T.StringType()),
        T.StructField("latency", T.IntegerType()),
    ]
)

# Columns of a stored log row, in stored order.
LOG_COLUMNS = [
    "host",
    "time",
    "time_bucket",
    "method",
    "url",
    "response",
    "bytes",
    "referer",
    "useragent",
    "latency",
]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("time_bucket", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("bytes", T.IntegerType()),
        T.StructField("referer", T.StringType()),
        T.StructField("useragent", T.StringType()),
        T.StructField("latency", T.IntegerType()),
    ]
)

# Partition columns of the log table and of the lake: UTC date and hour of ``time``.
PARTITION_COLUMNS = ["log_date", "log_hour"]

PARTITION_FIELDS = [
    T.StructField("log_date", T.DateType()),
    T.StructField("log_hour", T.IntegerType()),
]

# The lake keeps the stored columns plus the partition columns.
LAKE_SCHEMA = T.StructType(LOG_SCHEMA.fields + PARTITION_FIELDS)

# The ingest table also keeps the payload text of records it could not date.
INGEST_COLUMNS = LOG_COLUMNS + ["raw"]
INGEST_SCHEMA = T.StructType(
    LOG_SCHEMA.fields + [T.StructField("raw", T.StringType())] + PARTITION_FIELDS
)

# An extract holds every column as text.
EXTRACT_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOG_COLUMNS])

# A typed extract: like a log row, but latency may be fractional.
EXTRACT_SCHEMA = T.StructType(
    [
        f if f.name != "latency" else T.StructField("latency", T.DoubleType())
        for f in LOG_SCHEMA.fields
    ]
)

# Raw-record archive: records unchanged, partitioned by UTC arrival date and hour.
RAW_ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("arrive_date", T.DateType()),
        T.StructField("arrive_hour", T.IntegerType()),
    ]
)
