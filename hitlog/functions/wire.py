"""The wire form of a log record: JSON payload bytes in, typed columns out, and back.

Parsing rules for one payload:

* The payload must be valid UTF-8 text holding exactly one JSON object;
  NULL, empty, non-UTF-8, malformed, truncated or non-object payloads yield
  NULL in every parsed column.
* ``host``, ``method``, ``url``, ``useragent`` and ``response`` keep their text
  exactly; a JSON number arrives as its text. Unknown keys are ignored.
* ``referer`` is the ``referer`` key, else the ``referrer`` key (producers use
  both spellings).
* ``time`` must be ISO-8601 date-time text; ``bytes`` integer text or a JSON
  integer; ``latency`` a JSON integer. Anything else is NULL.
* ``time_bucket`` is the UTC minute key of ``time``; ``raw`` keeps the payload
  text of records without a time, so they can be inspected and replayed
  (NULL when the payload is not valid UTF-8 text; the raw-record archive keeps
  its bytes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlog.functions.numbers import integer_text
from hitlog.functions.timeparse import iso_instant, minute_bucket, wire_time
from hitlog.schema import WIRE_SCHEMA

# JSON reader options: strict JSON only (Spark accepts single quotes and NaN by default).
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

PAYLOAD_HASH = "payload_hash"

# White space that JSON allows around a value.
JSON_SPACE = " \t\n\r"


def payload_text(value: Column) -> Column:
    """Payload bytes as text (the bytes are kept as they are, valid UTF-8 or not)."""
    return value.cast("string")


def object_text(text: Column) -> Column:
    """The text when it is valid UTF-8 shaped like one JSON object, else NULL.

    The shape check (first and last character after trimming JSON white
    space) rejects bare strings, arrays and ``null``. It is a plain string
    test rather than a regular expression, which costs several times more on
    long payloads.
    """
    trimmed = F.trim(text, F.lit(JSON_SPACE))
    shaped = F.startswith(trimmed, F.lit("{")) & F.endswith(trimmed, F.lit("}"))
    return F.when(F.is_valid_utf8(text) & shaped, text)


def read_object(text: Column, fields: T.StructType) -> Column:
    """Read a payload as the first of two array elements; the second holds a hash of the payload.

    The JSON reader stops after the first value and would accept anything behind
    it. Here the payload must leave an element readable that it cannot foresee,
    so it can neither close the array early nor add members around itself. Pass
    the result to :func:`whole_object`.
    """
    whole = object_text(text)
    element = T.StructType([*fields.fields, T.StructField(PAYLOAD_HASH, T.LongType())])
    mark = F.concat(F.lit(f',{{"{PAYLOAD_HASH}":'), F.xxhash64(whole).cast("string"), F.lit("}]"))
    return F.from_json(F.concat(F.lit("["), whole, mark), T.ArrayType(element), JSON_OPTIONS)


def whole_object(read: Column, text: Column) -> Column:
    """The fields of a payload read by :func:`read_object`, NULL when it is not one JSON object."""
    marked = F.try_element_at(read, F.lit(2))[PAYLOAD_HASH] == F.xxhash64(object_text(text))
    return F.when((F.size(read) == 2) & marked, F.try_element_at(read, F.lit(1)))


def log_fields(wire: Column, text: Column, time: Column) -> list[Column]:
    """Typed log columns from a parsed wire struct and its parsed time, in stored order, plus ``raw``."""
    return [
        wire["host"].alias("host"),
        time.alias("time"),
        minute_bucket(time).alias("time_bucket"),
        wire["method"].alias("method"),
        wire["url"].alias("url"),
        wire["response"].alias("response"),
        integer_text(wire["bytes"]).alias("bytes"),
        F.coalesce(wire["referer"], wire["referrer"]).alias("referer"),
        wire["useragent"].alias("useragent"),
        wire["latency"].alias("latency"),
        F.when(time.isNull() & F.is_valid_utf8(text), text).alias("raw"),
    ]


def parse_records(records: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Parse topic records into typed log rows, keeping the record columns in ``keep``.

    Works on a batch or a streaming DataFrame alike, with no shuffle. The
    parsed struct and time come out of a one-element ``inline`` generator:
    Catalyst cannot push a later filter (say, on ``time``) below a generator,
    so the JSON is parsed once per record instead of once more for every
    filter that reads a parsed field.
    """
    text = payload_text(F.col("value"))
    staged = records.select(*[F.col(c) for c in keep], text.alias("_text"))
    staged = staged.select(*keep, "_text", read_object(F.col("_text"), WIRE_SCHEMA).alias("_read"))
    staged = staged.select(*keep, "_text", whole_object(F.col("_read"), F.col("_text")).alias("_wire"))
    parsed = F.struct(
        *[F.col(c).alias(c) for c in keep],
        F.col("_text").alias("_text"),
        F.col("_wire").alias("_wire"),
        iso_instant(F.col("_wire")["time"]).alias("_time"),
    )
    staged = staged.select(F.inline(F.array(parsed)))
    return staged.select(*keep, *log_fields(F.col("_wire"), F.col("_text"), F.col("_time")))


def encode_wire(rows: DataFrame) -> DataFrame:
    """Render log rows as wire messages: one JSON object per row in column ``value``.

    Keys follow the producer: ``referrer`` spelling, ``time`` as UTC text with
    six fraction digits and ``+00:00``, ``bytes`` as text, ``latency`` as a JSON
    integer. NULL columns leave their key out; ``time_bucket`` is not sent.
    """
    body = F.struct(
        F.col("host").alias("host"),
        wire_time(F.col("time")).alias("time"),
        F.col("method").alias("method"),
        F.col("url").alias("url"),
        F.col("response").alias("response"),
        F.col("bytes").cast("string").alias("bytes"),
        F.col("referer").alias("referrer"),
        F.col("useragent").alias("useragent"),
        F.col("latency").alias("latency"),
    )
    return rows.select(F.to_json(body, {"ignoreNullFields": "true"}).alias("value"))
