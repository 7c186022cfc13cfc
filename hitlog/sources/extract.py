"""Historical text extracts of log rows (CSV exports) and their typing rules.

An extract holds the stored columns as text. Typing rules:

* empty text is NULL in every column;
* ``host``, ``time_bucket``, ``method``, ``url``, ``response``, ``referer`` and
  ``useragent`` keep their text exactly (no trimming, case unchanged);
* ``time`` is ISO-8601 date-time text (``T`` or a space, optional fraction, an
  offset or ``Z``; none means UTC) as that instant, anything else NULL;
* ``bytes`` is decimal text whose value is whole (``5120`` or ``5120.0``);
* ``latency`` is decimal text, white space around it ignored, as a double.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.functions.numbers import blank_to_null, decimal_text, whole_number_text
from hitlog.functions.timeparse import as_utc, iso_instant
from hitlog.operators.filters import since_cutoff
from hitlog.schema import EXTRACT_TEXT_SCHEMA, LOG_COLUMNS

# Timestamp format for writing an extract without losing microseconds.
EXTRACT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
EXTRACT_FILE_ROWS = 500_000


def read_extract_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Read CSV extract files with a header row, every column declared as text.

    Nothing is inferred: a status code stays text and the time keeps its
    microseconds until :func:`type_extract` parses it. Fields are quoted the
    usual way (a quote inside a quoted field is doubled), as user agents and
    URLs often hold commas and quotes. With ``line_breaks`` quoted fields may
    hold line feeds too; each file is then read by one task.
    """
    return (
        spark.read.schema(EXTRACT_TEXT_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .csv(path)
    )


def type_extract(text_rows: DataFrame) -> DataFrame:
    """Typed log rows from extract text; a single projection, no shuffle."""
    cols = {c: blank_to_null(F.col(c)) for c in LOG_COLUMNS}
    typed = {
        "time": iso_instant(cols["time"]),
        "bytes": whole_number_text(cols["bytes"]),
        "latency": decimal_text(cols["latency"]),
    }
    return text_rows.select(*[typed.get(c, cols[c]).alias(c) for c in LOG_COLUMNS])


def time_text_floor(cutoff: datetime | str) -> str:
    """The smallest ``yyyy-MM-dd`` prefix that time text at or after ``cutoff`` can have.

    Text carries its own offset, at most 18 hours from UTC, so its local date is
    never earlier than the day before the cutoff's UTC date.
    """
    return (as_utc(cutoff) - timedelta(days=1)).strftime("%Y-%m-%d")


def extract_since(text_rows: DataFrame, cutoff: datetime | str) -> DataFrame:
    """Typed extract rows with ``time >= cutoff``.

    The exact test needs the parsed instant, which a scan cannot evaluate, so a
    conservative bound on the time text comes first: it is a plain string
    comparison that reaches the Parquet scan and skips row groups of older
    text. Rows it keeps are then typed and filtered exactly.
    """
    bounded = text_rows.where(F.col("time") >= F.lit(time_text_floor(cutoff)))
    return since_cutoff(type_extract(bounded), cutoff)


def write_extract_csv(rows: DataFrame, path: str) -> None:
    """Write typed log rows as a CSV extract with a header, keeping microseconds and white space.

    Files are limited in rows, as one task reads a whole file whose fields hold line feeds.
    """
    (
        rows.select(*LOG_COLUMNS)
        .write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", EXTRACT_FILE_ROWS)
        .option("timestampFormat", EXTRACT_TIME_FORMAT)
        .csv(path)
    )
