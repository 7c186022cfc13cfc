"""Time expressions: ISO-8601 text to instants, minute keys and minute floors."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitlog.schema import WIRE_TIME_FORMAT

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# ISO-8601 date-time: date, 'T' or a space, time with optional fraction, then
# an optional offset (Z, +hh, +hhmm or +hh:mm). Text without an offset is UTC.
# \z is the very end of the text (a Java `$` would also accept a final newline).
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?\z"


def iso_instant(text: Column) -> Column:
    """ISO-8601 date-time text as a timestamp; any other text gives NULL.

    Spark's cast alone also accepts a bare date or an hour without minutes, so
    the text is first checked against :data:`ISO_DATE_TIME`. Impossible dates
    (February 30th) fail the cast and give NULL. Text without an offset gets
    ``Z`` appended, so it means UTC whatever the session time zone.
    """
    zone = F.regexp_extract(text, ISO_DATE_TIME, 2)
    in_utc = F.when(zone == F.lit(""), F.concat(text, F.lit("Z"))).otherwise(text)
    return F.when(text.rlike(ISO_DATE_TIME), in_utc.try_cast("timestamp"))


MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _two_digits(value: Column) -> Column:
    return F.lpad(value.cast("string"), 2, "0")


def minute_bucket(ts: Column) -> Column:
    """The ``yyyy-MM-dd-HH-mm`` key of the UTC minute holding ``ts``.

    Built from the instant's epoch microseconds, so the key is UTC whatever
    the session time zone: a writer in another zone cannot shift it.
    """
    micros = F.unix_micros(ts)
    minute = F.pmod(F.floor(micros / F.lit(MICROS_PER_MINUTE)), F.lit(60))
    dash = F.lit("-")
    return F.concat(utc_date(ts).cast("string"), dash, _two_digits(utc_hour(ts)), dash, _two_digits(minute))


def floor_minute(ts: Column) -> Column:
    """``ts`` truncated to the start of its minute (a floor, never a rounding)."""
    return F.date_trunc("minute", ts)


def wire_time(ts: Column) -> Column:
    """``ts`` as wire text: ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``."""
    return F.date_format(ts, WIRE_TIME_FORMAT)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour (0-23) of ``ts``, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def as_utc(value: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant(value: datetime | str) -> Column:
    """A timestamp literal for an instant, independent of the host and session zones."""
    moment = as_utc(value)
    micros = (moment - EPOCH) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def minute_start(value: datetime | str) -> datetime:
    """Start of the UTC calendar minute holding ``value``."""
    return as_utc(value).replace(second=0, microsecond=0)
