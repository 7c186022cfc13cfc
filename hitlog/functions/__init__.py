"""Column expressions for log data: payload parsing, time, numeric text and the wire form."""

from hitlog.functions.numbers import (
    blank_to_null,
    decimal_text,
    integer_text,
    is_error,
    status_code,
    whole_number_text,
)
from hitlog.functions.timeparse import (
    floor_minute,
    iso_instant,
    minute_bucket,
    utc_date,
    utc_hour,
    wire_time,
)
from hitlog.functions.wire import encode_wire, parse_records

__all__ = [
    "blank_to_null",
    "decimal_text",
    "encode_wire",
    "floor_minute",
    "integer_text",
    "is_error",
    "iso_instant",
    "minute_bucket",
    "parse_records",
    "status_code",
    "utc_date",
    "utc_hour",
    "whole_number_text",
    "wire_time",
]
