"""Numeric text rules: integers, whole numbers, decimals and HTTP status codes.

Producers send numbers as text in several shapes (`` 512``, ``12.7``, ``1e3``,
``-``, ``5120.0``). These expressions turn such text into typed values without
ever failing a job: anything outside the rule becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and decimal digits, white space around it allowed.
INTEGER_TEXT = r"^\s*([+-]?\d+)\s*$"

# A plain decimal number: digits with an optional fraction, no exponent.
DECIMAL_TEXT = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$"

# A decimal number whose fraction digits are all zero: sign, integer digits, zeros.
WHOLE_TEXT = r"^\s*([+-]?)(\d*)(\.0*)?\s*$"

# Status code at which a response counts as a client or server error.
ERROR_STATUS = 400


def integer_text(text: Column) -> Column:
    """Integer text as an INT; fractions, exponents, ``-``, empty or out-of-range give NULL."""
    return F.regexp_extract(text, INTEGER_TEXT, 1).try_cast("int")


def decimal_text(text: Column) -> Column:
    """Plain decimal text (``80``, `` 80``, ``80.0``, ``12.5``, ``-3``) as a DOUBLE, else NULL."""
    return F.regexp_extract(text, DECIMAL_TEXT, 1).try_cast("double")


def whole_number_text(text: Column) -> Column:
    """Decimal text whose value is whole (``5120``, ``5120.0``, ``.0``) as an INT, else NULL.

    Wholeness is read from the text (every fraction digit is zero), so no
    rounding can make ``5120.0000000001`` look whole.
    """
    sign = F.regexp_extract(text, WHOLE_TEXT, 1)
    digits = F.regexp_extract(text, WHOLE_TEXT, 2)
    number = F.concat(sign, F.when(digits == F.lit(""), F.lit("0")).otherwise(digits))
    return F.when(text.rlike(WHOLE_TEXT) & text.rlike(r"\d"), number.try_cast("int"))


def is_integer_text(text: Column) -> Column:
    """True when the text is an integer of any size; NULL stays NULL."""
    return text.rlike(INTEGER_TEXT)


def status_code(response: Column) -> Column:
    """The response text as a number when it is trimmed base-10 integer text, else NULL.

    A DOUBLE, so that integers of any size can be compared.
    """
    return F.regexp_extract(response, INTEGER_TEXT, 1).try_cast("double")


def is_error(response: Column) -> Column:
    """True when the response is integer text of at least 400; NULL or junk is not an error.

    Never NULL, so it can be used directly as a filter or summed as a flag.
    """
    return F.coalesce(status_code(response) >= F.lit(ERROR_STATUS), F.lit(False))


def blank_to_null(text: Column) -> Column:
    """Empty text as NULL; all other text unchanged."""
    return F.when(text != F.lit(""), text)
