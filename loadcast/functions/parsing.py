"""Strict parsing of JSON leaves that arrive as text.

Payload leaves are decoded as strings so that numbers, quoted numbers and junk
all survive decoding; these expressions then decide what counts as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON integer or a string of decimal digits, with an optional leading minus.
SIGNED_INTEGER_TEXT = r"^-?[0-9]+$"
# Only decimal digits.
DIGITS_TEXT = r"^[0-9]+$"
# A decimal number with an optional sign, fraction and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def integer_or_null(text: Column, pattern: str = SIGNED_INTEGER_TEXT) -> Column:
    """BIGINT of ``text`` when it matches ``pattern`` and fits, else null."""
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def finite_double_or_null(text: Column) -> Column:
    """DOUBLE of ``text`` when it is a finite decimal number, else null.

    ``NaN``, ``Infinity``, ``-``, empty text and anything else give null.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_TEXT) & (F.abs(value) < F.lit(float("inf"))), value)
