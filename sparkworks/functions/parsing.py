"""Strict number recognition for hand-written text records.

Spark's casts accept forms the record formats do not (`NaN`, `Infinity`,
padded or hexadecimal numbers), so the parsers first test a piece against an
exact pattern and only then cast it.  Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkworks.functions.text import strip_control

# A page id: ASCII digits only (leading zeros allowed), at most 64-bit signed.
ASCII_INTEGER_PATTERN = r"^[0-9]+\z"

# A finite decimal number: optional sign, digits with an optional point and
# fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def ascii_bigint(piece: Column) -> Column:
    """The piece as a bigint when it is an in-range ASCII-digit integer, else NULL."""
    return F.when(piece.rlike(ASCII_INTEGER_PATTERN), piece.try_cast("bigint"))


def finite_double(field: Column) -> Column:
    """The field, stripped of control characters, as a finite double, else NULL."""
    stripped = strip_control(field)
    value = stripped.try_cast("double")
    return F.when(stripped.rlike(DECIMAL_PATTERN) & ~F.isnan(value)
                  & (F.abs(value) != F.lit(float("inf"))), value)


def split_fields(text: Column) -> Column:
    """Comma-separated fields with trailing empty fields removed."""
    return F.split(F.regexp_replace(text, r",+\z", ""), ",")
