"""Strict parsing of numeric strings.

A plain cast either fails the job or accepts strings such as ``1e3``, ``NaN`` and ``12d``. The format
accepted here is an optional sign, digits and an optional decimal point followed by digits, with
any leading or trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from coursemill.functions.columns import ColumnLike, as_column

MONTHS_PER_SEMESTER = 6

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"

# Doubles this large have no fractional part, and larger ones can overflow `ceil`'s integer result.
_INTEGRAL_DOUBLE_THRESHOLD = float(2**52)


def is_number(text: ColumnLike) -> Column:
    """Return true if the string is a well-formed number."""
    return as_column(text).rlike(_DECIMAL_PATTERN)


def to_integer(text: ColumnLike, data_type: DataType | str = "bigint") -> Column:
    """Parse a string as an integer, returning null if it is malformed or overflows the type."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def to_number(text: ColumnLike, data_type: DataType | str = "double") -> Column:
    """Parse a string as a decimal number, returning null if it is malformed or out of range."""
    number = as_column(text).try_cast(data_type)
    return F.when(is_number(text) & (F.abs(number) < float("inf")), number)


def months_to_semesters(months: ColumnLike) -> Column:
    """Convert months to semesters, rounded up and returned as a double."""
    semesters = as_column(months) / MONTHS_PER_SEMESTER
    return F.when(
        F.abs(semesters) < _INTEGRAL_DOUBLE_THRESHOLD, F.ceil(semesters).cast("double")
    ).otherwise(semesters)
