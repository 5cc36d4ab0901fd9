"""Timestamp parsing and date arithmetic, always in UTC regardless of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursemill.functions.columns import ColumnLike, quoted

# Change timestamp formats from the source systems: the standard one, then those sent by mistake.
DEFAULT_TIMESTAMP_FORMAT = "MM/dd/yyyy HH:mm:ss[.SSS]"
TIMESTAMP_FORMATS = (
    DEFAULT_TIMESTAMP_FORMAT,
    "yyyy-MM-dd HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
    "MM/dd/yyyy",
)

_DATE_FIELD_PATTERNS = {"yyyy": r"(?!0000)\d{4}", "MM": r"\d\d", "dd": r"\d\d"}
_TIME_PATTERNS = {
    "": "",
    "HH:mm:ss": r"\d\d:\d\d:\d\d",
    "HH:mm:ss[.SSS]": r"\d\d:\d\d:\d\d(\.\d{1,3})?",
}
_SECONDS_PER_DAY = 86_400


def parse_timestamp(column: str, fmt: str = DEFAULT_TIMESTAMP_FORMAT) -> Column:
    """Parse a string column as a timestamp, or null if it is invalid or not a full format match.

    The format must contain ``yyyy``, ``MM`` and ``dd`` in any order, and may end with ``HH:mm:ss``
    or ``HH:mm:ss[.SSS]``. Fields are fixed-width, so they are extracted by position and cast,
    which costs about half as much as Spark's pattern parser. Converting through epoch seconds
    then interprets the value as UTC without a per-row time zone lookup.
    """
    date_format = fmt.split("HH")[0]
    time_format = fmt.removeprefix(date_format)
    tokens = re.split("(yyyy|MM|dd)", date_format)
    if (
        sorted(tokens[1::2]) != sorted(_DATE_FIELD_PATTERNS)
        or time_format not in _TIME_PATTERNS
        or "'" in fmt
    ):
        raise ValueError(f"Unsupported time layout: {fmt}")
    date_pattern = "".join(
        _DATE_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens
    )

    column_sql = quoted(column)
    fields = (
        f"substr({column_sql}, {fmt.index(name) + 1}, {len(name)})"
        for name in _DATE_FIELD_PATTERNS
    )
    time_sql = (
        f"substr({column_sql}, {len(date_format) + 1})" if time_format else "'00:00:00'"
    )
    iso_sql = " || '-' || ".join(fields) + f" || ' ' || {time_sql}"
    since_epoch = f"try_cast({iso_sql} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01'"
    return F.expr(
        rf"CASE WHEN {column_sql} RLIKE r'^{date_pattern}{_TIME_PATTERNS[time_format]}\z' "
        f"THEN CAST(CAST({since_epoch} AS DECIMAL(18, 6)) AS TIMESTAMP) END"
    )


def parse_timestamp_with_fallback(
    column: str, formats: Sequence[str] = TIMESTAMP_FORMATS
) -> Column:
    """Return a struct of ``format_no`` (1-based) and ``changed_at`` for the first matching format."""
    attempts = []
    for format_no, fmt in enumerate(formats, start=1):
        parsed = parse_timestamp(column, fmt)
        result = F.struct(
            F.lit(format_no).alias("format_no"), parsed.alias("changed_at")
        )
        attempts.append(F.when(parsed.isNotNull(), result))
    return F.coalesce(*attempts)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.lit(to_utc(dt).isoformat()).cast("timestamp")


def timestamp_to_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def truncate_to_month(timestamp: ColumnLike) -> Column:
    """Return the first day of a timestamp's month as a date."""
    return F.trunc(timestamp_to_date(timestamp), "month")


def truncate_to_day(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to midnight UTC."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY) * _SECONDS_PER_DAY
    )


def date_parts(timestamp: ColumnLike) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``day`` partition columns for a timestamp."""
    day = timestamp_to_date(timestamp)
    return {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}


def elapsed_interval(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the exact interval between two timestamps, comparable to a ``timedelta``."""
    return (F.unix_micros(end) - F.unix_micros(start)) * F.lit(
        timedelta(microseconds=1)
    )


def elapsed_seconds(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of seconds between two timestamps, rounded down."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))
