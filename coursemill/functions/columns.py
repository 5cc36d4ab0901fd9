"""Small helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(*names: str) -> str:
    """Quote column names as SQL identifiers and join them with commas.

    The most frequently used expressions are built as SQL strings, which take a single JVM call
    instead of several per operator.
    """
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)


def all_not_null(*names: str) -> Column:
    """Return true if none of the columns is null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def is_distinct_from(left: ColumnLike, right: ColumnLike) -> Column:
    """Return true if the values differ, using null-safe comparison."""
    return ~as_column(left).eqNullSafe(as_column(right))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first matching condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all matching conditions, or null if none match."""
    labels = F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )
    return F.nullif(labels, F.lit(""))


def total(amount: ColumnLike, where: Column | None = None) -> Column:
    """Sum ``amount`` over rows matching the optional filter, returning 0 if there are none."""
    filtered_amount = (
        as_column(amount) if where is None else F.when(where, as_column(amount))
    )
    return F.coalesce(F.sum(filtered_amount), F.lit(0))
