"""Deduplicate to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.columns import quoted

# Changes are ordered by timestamp, with the change ID as the tiebreaker.
CHANGE_ORDER = ("changed_at", "change_id")


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = CHANGE_ORDER
) -> DataFrame:
    """Return the latest full row for each key according to ``order_by``; nulls sort as oldest.

    For a deterministic result, distinct rows of a key must not tie in ``order_by``.
    Spark also applies the row number limit before the shuffle (``WindowGroupLimit``), so each
    task shuffles one row per key, regardless of skew.
    """
    order_clause = ", ".join(f"{quoted(name)} DESC" for name in order_by)
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {quoted(*keys)} ORDER BY {order_clause})"
    )
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def get_latest_with_aggregates(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return the latest change for each key, with aggregates over all its changes, in one pass."""
    record = F.struct(*(name for name in rows.columns if name not in keys))
    latest = rows.groupBy(*keys).agg(
        F.max_by(record, F.struct(*CHANGE_ORDER)).alias("_latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest.select(*keys, "_latest.*", *aggregates)


def get_latest_with_change_count(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each fully non-null key, with its distinct ``change_count``.

    The count is computed separately to keep wide rows out of the distinct-count shuffle.
    """
    valid_changes = changes.dropna(subset=list(keys))
    counts = valid_changes.groupBy(*keys).agg(
        F.count_distinct("change_id").alias("change_count")
    )
    return get_latest_per_key(valid_changes, keys).join(counts, list(keys))
