"""Compare two datasets, either as snapshots with one row per key or as multisets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.columns import (
    all_matching_labels,
    is_distinct_from,
    first_matching_label,
    total,
)
from coursemill.operators.stack import union_by_name


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes from the old snapshot to the new one. Keys must be unique and non-null.

    ``operation`` is ``I``, ``U`` or ``D``. The other columns hold the new values, or the old ones
    for a delete. ``changed_columns`` lists the columns that an update modifies.
    """
    columns = [name for name in new_df.columns if name not in keys]
    before, after = F.col("_before"), F.col("_after")
    joined = old_df.select(*keys, F.struct(*columns).alias("_before")).join(
        new_df.select(*keys, F.struct(*columns).alias("_after")), list(keys), "full"
    )
    is_update = before.isNotNull() & after.isNotNull()
    changed = all_matching_labels(
        {name: is_distinct_from(before[name], after[name]) for name in columns}
    )
    return joined.where(is_distinct_from(before, after)).select(
        *keys,
        first_matching_label(
            {"U": is_update, "I": before.isNull(), "D": after.isNull()}
        ).alias("operation"),
        *(F.coalesce(after, before)[name].alias(name) for name in columns),
        F.when(is_update, changed).alias("changed_columns"),
    )


def multiset_difference(
    left: DataFrame, right: DataFrame, group_column: str, count_column: str = "copies"
) -> DataFrame:
    """Compare two multisets per ``group_column``; ``count_column`` holds each row's multiplicity.

    Returns the row counts (``left_rows``, ``right_rows``), each side's excess over the other
    (``only_left``, ``only_right``), and whether both have the same distinct rows (``same_values``).
    """
    value_columns = [name for name in left.columns if name != count_column]
    left_count = F.col("_left")
    right_count = F.col("_right")
    counts = (
        union_by_name(
            [
                left.withColumnRenamed(count_column, "_left"),
                right.withColumnRenamed(count_column, "_right"),
            ]
        )
        .groupBy(*value_columns)
        .agg(total(left_count).alias("_left"), total(right_count).alias("_right"))
    )
    return counts.groupBy(group_column).agg(
        total(left_count).alias("left_rows"),
        total(right_count).alias("right_rows"),
        total(left_count - right_count, where=left_count > right_count).alias(
            "only_left"
        ),
        total(right_count - left_count, where=right_count > left_count).alias(
            "only_right"
        ),
        F.bool_and((left_count > 0) & (right_count > 0)).alias("same_values"),
    )
