"""Exact per-group statistics, computed without loading a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.operators.sequence import KeyOrder, remaining_sum, running_sum


def exact_medians(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median, ignoring nulls and averaging the middle two for an even count.

    The median is computed from a histogram: a middle value has at least half of the rows at or
    below it, and at least half at or above it.
    """
    histogram = df.dropna(subset=[value_col]).groupBy(group_col, value_col).count()
    order = KeyOrder.sampled([group_col], [value_col], histogram)
    cumulative = order.scan(
        histogram, below=running_sum("count"), above=remaining_sum("count")
    )
    middle_values = cumulative.where(
        F.abs(F.col("below") - F.col("above")) <= F.col("count")
    )
    return middle_values.groupBy(group_col).agg(F.avg(value_col).alias(output_col))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most ``limit`` rows
    per group (for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= limit)
