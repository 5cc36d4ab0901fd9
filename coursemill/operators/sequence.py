"""Skew-resistant window measures over the ordered rows of each key.

A plain window sorts all rows of a key in one task. Here a bounded sample is used to range-partition
hot keys into slices of consecutive rows, and the window runs per slice. The carry-over from
preceding or following slices is aggregated separately and broadcast, one row per slice. Slice
boundaries come from the data, so they also split a key whose rows all share one date or timestamp.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coursemill.functions.columns import ColumnLike, as_column
from coursemill.operators.skew import HOT_KEY_MIN_SAMPLES, bounded_sample


@dataclass(frozen=True)
class WindowMeasure:
    """A value aggregated over the rows preceding or following the current row.

    ``fold`` is the window aggregate. ``merge`` combines its result within the current slice with
    its result over the other slices. A ``nearest`` measure picks one neighbouring row, so it
    depends on the order and excludes the current row. ``ignores_copies`` means that duplicates of
    any row do not affect the result for a row's first occurrence.
    """

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    nearest: bool = False
    looks_ahead: bool = False
    ignores_copies: bool = False

    def window(
        self, keys: Sequence[str], order_by: Sequence[str], with_own: bool
    ) -> WindowSpec:
        """Build a cumulative window in the measure's direction, which Spark evaluates in linear time."""
        direction = F.desc if self.looks_ahead else F.asc
        window_spec = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return window_spec.rowsBetween(Window.unboundedPreceding, 0 if with_own else -1)

    def summary(self, sort_key: Column) -> Column:
        """Return the aggregate of a whole slice that is carried over to the other slices."""
        if not self.nearest:
            return self.fold(self.value)
        agg_func = F.min_by if self.looks_ahead else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), sort_key))


_last_non_null = partial(F.last, ignorenulls=True)


def previous_non_null(value: ColumnLike) -> WindowMeasure:
    """Return a measure for the nearest non-null value in the preceding rows."""
    return WindowMeasure(
        as_column(value), _last_non_null, F.coalesce, nearest=True, ignores_copies=True
    )


def next_non_null(value: ColumnLike) -> WindowMeasure:
    """Return a measure for the nearest non-null value in the following rows."""
    return WindowMeasure(
        as_column(value), _last_non_null, F.coalesce, nearest=True, looks_ahead=True
    )


def running_max(value: ColumnLike) -> WindowMeasure:
    """Return a measure for the maximum up to and including the current row."""
    return WindowMeasure(as_column(value), F.max, F.greatest, ignores_copies=True)


def running_sum(value: ColumnLike) -> WindowMeasure:
    """Return a measure for the sum up to and including the current row."""
    return WindowMeasure(as_column(value), F.sum, lambda a, b: F.coalesce(a + b, a, b))


def remaining_sum(value: ColumnLike) -> WindowMeasure:
    """Return a measure for the sum of the current row and all following rows."""
    return replace(running_sum(value), looks_ahead=True)


@dataclass(frozen=True)
class KeyOrder:
    """An ascending sort order within each key, with the slice boundaries (``cuts``) of hot keys."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    has_hot_copies: bool = False

    @classmethod
    def sampled(
        cls, keys: Sequence[str], order_by: Sequence[str], *dfs: DataFrame
    ) -> KeyOrder:
        """Choose slice boundaries by sampling cheap DataFrames distributed like the rows to scan."""
        hot_keys = (
            bounded_sample([df.select(*keys, *order_by) for df in dfs])
            .groupBy(*keys, *order_by)
            .agg(F.count("*").alias("_hits"))
            .groupBy(*keys)
            .agg(
                F.sort_array(F.collect_list(F.struct(*order_by))).alias("_cuts"),
                F.sum("_hits").alias("_key_hits"),
                F.max("_hits").alias("_row_hits"),
            )
            .where(F.col("_key_hits") >= HOT_KEY_MIN_SAMPLES)
        )
        # Collect the sample once, because every branch of a scan must see the same boundaries.
        hot_keys_table = hot_keys.toArrow()
        if hot_keys_table.num_rows == 0:
            return cls(keys, order_by)
        boundaries_df = hot_keys.sparkSession.createDataFrame(
            hot_keys_table, hot_keys.schema
        )
        return cls(
            keys,
            order_by,
            cuts=boundaries_df.select(*keys, "_cuts"),
            most_cuts=max(len(boundaries) for boundaries in hot_keys_table["_cuts"]),
            has_hot_copies=max(hot_keys_table["_row_hits"].to_pylist())
            >= HOT_KEY_MIN_SAMPLES,
        )

    def scan(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure. The sort order must have no ties within a key."""
        return self._scan(rows, measures).drop("_is_copy")

    def scan_distinct(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Like `scan`, but also deduplicate the rows.

        Sorting makes duplicates adjacent, so dropping them needs no extra shuffle. They are removed
        up front only if one row has too many duplicates for a task, or if duplicates would affect
        a measure.
        """
        if self.has_hot_copies or not all(
            measure.ignores_copies for measure in measures.values()
        ):
            return self.scan(rows.distinct(), **measures)
        return self._scan(rows, measures).where(~F.col("_is_copy")).drop("_is_copy")

    def _scan(
        self, rows: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        partition_keys = self.keys if self.cuts is None else [*self.keys, "_slice"]
        results = {
            name: measure.fold(measure.value).over(
                measure.window(partition_keys, self.order, with_own=not measure.nearest)
            )
            for name, measure in measures.items()
        }
        input_df = rows
        if self.cuts is not None:
            carry_over = self._carried(self._sliced(rows, "inner"), measures)
            input_df = _join_small_null_safe(
                self._sliced(rows, "left"), carry_over, partition_keys, "left"
            )
            for name, measure in measures.items():
                results[name] = measure.merge(results[name], F.col(f"_carried_{name}"))
        window_spec = Window.partitionBy(*partition_keys).orderBy(*self.order)
        results["_is_copy"] = F.row_number().over(window_spec) > F.rank().over(
            window_spec
        )
        return input_df.select(
            *rows.columns, *(value.alias(name) for name, value in results.items())
        )

    def _sliced(self, rows: DataFrame, how: str) -> DataFrame:
        """Assign each row a slice index by binary search over its key's slice boundaries."""
        sliced = _join_small_null_safe(rows, self.cuts, self.keys, how).withColumn(
            "_slice", F.lit(0)
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = F.col("_slice") + 2**bit
            past_boundary = F.get("_cuts", candidate - 1) < F.struct(*self.order)
            sliced = sliced.withColumn(
                "_slice", F.when(past_boundary, candidate).otherwise(F.col("_slice"))
            )
        return sliced.drop("_cuts")

    def _carried(
        self, hot_rows: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        """For each slice of a hot key, aggregate every measure over the preceding or following slices."""
        sort_key = F.struct(*self.order)
        summaries = hot_rows.groupBy(*self.keys, "_slice").agg(
            *(
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        return summaries.select(
            *self.keys,
            "_slice",
            *(
                measure.fold(F.col(name))
                .over(measure.window(self.keys, ["_slice"], with_own=False))
                .alias(f"_carried_{name}")
                for name, measure in measures.items()
            ),
        )


def _join_small_null_safe(
    rows: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast-join a DataFrame whose size is bounded by the sample, using null-safe equality."""
    key_aliases = {key: f"_at_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = rows.join(
        F.broadcast(small_df.withColumnsRenamed(key_aliases)), conditions, how
    )
    return joined.drop(*key_aliases.values())
