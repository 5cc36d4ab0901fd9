"""Approximate profiling. Tasks build bounded-memory sketches, and only those are shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.times import (
    timestamp_to_date,
    elapsed_seconds,
    truncate_to_month,
    start_of_day,
)
from coursemill.operators.stack import union_with_labels
from coursemill.schema import BINARY, DATE, LONG, build_schema
from coursemill.sinks.table import KeyedTable
from coursemill.sources.feeds import (
    COURSES,
    ED_COURSES,
    ED_HISTORY,
    SPECIALITIES,
    UNIT_MAPPINGS,
)
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import new_scratch_path

# 2^14 HyperLogLog registers give a standard error of 0.8% in 16 KB.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
PERCENTILES = (50, 90, 95, 99)

# Enough counters to keep the error in a key's estimated count below 0.1% of all rows.
FREQUENCY_COUNTERS = 3_000
# Halfway between the 1% that must be reported and the 0.5% that must not.
HOT_KEY_MIN_SHARE = 0.0075

JOIN_KEYS = {
    SPECIALITIES: ("espcod", "espcampus", "curcod"),
    COURSES: ("corcod",),
    ED_HISTORY: ("modu_cd",),
}

DAILY_SUMMARY_SCHEMA = build_schema(day=DATE, row_count=LONG, keys=BINARY)


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of the column's non-null values.

    Values are hashed first because ``hll_sketch_agg`` supports few types and skips empty strings.
    """
    hashed_value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed_value, DISTINCT_SKETCH_BITS)


def approx_distinct_profile(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Compute non-null and approximate distinct counts for each column of the large tables."""
    zone = RawZone(spark, raw)

    def profile_columns(df: DataFrame) -> DataFrame:
        column_stats = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(name).alias("filled_count"),
                F.hll_sketch_estimate(_distinct_sketch(name)).alias(
                    "distinct_estimate"
                ),
            )
            for name in df.columns
        )
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    feeds = (SPECIALITIES, UNIT_MAPPINGS, ED_HISTORY)
    return union_with_labels(
        {feed.name: profile_columns(zone.rows(feed)) for feed in feeds}, "table_name"
    )


def approx_landing_lag_quantiles(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Estimate the median and tail percentiles of landing lag per feed and landing month."""
    df = RawZone(spark, raw).stacked(SPECIALITIES, ED_COURSES, ED_HISTORY)
    lags = df.select(
        "table_name",
        truncate_to_month("landed_at").alias("month_start"),
        elapsed_seconds("changed_at", "landed_at").alias("lag"),
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    lag_stats = lags.groupBy("table_name", "month_start").agg(
        F.count("lag").alias("timed_rows"),
        F.percentile_approx("lag", probabilities, QUANTILE_ACCURACY).alias("quantiles"),
    )
    lag_by_percentile = F.map_from_arrays(F.lit(list(PERCENTILES)), "quantiles")
    return lag_stats.select(
        "*", F.explode(lag_by_percentile).alias("percent_level", "lag_seconds")
    ).select("table_name", "month_start", "percent_level", "timed_rows", "lag_seconds")


def approx_hot_keys(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Report every join key value found in at least 1% of non-null rows, and none below 0.5%."""
    zone = RawZone(spark, raw)
    top_k = int(2 / HOT_KEY_MIN_SHARE)
    summaries = {
        column: zone.rows(feed)
        .dropna(subset=[column])
        .agg(
            F.count("*").alias("filled_count"),
            F.expr(f"approx_top_k({column}, {top_k}, {FREQUENCY_COUNTERS})").alias(
                "top"
            ),
        )
        for feed, columns in JOIN_KEYS.items()
        for column in columns
    }
    return (
        union_with_labels(summaries, "column_name")
        .select("*", F.inline("top").alias("key_value", "row_estimate"))
        .where(F.col("row_estimate") >= HOT_KEY_MIN_SHARE * F.col("filled_count"))
        .select("column_name", "key_value", "filled_count", "row_estimate")
    )


def approx_rolling_changed_keys(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    first_day: date | None = None,
    window_days: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Estimate the distinct changed specialities in rolling windows ending on each landing day.

    One sketch per day is persisted, and the windows are computed from those sketches alone. An
    incremental run with the same output only needs to process the days from ``first_day`` onwards.
    """
    zone = RawZone(spark, raw)
    df = (zone.landed_since(start_of_day(first_day)) if first_day else zone).rows(
        SPECIALITIES
    )
    table = KeyedTable(
        spark,
        output or new_scratch_path(spark, "daily-keys"),
        DAILY_SUMMARY_SCHEMA,
        ["day"],
    )
    table.upsert(
        df.groupBy(timestamp_to_date("landed_at").alias("day")).agg(
            F.count("*").alias("row_count"), _distinct_sketch("espcod").alias("keys")
        )
    )

    window_end_dates = F.sequence("day", F.date_add("day", F.col("window_days") - 1))
    rolling_stats = (
        table.read()
        .withColumn("window_days", F.explode(F.lit(list(window_days))))
        .withColumn("landing_day", F.explode(window_end_dates))
        .groupBy("landing_day", "window_days")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("key_estimate"),
            F.max("day").alias("last_day"),
        )
    )
    return rolling_stats.where(F.col("last_day") == F.col("landing_day")).drop(
        "last_day"
    )
