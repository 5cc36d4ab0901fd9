"""Monitor feed arrival latency and daily volume."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null
from coursemill.functions.times import timestamp_to_date, elapsed_interval
from coursemill.operators.latest import CHANGE_ORDER
from coursemill.operators.sequence import KeyOrder, running_max
from coursemill.operators.stack import union_by_name
from coursemill.sources.feeds import (
    COURSES,
    ED_COURSES,
    ED_HISTORY,
    ED_MODULES,
    SPECIALITIES,
    SPECIALITY_FEEDS,
)
from coursemill.sources.raw_zone import RawLocation, RawZone

ON_TIME_THRESHOLD = timedelta(hours=1)
LATE_THRESHOLD = timedelta(hours=24)

# Feeds expected to deliver data every day.
DAILY_FEEDS = (*SPECIALITY_FEEDS, ED_COURSES, ED_MODULES, ED_HISTORY)
BASELINE_DAYS = 7


def late_arrival_report(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Count changes by latency bucket, plus out-of-order arrivals, per feed and landing day.

    A change is out of order (``overtaken_count``) if it lands after a newer change to the same
    key. It would overwrite newer data in a load that applies changes in arrival order.
    """
    logs = RawZone(spark, raw).logs(SPECIALITIES, COURSES, ED_COURSES, ED_MODULES)
    # Changes that land together are sorted by change time, so they are in order among themselves.
    key_order = KeyOrder.sampled(
        ["natural_key", "table_name"], ["landed_at", *CHANGE_ORDER], *logs
    )
    changes = union_by_name(logs).select(*key_order.keys, *key_order.order)
    arrivals = key_order.scan_distinct(changes, newest=running_max("changed_at"))

    lag = elapsed_interval("changed_at", "landed_at")
    zero_lag = timedelta(0)
    metric_conditions = {
        "untimed_count": lag.isNull(),
        "ahead_count": lag < zero_lag,
        "prompt_count": (lag >= zero_lag) & (lag <= ON_TIME_THRESHOLD),
        "delayed_count": (lag > ON_TIME_THRESHOLD) & (lag <= LATE_THRESHOLD),
        "late_count": lag > LATE_THRESHOLD,
        "overtaken_count": all_not_null("natural_key")
        & (F.col("newest") > F.col("changed_at")),
    }
    return arrivals.groupBy(
        "table_name", timestamp_to_date("landed_at").alias("landing_day")
    ).agg(
        F.count("*").alias("change_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in metric_conditions.items()
        ),
    )


def landing_volume_anomalies(
    spark: SparkSession, raw: RawLocation, factor: float = 3.0
) -> DataFrame:
    """Classify each feed's daily row count against the median of the previous seven days.

    The window functions run on aggregated data, with one row per feed and calendar day.
    """
    df = RawZone(spark, raw).stacked(*DAILY_FEEDS)
    daily_counts = df.groupBy(
        "table_name", timestamp_to_date("landed_at").alias("day")
    ).count()

    # Fill date gaps by expanding each day with data over the empty days that follow it.
    next_day = F.lead("day").over(Window.partitionBy("table_name").orderBy("day"))
    date_ranges = daily_counts.withColumn(
        "until", F.coalesce(F.date_sub(next_day, 1), "day")
    )
    count_or_zero = F.when(
        F.col("landing_day") == F.col("day"), F.col("count")
    ).otherwise(0)
    gap_filled = date_ranges.withColumn(
        "landing_day", F.explode(F.sequence("day", "until"))
    ).select("table_name", "landing_day", count_or_zero.alias("row_count"))

    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("landing_day")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    sorted_counts = F.sort_array(F.collect_list("row_count").over(baseline_window))
    median = F.when(
        F.size(sorted_counts) == BASELINE_DAYS, F.get(sorted_counts, BASELINE_DAYS // 2)
    )
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    status = (
        F.when(baseline.isNull() | (baseline == 0), "unknown")
        .when(row_count == 0, "silent")
        .when(row_count > factor * baseline, "spike")
        .when(factor * row_count < baseline, "drop")
        .otherwise("normal")
    )
    return gap_filled.withColumn("baseline", median).withColumn("verdict", status)
