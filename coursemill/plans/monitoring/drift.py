"""Measure month-over-month drift in the distribution of raw codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import total
from coursemill.functions.times import truncate_to_month
from coursemill.operators.lookup import enrich
from coursemill.sources.feeds import SPECIALITIES
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import materialize

MONITORED_COLUMNS = ["espcampus", "espturno", "espmodalidade", "esptipo", "tp_oper"]


def code_distribution_drift(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Compare each landing month's speciality code distributions with the previous month's.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    df = RawZone(spark, raw).rows(SPECIALITIES)
    changes = df.select(
        "change_id", truncate_to_month("landed_at").alias("month"), *MONITORED_COLUMNS
    )
    unpivoted = changes.distinct().unpivot(
        "month", MONITORED_COLUMNS, "column_name", "value"
    )
    counts = materialize(
        unpivoted.groupBy("column_name", "month", "value").count(), "code-counts"
    )

    # Each month is used twice: as the current period and as the next month's baseline.
    group_keys = ["column_name", "month_start"]
    is_current = F.col("month") == F.col("month_start")
    paired_counts = (
        counts.withColumn(
            "month_start", F.explode(F.array("month", F.add_months("month", 1)))
        )
        .groupBy(*group_keys, "value")
        .agg(
            total("count", is_current).alias("now"),
            total("count", ~is_current).alias("before"),
        )
    )
    totals = (
        paired_counts.groupBy(*group_keys)
        .agg(F.sum("now").alias("all_now"), F.sum("before").alias("all_before"))
        .where(F.least("all_now", "all_before") > 0)
    )
    current_count = F.col("now")
    previous_count = F.col("before")
    share_diff = F.abs(
        current_count / F.col("all_now") - previous_count / F.col("all_before")
    )
    return (
        enrich(paired_counts, totals, group_keys, "inner")
        .groupBy(*group_keys)
        .agg(
            F.least(F.sum(share_diff) / 2, F.lit(1.0)).alias("drift"),
            F.count_if(previous_count == 0).alias("new_values"),
            F.count_if(current_count == 0).alias("lost_values"),
        )
    )
