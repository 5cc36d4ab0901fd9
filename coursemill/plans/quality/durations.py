"""Detect outliers in course durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null, first_matching_label
from coursemill.functions.numbers import to_number
from coursemill.operators.lookup import enrich
from coursemill.operators.statistics import exact_medians
from coursemill.sources.feeds import SPECIALITIES
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import materialize


def duration_outliers(
    spark: SparkSession, raw: RawLocation, factor: float = 3.0
) -> DataFrame:
    """Flag active specialities whose duration would give an implausible number of semesters.

    A duration is flagged if it is not positive, exceeds ``factor`` times the median for its
    course type (usually hours entered as months), or exceeds the speciality's own maximum.
    """
    active_specialities = RawZone(spark, raw).live(
        SPECIALITIES, "esptipo", "espduracao", "espduracaomaxima"
    )
    parsed = active_specialities.select(
        "espcod",
        "esptipo",
        to_number("espduracao").alias("months"),
        to_number("espduracaomaxima").alias("max_months"),
        # Wrap the type in a struct to make the join key null-safe.
        F.struct("esptipo").alias("type_group"),
    )
    durations = materialize(parsed, "durations")
    months = F.col("months")
    medians = exact_medians(
        durations.where(months > 0), "type_group", "months", "type_median"
    )
    finding = first_matching_label(
        {
            "not_positive": months <= 0,
            "far_above_type": months > factor * F.col("type_median"),
            "above_maximum": months > F.col("max_months"),
        }
    )
    classified = enrich(durations, medians, ["type_group"]).withColumn(
        "finding", finding
    )
    return classified.where(all_not_null("finding")).drop("type_group")
