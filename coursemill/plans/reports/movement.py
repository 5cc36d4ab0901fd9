"""Monthly additions to and removals from each unit's catalogue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null, is_distinct_from, total
from coursemill.functions.times import truncate_to_month
from coursemill.operators.latest import CHANGE_ORDER, get_latest_per_key
from coursemill.plans.catalogue import with_unit_or_sentinel
from coursemill.sources.feeds import SPECIALITIES, is_delete
from coursemill.sources.raw_zone import RawLocation, RawZone


def monthly_catalogue_movement(
    spark: SparkSession,
    raw: RawLocation,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2024, 6, 1),
) -> DataFrame:
    """Return opening, entered, departed and closing speciality counts per unit and month.

    The opening count is the cumulative sum of earlier moves, so no monthly snapshots are needed.
    """
    start_month, end_month = (
        F.lit(month.replace(day=1)) for month in (first_month, last_month)
    )
    moves = _compute_monthly_net_moves(RawZone(spark, raw), first_month).where(
        F.col("month") <= end_month
    )
    # Each move contributes to its own month and to every later month in the report.
    report_months = F.sequence(
        F.greatest("month", start_month), end_month, F.expr("INTERVAL 1 MONTH")
    )
    exploded_moves = moves.withColumn("month_start", F.explode(report_months))

    in_month = F.col("month") == F.col("month_start")
    net_change = F.col("entered") - F.col("departed")
    report = exploded_moves.groupBy("month_start", "cd_unidade").agg(
        total(net_change, where=~in_month).alias("opening_count"),
        total("entered", where=in_month).alias("entered_count"),
        total("departed", where=in_month).alias("departed_count"),
        total(net_change).alias("closing_count"),
    )
    return report.where(F.col("opening_count") + F.col("closing_count") > 0)


def _compute_monthly_net_moves(zone: RawZone, first_month: date) -> DataFrame:
    """Count the specialities that ``entered`` and ``departed`` each unit between month ends.

    Changes before ``first_month`` are bucketed into the month preceding it. Rows are deduplicated
    to the latest change per speciality and month before the window function is applied.
    """
    baseline_month = F.add_months(F.lit(first_month.replace(day=1)), -1)
    changes = zone.sequenced(SPECIALITIES).select(
        "espcod",
        F.greatest(truncate_to_month("changed_at"), baseline_month).alias("month"),
        *CHANGE_ORDER,
        "espcampus",
        "tp_oper",
    )
    month_end_states = with_unit_or_sentinel(
        get_latest_per_key(changes, ["espcod", "month"]), zone.codes
    )
    unit = F.when(~is_delete(), F.col("cd_unidade"))
    transitions = month_end_states.select(
        "month",
        unit.alias("entered"),
        F.lag(unit)
        .over(Window.partitionBy("espcod").orderBy("month"))
        .alias("departed"),
    )
    directions = ["entered", "departed"]
    unit_changes = transitions.where(is_distinct_from(*directions))
    moves = unit_changes.unpivot("month", directions, "direction", "cd_unidade")
    return (
        moves.where(all_not_null("cd_unidade"))
        .groupBy("month", "cd_unidade")
        .agg(
            *(F.count_if(F.col("direction") == name).alias(name) for name in directions)
        )
    )
