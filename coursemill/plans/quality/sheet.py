"""Audit of the manually maintained mapping sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import (
    all_not_null,
    is_distinct_from,
    first_matching_label,
)
from coursemill.functions.numbers import to_integer
from coursemill.operators.lookup import enrich
from coursemill.plans.catalogue import get_latest_mappings
from coursemill.sources.feeds import SPECIALITIES, UNIT_MAPPINGS, is_delete
from coursemill.sources.raw_zone import RawLocation, RawZone


def stale_mapping_rows(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Return the mapping sheet rows that match no live speciality, with the reason for each.

    The sheet is keyed by campus, so a speciality that changes campus silently loses its marketing
    name and migration flag. ``current_campus`` is the campus the mapping should now reference.
    """
    zone = RawZone(spark, raw)
    specialities = zone.latest(SPECIALITIES, "espcampus", "tp_oper").select(
        "espcod",
        is_delete().alias("is_deleted"),
        F.when(~is_delete(), F.col("espcampus")).alias("current_campus"),
    )
    reason = first_matching_label(
        {
            "unknown_speciality": F.col("is_deleted").isNull(),
            "deleted": F.col("is_deleted"),
            "other_campus": is_distinct_from("cd_unidade", "current_campus"),
        }
    )
    mappings = get_latest_mappings(zone, "fl_migrar")
    classified = enrich(
        mappings, specialities, {"cd_especialidade": "espcod"}, even=True
    ).select(
        *UNIT_MAPPINGS.key,
        to_integer("fl_migrar", "int").alias("fl_migrar"),
        "mapped_at",
        reason.alias("reason"),
        "current_campus",
    )
    return classified.where(all_not_null("reason"))
