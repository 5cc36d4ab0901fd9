"""Enrich speciality changes without join fan-out or dropped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators.latest import CHANGE_ORDER, get_latest_with_change_count
from coursemill.operators.lookup import enrich, require_unique_keys
from coursemill.operators.skew import JoinSide, find_hot_keys, positioned
from coursemill.plans.catalogue import get_coordinator_names, get_course_assignments
from coursemill.sources.feeds import (
    COORDINATORS,
    COURSES,
    MAPPING_KEY,
    SPECIALITIES,
    UNIT_MAPPINGS,
)
from coursemill.sources.raw_zone import RawLocation, RawZone


def guarded_lookup_enrichment(
    spark: SparkSession, raw: RawLocation, strict: bool = False
) -> DataFrame:
    """Add the marketing name, coordinator and lookup match indicators to every speciality row.

    Each lookup is deduplicated to its latest row per key. In ``strict`` mode, duplicate lookup
    keys raise an error instead.
    """
    zone = RawZone(spark, raw)
    if strict:
        for feed in (UNIT_MAPPINGS, COURSES, COORDINATORS):
            require_unique_keys(zone.rows(feed), feed.key, feed.name)

    mapping_changes = zone.changes(UNIT_MAPPINGS).select(
        *UNIT_MAPPINGS.key, *CHANGE_ORDER, "ds_especialidade_mkt"
    )
    mappings = get_latest_with_change_count(mapping_changes, UNIT_MAPPINGS.key).drop(
        *CHANGE_ORDER
    )
    courses = enrich(
        get_course_assignments(zone).withColumn("course_found", F.lit(True)),
        get_coordinator_names(zone).withColumn("coordinator_found", F.lit(True)),
        ["corcod"],
    )

    df = positioned(zone.rows(SPECIALITIES))
    hot_mapping_keys, hot_course_keys = find_hot_keys(
        JoinSide(df, MAPPING_KEY), JoinSide(df, ["curcod"])
    )
    df = enrich(df, mappings, MAPPING_KEY, hot=hot_mapping_keys)
    return enrich(df, courses, ["curcod"], hot=hot_course_keys).select(
        "change_id",
        "espcod",
        "ds_especialidade_mkt",
        "corcod",
        "cornomechefe",
        F.coalesce("change_count", F.lit(0)).alias("mapping_candidates"),
        F.col("course_found").isNotNull().alias("course_found"),
        F.col("coordinator_found").isNotNull().alias("coordinator_found"),
    )
