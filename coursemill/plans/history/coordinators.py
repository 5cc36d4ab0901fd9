"""Point-in-time lookups and history of course coordinators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import is_distinct_from
from coursemill.operators.as_of import interval_join, overlap_join
from coursemill.operators.versions import build_scd2_versions
from coursemill.plans.catalogue import get_course_coordinators, enrich_by_course
from coursemill.sources.feeds import COORDINATORS, COURSES, SPECIALITIES
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import materialize


def _with_coordinator_as_of(
    df: DataFrame, id_column: str, zone: RawZone, time_column: str
) -> DataFrame:
    """Add ``corcod`` and ``cornomechefe`` using as-of joins to the lookups on ``time_column``."""
    assigned = interval_join(
        df, zone.changes(COURSES), "curcod", time_column, ["corcod"], [id_column]
    )
    coordinators = zone.changes(COORDINATORS)
    return interval_join(
        materialize(assigned, "assigned"),
        coordinators,
        "corcod",
        time_column,
        ["cornomechefe"],
        [id_column],
    )


def coordinator_at_change_time(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Enrich each speciality change with the coordinator as of its change time."""
    zone = RawZone(spark, raw)
    changes = zone.changes(SPECIALITIES).select(
        "change_id", "espcod", "changed_at", "curcod"
    )
    return _with_coordinator_as_of(changes, "change_id", zone, "changed_at").drop(
        "curcod"
    )


def coordinator_change_propagation(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Find published courses with a stale coordinator name.

    A course is published when its speciality changes, using the lookup rows that had landed by
    then. A later change to a lookup alone does not republish it.
    """
    zone = RawZone(spark, raw)
    specialities = materialize(zone.live(SPECIALITIES, "curcod", "landed_at"), "live")
    current = get_course_coordinators(zone).withColumnRenamed(
        "cornomechefe", "current_name"
    )
    published = _with_coordinator_as_of(specialities, "espcod", zone, "landed_at")
    joined = enrich_by_course(published, current, zone)
    return joined.where(is_distinct_from("cornomechefe", "current_name")).select(
        F.col("espcod").alias("cd_curso"),
        "curcod",
        F.col("cornomechefe").alias("published_name"),
        "current_name",
    )


def coordinator_timeline(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Split each course's history into maximal intervals with the same coordinator code and name."""
    zone = RawZone(spark, raw)
    assignments = build_scd2_versions(zone.changes(COURSES), "curcod", ["corcod"])
    name_versions = build_scd2_versions(
        zone.changes(COORDINATORS), "corcod", ["cornomechefe"]
    )
    # The name is already null before a code's first row, so a first version with a null name is redundant.
    name_versions = name_versions.where(
        (F.col("version_no") > 1) | F.col("cornomechefe").isNotNull()
    )
    timeline = overlap_join(
        assignments.drop("version_no"),
        name_versions,
        "corcod",
        ["cornomechefe"],
        ["curcod", "valid_from"],
    )
    return timeline.select("curcod", "valid_from", "valid_to", "corcod", "cornomechefe")
