"""Exact and fuzzy record matching by name. Names are deduplicated before comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.text import normalize_name
from coursemill.operators.graph import group_by_component
from coursemill.operators.lookup import enrich
from coursemill.operators.similarity import (
    find_edit_distance_pairs,
    find_spanning_edges,
)
from coursemill.operators.stack import union_by_name
from coursemill.plans.catalogue import get_coordinator_names
from coursemill.sources.feeds import ED_COURSES, SPECIALITIES
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import materialize, materialize_all

# Normalised placeholder name used when no coordinator has been appointed yet.
PLACEHOLDER_NAME = "a definir"


def _get_normalised_course_names(zone: RawZone) -> DataFrame:
    active_courses = zone.live(ED_COURSES, "ecur_nm")
    return active_courses.select(
        "ecur_cd", normalize_name("ecur_nm").alias("folded_name")
    )


def cross_source_name_match(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Count the active specialities matching each active second-source course by normalised name."""
    zone = RawZone(spark, raw)
    stats_by_name = (
        zone.live(SPECIALITIES, "espdesc", "espcampus")
        .groupBy(normalize_name("espdesc").alias("folded_name"))
        .agg(
            F.count("*").alias("match_count"),
            F.count_distinct("espcampus").alias("campus_count"),
            F.min("espcod").alias("first_espcod"),
        )
    )
    return enrich(
        _get_normalised_course_names(zone), stats_by_name, ["folded_name"]
    ).fillna(0)


def cross_source_fuzzy_match(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Match each active second-source course to the closest speciality by name edit distance.

    The maximum edit distance is two, and ties are broken by the lowest ``espcod``. Fuzzy matching
    runs only on names without an exact match.
    """
    zone = RawZone(spark, raw)
    min_code_by_name = (
        zone.live(SPECIALITIES, "espdesc")
        .groupBy(normalize_name("espdesc").alias("other"))
        .agg(F.min("espcod").alias("espcod"))
    )
    courses, candidates = materialize_all(
        courses=_get_normalised_course_names(zone), offered=min_code_by_name
    )
    names = candidates.select("other")

    fuzzy_matches = find_edit_distance_pairs(
        courses.select("folded_name").subtract(names), names
    )
    exact_matches = candidates.withColumns(
        {"text": F.col("other"), "distance": F.lit(0)}
    )
    best_matches = (
        union_by_name(
            [exact_matches, enrich(fuzzy_matches, candidates, ["other"], "inner")]
        )
        .groupBy("text")
        .agg(F.min(F.struct("distance", "espcod", "other")).alias("best"))
    )
    return enrich(courses, best_matches, {"folded_name": "text"}).select(
        "ecur_cd",
        "best.espcod",
        F.col("best.other").alias("matched_name"),
        F.col("best.distance").alias("edit_distance"),
    )


def duplicate_coordinator_groups(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Cluster coordinator codes by transitively linking names within an edit distance of two."""
    name = F.nullif(normalize_name("cornomechefe"), F.lit(PLACEHOLDER_NAME))
    normalised = get_coordinator_names(RawZone(spark, raw)).withColumn("name", name)
    coordinators = materialize(normalised, "coordinators")
    edges = find_spanning_edges(coordinators.select("name"))
    return group_by_component(coordinators, "corcod", "name", edges).drop("name")
