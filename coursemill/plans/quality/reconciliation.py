"""Reconcile the outputs of the full build and the batch build."""

from __future__ import annotations

from dataclasses import replace
from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators.compare import multiset_difference
from coursemill.operators.conform import conform_to_schema
from coursemill.operators.skew import NO_HOT_KEYS, positioned
from coursemill.plans.catalogue import get_course_coordinators
from coursemill.plans.dimensions.course import (
    COURSE_DIMENSION_SCHEMA,
    MAPPING_VALUE_COLUMNS,
    SPECIALITY_VALUE_COLUMNS,
    CourseLookups,
    apply_incremental_rules,
    apply_initial_load_rules,
    enrich_speciality_changes,
)
from coursemill.schema import LONG, TIMESTAMP, extend, drop_fields
from coursemill.sources.feeds import COORDINATORS, COURSES, SPECIALITIES, UNIT_MAPPINGS
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import materialize_all

# The operation type and time differ between the builds by design. The surrogate keys are derived
# from codes that are already compared, and would dominate the shuffle size.
_EXCLUDED_COLUMNS = ("tp_oper", "dt_oper", "id_curso", "id_unidade")
_COMPARISON_SCHEMA = extend(
    drop_fields(COURSE_DIMENSION_SCHEMA, *_EXCLUDED_COLUMNS), copies=LONG
)


def build_reconciliation(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Reconcile the full build with the batch build for each course.

    Both builds run their production logic on deduplicated inputs weighted by row count, so
    fan-out is computed by multiplying weights instead of materialising duplicates. Hot keys with
    many distinct versions on one or both sides of a join get the same skew handling as in the builds.
    """
    zone = RawZone(spark, raw)
    speciality_values = zone.rows(SPECIALITIES).select(*SPECIALITY_VALUE_COLUMNS)
    mapping_values = zone.rows(UNIT_MAPPINGS).select(
        *UNIT_MAPPINGS.key, *MAPPING_VALUE_COLUMNS
    )
    null_timestamp = F.lit(None).cast(TIMESTAMP)
    deduplicated = materialize_all(
        specialities=_deduplicate_with_counts(
            speciality_values, "own_copies"
        ).withColumn("changed_at", null_timestamp),
        mappings=_deduplicate_with_counts(mapping_values, "mapping_copies").withColumn(
            "mapped_at", null_timestamp
        ),
        courses=_deduplicate_with_counts(
            zone.rows(COURSES).select("curcod", "corcod"), "course_copies"
        ),
        names=_deduplicate_with_counts(
            zone.rows(COORDINATORS).select("corcod", "cornomechefe"), "name_copies"
        ),
    )
    specialities, mappings, courses, names = map(positioned, deduplicated)
    full_lookups = CourseLookups.of_versions(
        mappings, courses, names, zone.codes, specialities
    )
    batch_lookups = replace(
        full_lookups,
        coordinators=get_course_coordinators(zone),
        hot_coordinators=NO_HOT_KEYS,
    )
    full_output = _multiply_weights(
        apply_initial_load_rules(enrich_speciality_changes(specialities, full_lookups))
    )
    batch_output = _multiply_weights(
        apply_incremental_rules(enrich_speciality_changes(specialities, batch_lookups))
    )
    status = (
        F.when(F.col("only_left") + F.col("only_right") == 0, "equal")
        .when(F.col("same_values"), "copies_differ")
        .otherwise("values_differ")
    )
    return multiset_difference(full_output, batch_output, "cd_curso").select(
        "cd_curso",
        F.col("left_rows").alias("full_rows"),
        F.col("right_rows").alias("batch_rows"),
        F.col("only_left").alias("only_full"),
        F.col("only_right").alias("only_batch"),
        status.alias("verdict"),
    )


def _deduplicate_with_counts(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_column))


def _multiply_weights(df: DataFrame) -> DataFrame:
    """Return the comparison columns and the product of all weights; unmatched lookups count as 1."""
    weights = (
        F.coalesce(name, F.lit(1)) for name in df.columns if name.endswith("_copies")
    )
    return conform_to_schema(df.withColumn("copies", prod(weights)), _COMPARISON_SCHEMA)
