"""Unit dimension and the surrogate keys that link courses to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null
from coursemill.functions.keys import (
    SENTINEL_KEY,
    fill_null_key,
    published_key,
    surrogate_key,
)
from coursemill.operators.stack import union_by_name
from coursemill.plans.catalogue import with_unit_or_sentinel
from coursemill.sinks.table import save_table
from coursemill.sources.feeds import SPECIALITIES, SPECIALITY_SOURCE_ID
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import new_scratch_path


def unit_dim_build(
    spark: SparkSession, raw: RawLocation, output: str | None = None
) -> DataFrame:
    """Build the unit dimension referenced by the courses' unit keys, and save it as a table.

    Old versions and deletes are included, since published rows still reference their units. The
    sentinel member, for courses without a unit, is present even if no course references it.
    """
    zone = RawZone(spark, raw)
    campus_specialities = (
        zone.changes(SPECIALITIES)
        .groupBy("espcampus", "espcod")
        .agg(F.max("changed_at").alias("changed_at"))
    )
    sentinel = spark.range(1, numPartitions=1).select(
        F.lit(SENTINEL_KEY).alias("cd_unidade")
    )
    units = (
        union_by_name(
            [with_unit_or_sentinel(campus_specialities, zone.codes), sentinel]
        )
        .groupBy("cd_unidade")
        .agg(
            F.sort_array(F.collect_set("espcampus")).alias("campuses"),
            F.count_distinct("espcod").alias("speciality_count"),
            F.max("changed_at").alias("dt_oper"),
        )
    )
    unit_code_or_null = F.nullif("cd_unidade", F.lit(SENTINEL_KEY))
    dimension = units.select(
        "cd_unidade",
        fill_null_key(surrogate_key(SPECIALITY_SOURCE_ID, unit_code_or_null)).alias(
            "id_unidade"
        ),
        F.when(F.size("campuses") > 0, F.array_join("campuses", ",")).alias(
            "campus_codes"
        ),
        "speciality_count",
        "dt_oper",
    )
    return save_table(dimension, output or new_scratch_path(spark, "unit-dimension"))


def null_safe_surrogate_keys(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Generate null-safe course and unit surrogate keys alongside the legacy published keys.

    The legacy keys hash every null code to the same valid-looking digest. The null-safe course
    key is null instead, and the null-safe unit key is the sentinel. ``needs_rekey`` flags the
    rows where consumers must migrate to the new keys.
    """
    zone = RawZone(spark, raw)
    natural_keys = zone.rows(SPECIALITIES).select("espcod", "espcampus").distinct()
    return zone.codes.standardise(natural_keys, "espcampus").withColumns(
        {
            "id_curso": surrogate_key(SPECIALITY_SOURCE_ID, "espcod"),
            "id_unidade": fill_null_key(
                surrogate_key(SPECIALITY_SOURCE_ID, "cd_unidade")
            ),
            "legacy_id_curso": published_key(SPECIALITY_SOURCE_ID, "espcod"),
            "legacy_id_unidade": published_key(SPECIALITY_SOURCE_ID, "cd_unidade"),
            "needs_rekey": ~all_not_null("espcod", "cd_unidade"),
        }
    )
