"""Reports on live specialities, by unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null, total
from coursemill.functions.keys import surrogate_key
from coursemill.functions.numbers import months_to_semesters, to_integer, to_number
from coursemill.operators.lookup import enrich
from coursemill.operators.statistics import top_n_per_group
from coursemill.plans.catalogue import (
    get_coordinator_names,
    get_course_assignments,
    get_latest_mappings,
    with_unit_or_sentinel,
)
from coursemill.sources.feeds import MAPPING_KEY, SPECIALITIES, SPECIALITY_SOURCE_ID
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import materialize


def catalogue_cube(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Summarise the live specialities by unit, shift and delivery mode, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask (unit = 4, shift = 2, delivery mode = 1), which
    distinguishes a subtotal from a group whose code is null.
    """
    zone = RawZone(spark, raw)
    code_cols = ("espcampus", "espturno", "espmodalidade")
    dimensions = ("cd_unidade", "ds_turno_padronizado", "ds_modalidade_padronizado")
    live = zone.codes.standardise(
        zone.live(SPECIALITIES, *code_cols, "curcod", "espduracao"), *code_cols
    )
    with_duration = live.withColumn("months", to_number("espduracao")).withColumn(
        "semesters", F.when(F.col("months") > 0, months_to_semesters("months"))
    )
    cube = with_duration.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.count("*").alias("speciality_count"),
        F.count_distinct("curcod").alias("course_count"),
        F.avg("semesters").alias("mean_semesters"),
    )
    return cube.select(
        "rolled_up", *dimensions, "speciality_count", "course_count", "mean_semesters"
    )


def busiest_coordinators(
    spark: SparkSession, raw: RawLocation, places: int = 3
) -> DataFrame:
    """Return the top ``places`` coordinators in each unit, ranked by live speciality count."""
    zone = RawZone(spark, raw)
    live = zone.codes.standardise(
        zone.live(SPECIALITIES, "espcampus", "curcod"), "espcampus"
    )
    counts_by_course = live.groupBy("cd_unidade", "curcod").count()
    workloads = (
        enrich(
            counts_by_course,
            get_course_assignments(zone),
            ["curcod"],
            "inner",
            even=True,
        )
        .where(all_not_null("cd_unidade", "corcod"))
        .groupBy("cd_unidade", "corcod")
        .agg(total("count").alias("speciality_count"))
    )
    order_by = [F.desc("speciality_count"), "corcod"]
    top_coordinators = top_n_per_group(workloads, ["cd_unidade"], order_by, places)
    return enrich(top_coordinators, get_coordinator_names(zone), ["corcod"]).select(
        "cd_unidade", "place", "corcod", "cornomechefe", "speciality_count"
    )


def migration_progress(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Count live specialities per unit by migration status: migrate, stay, unclear or unlisted."""
    zone = RawZone(spark, raw)
    migration_flags = get_latest_mappings(zone, "fl_migrar").withColumns(
        {"flag": to_integer("fl_migrar", "int"), "listed": F.lit(True)}
    )
    live = enrich(
        zone.live(SPECIALITIES, "espcampus"), migration_flags, MAPPING_KEY, even=True
    )
    by_unit = with_unit_or_sentinel(live, zone.codes).groupBy(
        F.col("cd_unidade").alias("unit_code")
    )
    migrate_count = F.count_if(F.col("flag") == 1)
    stay_count = F.count_if(F.col("flag") == 0)
    return by_unit.agg(
        F.count("*").alias("speciality_count"),
        migrate_count.alias("migrate_count"),
        stay_count.alias("stay_count"),
        (F.count("listed") - migrate_count - stay_count).alias("unclear_count"),
        (F.count("*") - F.count("listed")).alias("unlisted_count"),
        F.try_divide(migrate_count, migrate_count + stay_count).alias("migrate_share"),
    )


def audit_sample(spark: SparkSession, raw: RawLocation, per_unit: int = 5) -> DataFrame:
    """Sample live specialities for manual review, stratified by unit and weighted by unit size.

    The rows with the lowest surrogate keys are selected. The key is a hash, so the sample is
    pseudorandom, deterministic across runs and mostly stable as the catalogue grows.
    """
    zone = RawZone(spark, raw)
    live = with_unit_or_sentinel(
        zone.live(SPECIALITIES, "espcampus", "espdesc"), zone.codes
    )
    candidates = live.select(
        F.col("espcod").alias("cd_curso"),
        surrogate_key(SPECIALITY_SOURCE_ID, "espcod").alias("id_curso"),
        F.col("espdesc").alias("ds_curso"),
        "cd_unidade",
    )
    courses = materialize(candidates, "live-courses")
    weights = courses.groupBy("cd_unidade").agg(
        (F.count("*") / F.least(F.count("*"), F.lit(per_unit))).alias("weight")
    )
    sample = top_n_per_group(courses, ["cd_unidade"], ["id_curso"], per_unit)
    return sample.join(weights, "cd_unidade").select(*courses.columns, "weight")
