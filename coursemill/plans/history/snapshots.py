"""Point-in-time snapshots of the course dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.numbers import to_number
from coursemill.functions.times import timestamp_literal
from coursemill.operators.compare import diff_snapshots
from coursemill.operators.lookup import enrich
from coursemill.plans.catalogue import (
    get_course_coordinators,
    enrich_by_course,
    get_latest_mappings,
)
from coursemill.plans.dimensions.course import DIMENSION_COLUMN_MAP
from coursemill.sinks.folders import write_new
from coursemill.sources.feeds import MAPPING_KEY, SPECIALITIES
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import new_scratch_path


def course_dim_as_of(
    spark: SparkSession,
    raw: RawLocation,
    effective_time: datetime = datetime(2024, 4, 1),
    knowledge_time: datetime = datetime(2024, 4, 3),
) -> DataFrame:
    """Rebuild the courses as of ``effective_time`` from data landed before ``knowledge_time``.

    Changes that land later cannot affect the result, so a past report can be reproduced exactly.
    """
    known_zone = RawZone(spark, raw).landed_before(knowledge_time)
    zone = known_zone.where(F.col("changed_at") < timestamp_literal(effective_time))
    df = zone.live(SPECIALITIES, "espdesc", "espcampus", "curcod", "changed_at")
    df = enrich(
        df, get_latest_mappings(zone, "ds_especialidade_mkt"), MAPPING_KEY, even=True
    )
    df = enrich_by_course(df, get_course_coordinators(zone), known_zone)
    df = zone.codes.standardise(df, "espcampus").withColumnsRenamed(
        DIMENSION_COLUMN_MAP
    )
    return df.select(
        "cd_curso",
        "ds_curso",
        "cd_unidade",
        "ds_curso_mkt",
        "ds_coordenador_curso",
        F.greatest("changed_at", "mapped_at").alias("dt_oper"),
    )


def course_snapshot_diff(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    since: datetime = datetime(2024, 4, 1),
) -> DataFrame:
    """Write the net inserts, updates and deletes since an earlier snapshot as a new change feed.

    Courses inserted and then deleted, or updated and then reverted, between snapshots are omitted.
    """
    zone = RawZone(spark, raw)
    changes = diff_snapshots(
        _build_snapshot(zone.landed_before(since)), _build_snapshot(zone), ["cd_curso"]
    )
    change_feed = changes.withColumnRenamed("operation", "tp_oper")
    return write_new(change_feed, output or new_scratch_path(spark, "course-changes"))


def _build_snapshot(zone: RawZone) -> DataFrame:
    specialities = zone.live(
        SPECIALITIES, "espcampus", "espdesc", "espturno", "espduracao"
    )
    return zone.codes.standardise(specialities, "espcampus", "espturno").select(
        F.col("espcod").alias("cd_curso"),
        "cd_unidade",
        F.col("espdesc").alias("ds_curso"),
        "ds_turno_padronizado",
        to_number("espduracao").alias("qt_duracao_curso"),
    )
