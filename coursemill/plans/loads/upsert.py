"""Upsert batches of speciality changes into the current courses table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators.latest import CHANGE_ORDER, get_latest_per_key
from coursemill.operators.skew import add_position_by_keys
from coursemill.plans.dimensions.course import (
    CourseLookups,
    apply_incremental_rules,
    enrich_speciality_changes,
)
from coursemill.schema import BOOLEAN, LONG, STRING, TIMESTAMP, build_schema, extend
from coursemill.session import run_concurrently
from coursemill.sinks.table import KeyedTable
from coursemill.sources.feeds import (
    SPECIALITIES,
    SPECIALITY_FEEDS,
    SPECIALITY_LOOKUPS,
    is_delete,
)
from coursemill.sources.landing import (
    write_landing_batches,
    read_batch,
    validate_batch_columns,
)
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import new_scratch_path

CURRENT_COURSES_SCHEMA = build_schema(
    id_curso=STRING,
    cd_curso=STRING,
    ds_curso=STRING,
    ds_curso_mkt=STRING,
    cd_unidade=STRING,
    ds_turno_padronizado=STRING,
    ds_modalidade_padronizado=STRING,
    ds_coordenador_curso=STRING,
    dt_oper=TIMESTAMP,
)
_STORAGE_SCHEMA = extend(
    CURRENT_COURSES_SCHEMA, changed_at=TIMESTAMP, change_id=LONG, is_deleted=BOOLEAN
)


def get_latest_courses(changes: DataFrame, lookups: CourseLookups) -> DataFrame:
    """Return the dimension row for each speciality's latest change, with an ``is_deleted`` flag."""
    latest = get_latest_per_key(changes.dropna(subset=["espcod"]), ["espcod"])
    enriched = enrich_speciality_changes(
        add_position_by_keys(latest, "espcod"), lookups.split_for(changes)
    )
    return apply_incremental_rules(enriched).withColumn("is_deleted", is_delete())


class CurrentCoursesTable:
    """Persisted table holding the current state of each course.

    Each row stores the timestamp and ID of its source change, and deletes are kept as tombstones.
    A late-arriving older change therefore cannot overwrite or restore a course, which makes
    merges idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, _STORAGE_SCHEMA, ["cd_curso"], CHANGE_ORDER
        )

    def merge(self, batch_path: str, lookups: CourseLookups) -> None:
        """Upsert a batch of speciality files, enriching only the latest change per course."""
        changes = SPECIALITIES.timed(
            read_batch(self.table.spark, SPECIALITIES, batch_path)
        )
        self.table.upsert(get_latest_courses(changes, lookups))

    def read(self) -> DataFrame:
        """Return the current courses, excluding tombstones."""
        return (
            self.table.read()
            .where(~F.col("is_deleted"))
            .select(*CURRENT_COURSES_SCHEMA.names)
        )


def merge_course_batch(
    spark: SparkSession, raw: RawLocation, batch_path: str, output: str
) -> None:
    """Upsert the speciality files under ``batch_path`` into the current courses table."""
    validate_batch_columns(spark, SPECIALITIES, batch_path)
    lookups = CourseLookups.current(RawZone(spark, raw).verified(*SPECIALITY_LOOKUPS))
    CurrentCoursesTable(spark, output).merge(batch_path, lookups)


def course_dim_upsert(
    spark: SparkSession, raw: RawLocation, output: str | None = None
) -> DataFrame:
    """Write the speciality feed as monthly batches, upsert each, and return the current courses."""
    zone = RawZone(spark, raw).verified(*SPECIALITY_FEEDS)
    courses_table = CurrentCoursesTable(
        spark, output or new_scratch_path(spark, "current-courses")
    )
    batches, lookups = run_concurrently(
        spark,
        lambda: write_landing_batches(
            zone.rows(SPECIALITIES), new_scratch_path(spark, "landing")
        ),
        lambda: CourseLookups.current(zone).split_for(zone.rows(SPECIALITIES)).stored(),
    )
    for batch in batches:
        courses_table.merge(batch.path, lookups)
    return courses_table.read()
