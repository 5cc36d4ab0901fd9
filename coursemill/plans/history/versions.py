"""SCD Type 2 history of courses and their coordinator assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null
from coursemill.operators.compare import diff_snapshots
from coursemill.operators.latest import get_latest_per_key
from coursemill.operators.versions import build_scd2_versions
from coursemill.plans.dimensions.course import DIMENSION_COLUMN_MAP
from coursemill.schema import LONG, STRING, TIMESTAMP, build_schema
from coursemill.sinks.table import KeyedTable, save_table
from coursemill.sources.feeds import COURSES, DELETE, SPECIALITIES, is_delete
from coursemill.sources.landing import (
    write_landing_batches,
    read_batch,
    validate_batch_columns,
)
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import new_scratch_path

# A change to any of these columns creates a new version of a course.
TRACKED_COLUMNS = (
    "ds_curso",
    "ds_tipo_curso",
    "cd_unidade",
    "ds_turno_padronizado",
    "ds_modalidade_padronizado",
)

_CHANGES_SCHEMA = build_schema(
    curcod=STRING, changed_at=TIMESTAMP, change_id=LONG, corcod=STRING
)
_VERSIONS_SCHEMA = build_schema(
    curcod=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    corcod=STRING,
    operation=STRING,
)


def course_dim_type2_history(
    spark: SparkSession, raw: RawLocation, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 course history from the speciality log, and save it as a table.

    Standardised codes are tracked, so a new spelling of the same shift does not create a version.
    """
    zone = RawZone(spark, raw)
    changes = zone.codes.standardise(
        zone.changes(SPECIALITIES), "espcampus", "espturno", "espmodalidade"
    ).withColumnsRenamed(DIMENSION_COLUMN_MAP)
    versions = build_scd2_versions(changes, "cd_curso", TRACKED_COLUMNS, is_delete())
    history = versions.withColumn("is_current", F.col("valid_to").isNull())
    return save_table(history, output or new_scratch_path(spark, "course-versions"))


class AssignmentHistory:
    """Persisted SCD Type 2 history of course coordinator assignments.

    Versions alone are not enough to merge a late-arriving change: when one splits a version, a
    previously redundant change repeating the old coordinator may need its own version. So the
    latest change per course and timestamp is also stored, and versions are rebuilt from those.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.changes = KeyedTable(
            spark,
            f"{path}/changes",
            _CHANGES_SCHEMA,
            ["curcod", "changed_at"],
            ["change_id"],
        )
        self.versions = KeyedTable(
            spark, f"{path}/versions", _VERSIONS_SCHEMA, ["curcod", "valid_from"]
        )

    def merge(self, batch_path: str) -> None:
        """Merge the course files under ``batch_path``, upserting only the versions that change."""
        batch = COURSES.timed(read_batch(self.changes.spark, COURSES, batch_path))
        valid_changes = batch.where(all_not_null(*self.changes.keys)).select(
            *_CHANGES_SCHEMA.names
        )
        upserted = self.changes.upsert(
            get_latest_per_key(valid_changes, self.changes.keys, ["change_id"])
        )
        affected_courses = upserted.select("curcod")
        rebuilt = build_scd2_versions(
            self.changes.written(matching=affected_courses), "curcod", ["corcod"]
        )
        old_versions = self._standing(affected_courses)
        new_versions = rebuilt.drop("version_no")
        self.versions.upsert(
            diff_snapshots(old_versions, new_versions, self.versions.keys)
        )

    def read(self) -> DataFrame:
        """Return all versions of all courses, with an ``is_current`` flag."""
        return self._standing().withColumn("is_current", F.col("valid_to").isNull())

    def _standing(self, courses: DataFrame | None = None) -> DataFrame:
        versions = self.versions.read(matching=courses)
        return versions.where(F.col("operation") != DELETE).drop("operation")


def merge_assignment_batch(spark: SparkSession, batch_path: str, output: str) -> None:
    """Merge the course files under ``batch_path`` into the stored coordinator history."""
    validate_batch_columns(spark, COURSES, batch_path)
    AssignmentHistory(spark, output).merge(batch_path)


def course_assignment_type2_merge(
    spark: SparkSession, raw: RawLocation, output: str | None = None
) -> DataFrame:
    """Merge the course feed into the coordinator history in monthly batches, and return the history.

    The result matches a full rebuild, however late a change arrives.
    """
    history = AssignmentHistory(
        spark, output or new_scratch_path(spark, "assignment-history")
    )
    raw_changes = RawZone(spark, raw).verified(COURSES).rows(COURSES)
    for batch in write_landing_batches(raw_changes, new_scratch_path(spark, "landing")):
        history.merge(batch.path)
    return history.read()
