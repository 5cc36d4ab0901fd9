"""Keep the course dimension up to date as changes land."""

from __future__ import annotations

from dataclasses import replace
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill import files
from coursemill.functions.columns import all_not_null
from coursemill.operators.latest import get_latest_per_key
from coursemill.operators.skew import positioned
from coursemill.operators.stack import union_by_name
from coursemill.plans.dimensions.course import (
    SPECIALITY_VALUE_COLUMNS,
    CourseLookups,
    build_course_changes,
)
from coursemill.plans.loads.batch import publish_course_changes, read_course_dimension
from coursemill.schema import BOOLEAN, LONG, STRING, TIMESTAMP, build_schema
from coursemill.sinks.table import KeyedTable
from coursemill.sources.feeds import (
    COURSE_FEEDS,
    SPECIALITIES,
    SPECIALITY_LOOKUPS,
    is_delete,
)
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from coursemill.workspace import new_scratch_path

CURRENT_RECORDS_SCHEMA = build_schema(
    id_sistema_origem=LONG,
    cd_curso=STRING,
    change_id=LONG,
    ds_curso=STRING,
    ds_turno_padronizado=STRING,
    dt_oper=TIMESTAMP,
    is_deleted=BOOLEAN,
)


def stream_course_dim_build(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append course dimension rows as speciality changes land, and return the dimension.

    Each micro-batch runs the batch build once with the current lookups, which are cached and
    rebuilt only when their feeds have grown. A micro-batch replayed after a restart overwrites its
    own partition.
    """
    output = output or new_scratch_path(spark, "course-stream")
    zone = RawZone(spark, raw)

    @lru_cache(maxsize=1)
    def load_lookups(*_feed_sizes: int) -> CourseLookups:
        return CourseLookups.current_coordinators(
            zone.verified(*SPECIALITY_LOOKUPS)
        ).stored()

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed_sizes = (
            files.size(spark, zone.path(feed.name)) for feed in SPECIALITY_LOOKUPS
        )
        lookups = replace(load_lookups(*feed_sizes), codes=zone.codes)
        publish_course_changes(
            build_course_changes(batch_df, lookups), output, batch_id
        )

    # Spark cannot prune columns through foreachBatch, so select the required ones here.
    specialities = zone.stream(SPECIALITIES, pace.files_per_batch)
    changes = positioned(
        specialities.select(*SPECIALITY_VALUE_COLUMNS, "tp_oper", "changed_at")
    )
    run_stream(spark, changes.writeStream.foreachBatch(publish_batch), output, pace)
    return read_course_dimension(spark, output).drop("id_execucao")


def stream_current_upsert(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert both sources' current courses into one table with soft deletes, and return it.

    The table resolves the latest change for each key, so changes can arrive arbitrarily late.
    """
    output = output or new_scratch_path(spark, "current-stream")
    zone = RawZone(spark, raw)
    table = KeyedTable(
        spark,
        f"{output}/courses",
        CURRENT_RECORDS_SCHEMA,
        keys=["cd_curso", "id_sistema_origem"],
        order=["dt_oper", "change_id"],
    )
    changes = union_by_name(
        zone.stream(source.feed, pace.files_per_batch).select(
            F.lit(source.id).alias("id_sistema_origem"),
            F.col(source.feed.key[0]).alias("cd_curso"),
            "change_id",
            F.col(source.name_column).alias("ds_curso"),
            F.col(source.shift_column).alias("ds_turno"),
            F.col("changed_at").alias("dt_oper"),
            is_delete().alias("is_deleted"),
        )
        for source in COURSE_FEEDS
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        latest = get_latest_per_key(
            batch_df.where(all_not_null("cd_curso")), table.keys, table.order
        )
        table.upsert(zone.codes.standardise(latest, "ds_turno"))

    run_stream(spark, changes.writeStream.foreachBatch(upsert_batch), output, pace)
    return table.read()
