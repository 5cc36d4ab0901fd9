"""Publish speciality changes partitioned by landing day, so individual days can be reprocessed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill import files
from coursemill.functions.keys import published_key
from coursemill.functions.times import date_parts, start_of_day
from coursemill.operators.conform import conform_to_schema
from coursemill.plans.dimensions.course import DIMENSION_COLUMN_MAP
from coursemill.schema import INT, LONG, STRING, TIMESTAMP, build_schema
from coursemill.sinks.folders import overwrite_partitions
from coursemill.sources.feeds import SPECIALITIES, SPECIALITY_SOURCE_ID
from coursemill.sources.landing import DAY_PARTITION_COLUMNS
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.sources.scan import scan
from coursemill.workspace import new_scratch_path

DAILY_TARGET_SCHEMA = build_schema(
    change_id=LONG,
    id_curso=STRING,
    cd_curso=STRING,
    ds_curso=STRING,
    tp_oper=STRING,
    dt_oper=TIMESTAMP,
    id_execucao=LONG,
    id_sistema_origem=LONG,
    year=INT,
    month=INT,
    day=INT,
)
FIRST_EXECUTION_ID = 1


def publish_landing_days(
    spark: SparkSession,
    raw: RawLocation,
    output: str,
    execution_id: int,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Deduplicate the changes landed in the date range and overwrite only their partitions."""
    zone = RawZone(spark, raw).verified(SPECIALITIES)
    if first_day:
        zone = zone.landed_since(start_of_day(first_day))
    if last_day:
        zone = zone.landed_before(start_of_day(last_day + timedelta(days=1)))
    changes_df = zone.changes(SPECIALITIES).select(
        "change_id", "espcod", "espdesc", "tp_oper", "changed_at", "landed_at"
    )
    derived_columns = {
        "id_curso": published_key(SPECIALITY_SOURCE_ID, "espcod"),
        "dt_oper": F.col("changed_at"),
        "id_execucao": F.lit(execution_id),
        "id_sistema_origem": F.lit(SPECIALITY_SOURCE_ID),
        **date_parts("landed_at"),
    }
    output_df = (
        changes_df.distinct()
        .withColumns(derived_columns)
        .withColumnsRenamed(DIMENSION_COLUMN_MAP)
    )
    overwrite_partitions(
        conform_to_schema(output_df, DAILY_TARGET_SCHEMA),
        output,
        ["id_sistema_origem", *DAY_PARTITION_COLUMNS],
    )


def course_dim_republish(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    first_day: date = date(2024, 3, 1),
    last_day: date = date(2024, 3, 15),
    execution_id: int = FIRST_EXECUTION_ID + 1,
) -> DataFrame:
    """Republish only the landing-day partitions in the date range and return the full target.

    If the target does not exist, a full initial load runs beforehand as the first execution.
    """
    output = output or new_scratch_path(spark, "daily-dimension")
    if not files.find(spark, f"{output}/id_sistema_origem=*"):
        publish_landing_days(spark, raw, output, FIRST_EXECUTION_ID)
    publish_landing_days(spark, raw, output, execution_id, first_day, last_day)
    return scan(spark, output, DAILY_TARGET_SCHEMA)
