"""Deduplicate raw changes and convert their strings to typed, standardised values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursemill.functions.times import TIMESTAMP_FORMATS, parse_timestamp_with_fallback
from coursemill.operators.conform import trim_string_columns, conform_to_schema
from coursemill.operators.stack import union_with_labels
from coursemill.plans.dimensions.course import DIMENSION_COLUMN_MAP
from coursemill.schema import DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema
from coursemill.sources.feeds import SPECIALITIES, UNIT_MAPPINGS
from coursemill.sources.raw_zone import RawLocation, RawZone

CLEANSED_CHANGE_SCHEMA = build_schema(
    "change_id",
    change_id=LONG,
    cd_curso=STRING,
    ds_curso=STRING,
    ds_turno=STRING,
    ds_tipo_curso=STRING,
    qt_duracao_curso=DOUBLE,
    cd_curso_mec=LONG,
    fl_migrar=INT,
    dt_oper=TIMESTAMP,
)


def cleanse_and_conform(
    spark: SparkSession, raw: RawLocation, target: StructType = CLEANSED_CHANGE_SCHEMA
) -> DataFrame:
    """Cleanse each speciality change and conform it to a target schema.

    ``lost_columns`` lists the columns that failed type conversion, so that an invalid value is
    not mistaken for a missing one.
    """
    column_map = DIMENSION_COLUMN_MAP | {
        "espduracao": "qt_duracao_curso",
        "dt_atlz": "dt_oper",
    }
    df = RawZone(spark, raw).rows(SPECIALITIES).withColumnsRenamed(column_map)
    target_columns = {"change_id", *(name.lower() for name in target.names)}
    changes = df.select(
        *(name for name in df.columns if name in target_columns)
    ).distinct()
    return conform_to_schema(
        trim_string_columns(changes), target, losses_into="lost_columns"
    )


def code_mapping_with_defaults(
    spark: SparkSession, raw: RawLocation, unknown: str = "NAO MAPEADO"
) -> DataFrame:
    """Standardise the shift, delivery mode and campus of each speciality change.

    Codes are cleansed first. A missing code gets its code map's default, and an unmapped code
    becomes ``unknown``, so reports can distinguish the two cases.
    """
    zone = RawZone(spark, raw)
    code_columns = ("espturno", "espmodalidade", "espcampus")
    changes = (
        zone.rows(SPECIALITIES).select("change_id", "espcod", *code_columns).distinct()
    )
    return zone.codes.standardise_with_defaults(
        changes, *code_columns, unknown=unknown
    ).drop(*code_columns)


def multi_format_change_times(
    spark: SparkSession, raw: RawLocation, layouts: Sequence[str] = TIMESTAMP_FORMATS
) -> DataFrame:
    """Parse speciality and mapping change timestamps using the first matching format."""
    zone = RawZone(spark, raw)
    raw_times_by_feed = {
        feed.name: zone.rows(feed)
        .select("change_id", F.col(feed.time_column).alias("raw_time"))
        .distinct()
        for feed in (SPECIALITIES, UNIT_MAPPINGS)
    }
    changes = union_with_labels(raw_times_by_feed, "table_name")
    parsed = changes.withColumn(
        "parsed", parse_timestamp_with_fallback("raw_time", layouts)
    )
    return parsed.select(*changes.columns, "parsed.*")
