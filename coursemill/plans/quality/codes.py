"""Audit raw codes against the code maps and the mapping sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.codes import map_code
from coursemill.functions.text import is_filled
from coursemill.functions.times import timestamp_to_date
from coursemill.operators.lookup import enrich
from coursemill.operators.stack import union_by_name
from coursemill.plans.catalogue import get_latest_mappings
from coursemill.sources.code_maps import COLUMN_TO_CODE_MAP
from coursemill.sources.feeds import (
    ED_COURSES,
    ED_OFFER_TYPES,
    MAPPING_KEY,
    SPECIALITIES,
)
from coursemill.sources.raw_zone import RawLocation, RawZone

# Source columns whose codes are published in the dimension.
PUBLISHED_CODE_COLUMNS = {
    SPECIALITIES: ["espcampus", "espturno", "espmodalidade"],
    ED_COURSES: ["ecur_tp_turno"],
    ED_OFFER_TYPES: ["tpof_ds"],
}

# Maps each speciality column to the mapping sheet column it should match.
MAPPING_SHEET_COLUMNS = {"espturno": "ds_turno", "espmodalidade": "ds_modalidade"}


def unmapped_codes_report(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """List raw codes missing from the code maps, with row counts and first and last seen dates.

    A standard code is suggested if all entries that match, ignoring case and padding, map to it.
    """
    zone = RawZone(spark, raw)
    unpivoted = union_by_name(
        zone.rows(feed).unpivot("landed_at", columns, "column_name", "raw_code")
        for feed, columns in PUBLISHED_CODE_COLUMNS.items()
    )
    code_stats = unpivoted.groupBy("column_name", "raw_code").agg(
        map_code("column_name", COLUMN_TO_CODE_MAP).alias("map_name"),
        F.count("*").alias("row_count"),
        timestamp_to_date(F.min("landed_at")).alias("first_seen"),
        timestamp_to_date(F.max("landed_at")).alias("last_seen"),
    )
    code_maps = zone.codes.table
    unmapped = enrich(code_stats, code_maps, ["map_name", "raw_code"], "left_anti")

    normalised_code = F.lower(F.trim("raw_code")).alias("loose_code")
    unambiguous_code = F.when(F.min("std_code") == F.max("std_code"), F.min("std_code"))
    suggestions = code_maps.groupBy("map_name", normalised_code).agg(
        unambiguous_code.alias("suggested_code")
    )
    non_blank_unmapped = unmapped.where(is_filled("raw_code")).select(
        "*", normalised_code
    )
    return enrich(non_blank_unmapped, suggestions, ["map_name", "loose_code"]).drop(
        "loose_code"
    )


def mapping_disagreements(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Find active specialities whose shift or delivery mode differs from their latest mapping row.

    Codes are standardised first, so alternative spellings match and unmapped codes are ignored.
    """
    zone = RawZone(spark, raw)
    active_specialities = zone.live(SPECIALITIES, "espcampus", *MAPPING_SHEET_COLUMNS)
    latest_mappings = get_latest_mappings(zone, *MAPPING_SHEET_COLUMNS.values())
    joined = enrich(
        active_specialities, latest_mappings, MAPPING_KEY, "inner", even=True
    )
    code_columns = [*MAPPING_SHEET_COLUMNS, *MAPPING_SHEET_COLUMNS.values()]
    standardised = zone.codes.standardise(
        joined, **{f"standard_{name}": name for name in code_columns}
    )
    comparisons = (
        F.struct(
            F.lit(COLUMN_TO_CODE_MAP[source_column]).alias("map_name"),
            F.col(f"standard_{source_column}").alias("source_code"),
            F.col(f"standard_{sheet_column}").alias("sheet_code"),
        )
        for source_column, sheet_column in MAPPING_SHEET_COLUMNS.items()
    )
    return (
        standardised.select("espcod", "espcampus", F.inline(F.array(*comparisons)))
        .where(F.col("source_code") != F.col("sheet_code"))
        .select("espcod", "map_name", "espcampus", "source_code", "sheet_code")
    )
