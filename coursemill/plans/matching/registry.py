"""Build one golden record per public course registry number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null, total
from coursemill.functions.text import trim_to_null
from coursemill.plans.catalogue import parse_registry_number
from coursemill.sources.feeds import SPECIALITIES
from coursemill.sources.raw_zone import RawLocation, RawZone


def registry_golden_record(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Consolidate the active specialities that share a registry number into a golden record.

    The most frequent name and type are selected independently. Blank values are ignored, and ties
    are broken by the lexicographically smallest value.
    """
    active_specialities = RawZone(spark, raw).live(
        SPECIALITIES, "espcodmec", "espdesc", "esptipo"
    )
    attribute_values = active_specialities.select(
        parse_registry_number().alias("cd_curso_mec"),
        trim_to_null("espdesc").alias("name"),
        trim_to_null("esptipo").alias("type"),
    ).unpivot("cd_curso_mec", ["name", "type"], "attribute", "value")
    value_counts = attribute_values.groupBy(
        "cd_curso_mec", "attribute", "value"
    ).count()

    def has_value_for(attribute: str) -> Column:
        return (F.col("attribute") == attribute) & all_not_null("value")

    def get_mode(attribute: str) -> Column:
        return F.min(
            F.when(has_value_for(attribute), F.struct(-F.col("count"), "value"))
        )["value"]

    golden_records = value_counts.groupBy("cd_curso_mec").agg(
        total("count", where=F.col("attribute") == "name").alias("speciality_count"),
        get_mode("name").alias("ds_curso"),
        get_mode("type").alias("ds_tipo_curso"),
        F.count_if(has_value_for("name")).alias("name_variants"),
    )
    return golden_records.where(all_not_null("cd_curso_mec"))
