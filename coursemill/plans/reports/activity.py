"""Course activity report for the offer source system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null
from coursemill.operators.lookup import enrich
from coursemill.sources.feeds import ED_HISTORY, ED_MODULES, ED_OFFER_TYPES
from coursemill.sources.raw_zone import RawLocation, RawZone


def offer_activity_summary(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Summarise activity volume and recency by course and offer type.

    Each history entry is attributed to its module's current course. The history is pre-aggregated
    per module before the join, and the course share window runs over one row per offer type.
    """
    zone = RawZone(spark, raw)
    history = zone.changes(ED_HISTORY).where(all_not_null(*ED_HISTORY.key))
    module_activity = (
        history.select(*ED_HISTORY.key, "change_id", "changed_at")
        .distinct()
        .groupBy(*ED_HISTORY.key)
        .agg(
            F.count("*").alias("entries"),
            F.min("changed_at").alias("first_entry"),
            F.max("changed_at").alias("last_entry"),
        )
    )
    module_courses = (
        zone.latest(ED_MODULES, "ecur_cd").select("modu_cd", "ecur_cd").dropna()
    )
    offer_activity = (
        enrich(module_activity, module_courses, ["modu_cd"], "inner")
        .groupBy("ecur_cd", "tpof_cd")
        .agg(
            F.sum("entries").alias("entry_count"),
            F.count("*").alias("module_count"),
            F.min("first_entry").alias("first_entry"),
            F.max("last_entry").alias("last_entry"),
        )
    )
    offer_types = zone.latest(ED_OFFER_TYPES, "tpof_ds").select("tpof_cd", "tpof_ds")
    course_entry_count = F.sum("entry_count").over(Window.partitionBy("ecur_cd"))
    return enrich(offer_activity, offer_types, ["tpof_cd"]).select(
        "ecur_cd",
        "tpof_cd",
        "tpof_ds",
        "entry_count",
        "module_count",
        "first_entry",
        "last_entry",
        (F.col("entry_count") / course_entry_count).alias("course_share"),
    )
