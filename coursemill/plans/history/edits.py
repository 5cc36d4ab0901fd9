"""Column-level audit log and sessionisation of speciality changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursemill.functions.columns import is_distinct_from
from coursemill.functions.times import elapsed_interval
from coursemill.operators.latest import CHANGE_ORDER, get_latest_with_aggregates
from coursemill.operators.sequence import KeyOrder, previous_non_null
from coursemill.sources.feeds import SPECIALITIES, is_delete
from coursemill.sources.raw_zone import RawLocation, RawZone

AUDITED_COLUMNS = (
    "espcampus",
    "curcod",
    "espdesc",
    "espturno",
    "espmodalidade",
    "espduracao",
    "esptipo",
    "espcodmec",
    "sgcontcodigoctb",
    "sgcustcodigoctb",
)


def attribute_change_log(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Return the old and new value of every speciality attribute modified by a change.

    Deletes are excluded, because some contain only the key and would appear to null every column.
    """
    zone = RawZone(spark, raw)
    key_order = KeyOrder.sampled(["espcod"], CHANGE_ORDER, zone.changes(SPECIALITIES))
    non_deletes = zone.sequenced(SPECIALITIES).where(~is_delete())
    audited = non_deletes.select("espcod", *CHANGE_ORDER, *AUDITED_COLUMNS)

    current = F.struct(*AUDITED_COLUMNS)
    previous = F.col("before")
    modified = key_order.scan_distinct(
        audited, before=previous_non_null(current)
    ).where(previous != current)
    audit_entries = (
        F.struct(
            F.lit(name).alias("column_name"),
            previous[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in AUDITED_COLUMNS
    )
    return (
        modified.select("espcod", *CHANGE_ORDER, F.inline(F.array(*audit_entries)))
        .where(is_distinct_from("old_value", "new_value"))
        .select(
            "change_id", "column_name", "espcod", "changed_at", "old_value", "new_value"
        )
    )


def edit_sessions(
    spark: SparkSession, raw: RawLocation, gap_minutes: int = 30
) -> DataFrame:
    """Group each speciality's changes into sessions, split by inactivity longer than the gap.

    Changes in the same gap-sized time bucket always share a session, so they are pre-aggregated.
    The window then processes at most one row per key and bucket, however often the key is updated.
    """
    gap = timedelta(minutes=gap_minutes)
    changes = RawZone(spark, raw).sequenced(SPECIALITIES)
    deduplicated = changes.select("espcod", *CHANGE_ORDER, "tp_oper").distinct()
    buckets = get_latest_with_aggregates(
        deduplicated.withColumn(
            "slot", F.floor(F.unix_seconds("changed_at") / gap.total_seconds())
        ),
        ["espcod", "slot"],
        first_at=F.min("changed_at"),
        changes=F.count("*"),
    )

    window = Window.partitionBy("espcod").orderBy("slot")
    is_same_session = (
        elapsed_interval(F.lag("changed_at").over(window), "first_at") <= gap
    )
    with_boundaries = buckets.withColumn(
        "opened_at", F.when(is_same_session, None).otherwise(F.col("first_at"))
    )
    sessionised = with_boundaries.withColumn(
        "started_at", F.max("opened_at").over(window)
    )
    sessions = get_latest_with_aggregates(
        sessionised, ["espcod", "started_at"], change_count=F.sum("changes")
    )
    return sessions.select(
        "espcod",
        "started_at",
        F.col("changed_at").alias("ended_at"),
        "change_count",
        F.col("change_id").alias("last_change_id"),
        F.col("tp_oper").alias("last_oper"),
    )
