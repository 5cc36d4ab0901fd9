"""Audit of the order in which records are inserted, updated and deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null, first_matching_label
from coursemill.operators.latest import CHANGE_ORDER
from coursemill.operators.sequence import KeyOrder, previous_non_null
from coursemill.operators.stack import union_with_labels
from coursemill.sources.feeds import (
    DELETE,
    ED_COURSES,
    INSERT,
    SPECIALITIES,
    has_valid_operation,
)
from coursemill.sources.raw_zone import RawLocation, RawZone


def change_sequence_anomalies(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Find invalid CDC operation sequences, which indicate missing or corrupt rows.

    A change with an invalid operation is reported, then ignored when validating the next change.
    """
    zone = RawZone(spark, raw)
    feeds = (SPECIALITIES, ED_COURSES)
    key_order = KeyOrder.sampled(
        ["natural_key", "table_name"], CHANGE_ORDER, *zone.logs(*feeds)
    )
    change_logs = {
        feed.name: zone.sequenced(feed).select(
            "change_id", F.col(*feed.key).alias("natural_key"), "changed_at", "tp_oper"
        )
        for feed in feeds
    }
    operation = F.col("tp_oper")
    previous_operation = F.col("previous_oper")
    transitions = key_order.scan_distinct(
        union_with_labels(change_logs, "table_name"),
        previous_oper=previous_non_null(F.when(has_valid_operation(), operation)),
    )
    anomaly = first_matching_label(
        {
            "unknown_operation": ~has_valid_operation(),
            "missing_insert": (operation != INSERT) & previous_operation.isNull(),
            "double_insert": (operation == INSERT) & (previous_operation != DELETE),
            "after_delete": (operation != INSERT) & (previous_operation == DELETE),
        }
    )
    return transitions.withColumn("anomaly", anomaly).where(all_not_null("anomaly"))
