"""Compact the speciality log by dropping redundant changes or keeping the latest record per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null
from coursemill.operators.latest import CHANGE_ORDER, get_latest_with_change_count
from coursemill.operators.sequence import KeyOrder, previous_non_null
from coursemill.sources.feeds import INSERT, SPECIALITIES, UPDATE, Feed
from coursemill.sources.landing import write_landing_batches
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.sources.scan import scan
from coursemill.workspace import new_scratch_path


def compact_changes(df: DataFrame, feed: Feed) -> DataFrame:
    """Drop duplicate rows, and no-op updates that match the immediately preceding insert or update.

    Changes with a null key or no parsable timestamp cannot be ordered, so none is dropped as a no-op.
    """
    payload = F.struct(*(name for name in feed.attributes if name != "tp_oper"))
    is_orderable = all_not_null(*feed.key, "changed_at")
    operation = F.col("tp_oper")
    row_state = F.struct(
        F.when(operation.isin(INSERT, UPDATE), payload).alias("content")
    )

    changes = feed.timed(df)
    key_order = KeyOrder.sampled(feed.key, CHANGE_ORDER, changes)
    with_previous = key_order.scan_distinct(
        changes, before=previous_non_null(F.when(is_orderable, row_state))
    )
    is_noop_update = operation.eqNullSafe(UPDATE) & F.col("before.content").eqNullSafe(
        payload
    )
    return with_previous.where(~(is_orderable & is_noop_update)).select(*df.columns)


def change_log_compaction(
    spark: SparkSession, raw: RawLocation, output: str | None = None
) -> DataFrame:
    """Rewrite the speciality log without duplicates or no-op updates, and return the retained changes.

    They are written to a new directory with all raw columns, partitioned by landing month.
    """
    output = output or new_scratch_path(spark, "compacted-log")
    write_landing_batches(
        compact_changes(RawZone(spark, raw).rows(SPECIALITIES), SPECIALITIES), output
    )
    compacted = scan(spark, output, SPECIALITIES.schema)
    return compacted.select("change_id", "espcod", "tp_oper", "dt_atlz")


def most_recent_records(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Return the latest full record for each speciality key, even if it is a delete."""
    columns = ("espcod", "change_id", *SPECIALITIES.attributes, "changed_at")
    changes = RawZone(spark, raw).changes(SPECIALITIES).select(*columns)
    return get_latest_with_change_count(changes, SPECIALITIES.key)
