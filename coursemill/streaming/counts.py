"""Running counts over the speciality feed; each micro-batch upserts the counts that changed."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null
from coursemill.functions.text import is_filled
from coursemill.functions.times import (
    timestamp_to_date,
    elapsed_interval,
    truncate_to_day,
)
from coursemill.operators.lookup import enrich
from coursemill.plans.catalogue import with_unit_or_sentinel
from coursemill.plans.monitoring.arrivals import LATE_THRESHOLD
from coursemill.schema import LONG, STRING, TIMESTAMP, build_schema
from coursemill.sinks.table import KeyedTable
from coursemill.sources.code_maps import is_unmapped
from coursemill.sources.feeds import (
    DELETE,
    INSERT,
    SPECIALITIES,
    UPDATE,
    has_valid_operation,
)
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.streaming.deliveries import DeduplicationStore
from coursemill.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from coursemill.workspace import new_scratch_path

_COUNTED_CHANGES_SCHEMA = build_schema(
    change_id=LONG,
    espcampus=STRING,
    tp_oper=STRING,
    changed_at=TIMESTAMP,
    landed_at=TIMESTAMP,
)
_WINDOW_KEY = ("window_start", "cd_unidade")
_WINDOW_COUNT_COLUMNS = (
    "insert_count",
    "update_count",
    "delete_count",
    "other_count",
    "late_count",
)
_WINDOW_TOTALS_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    cd_unidade=STRING,
    **dict.fromkeys(_WINDOW_COUNT_COLUMNS, LONG),
    batch_id=LONG,
)

# The monitor's state is one row per day, so a few partitions suit a cluster of any size.
_DAY_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "8"}


def stream_change_windows(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count inserts, updates and deletes per unit and daily event-time window; return the counts.

    Changes that land more than a day late are counted separately instead of dropped, so windows
    never close. Each total records its last batch ID, which makes replays idempotent.
    """
    output = output or new_scratch_path(spark, "window-stream")
    zone = RawZone(spark, raw)
    dedup_store = DeduplicationStore(
        spark, f"{output}/changes", _COUNTED_CHANGES_SCHEMA
    )
    totals = KeyedTable(spark, f"{output}/totals", _WINDOW_TOTALS_SCHEMA, _WINDOW_KEY)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        new_changes = with_unit_or_sentinel(
            dedup_store.admit(batch_df, batch_id), zone.codes
        )
        stored_totals = totals.read().select(
            *_WINDOW_KEY, F.struct("*").alias("stored")
        )
        counts = enrich(
            _count_per_window(new_changes), stored_totals, _WINDOW_KEY, even=True
        )
        sums = {
            name: F.col(name) + F.zeroifnull(f"stored.{name}")
            for name in _WINDOW_COUNT_COLUMNS
        }
        pending_counts = counts.where(~F.col("stored.batch_id").eqNullSafe(batch_id))
        totals.upsert(pending_counts.withColumns({**sums, "batch_id": F.lit(batch_id)}))

    changes = zone.stream(SPECIALITIES, pace.files_per_batch).select(
        *_COUNTED_CHANGES_SCHEMA.names
    )
    writer = changes.where(all_not_null("changed_at")).writeStream.foreachBatch(
        update_totals
    )
    run_stream(spark, writer, output, pace)
    return totals.read().drop("batch_id")


def _count_per_window(changes: DataFrame) -> DataFrame:
    is_late = elapsed_interval("changed_at", "landed_at") > LATE_THRESHOLD
    operation = F.col("tp_oper")
    return changes.groupBy(
        truncate_to_day("changed_at").alias("window_start"), "cd_unidade"
    ).agg(
        F.count_if(~is_late & (operation == INSERT)).alias("insert_count"),
        F.count_if(~is_late & (operation == UPDATE)).alias("update_count"),
        F.count_if(~is_late & (operation == DELETE)).alias("delete_count"),
        F.count_if(~is_late & ~has_valid_operation()).alias("other_count"),
        F.count_if(is_late).alias("late_count"),
    )


def stream_quality_monitor(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    max_bad_share: float = 0.25,
) -> DataFrame:
    """Report invalid speciality row counts per landing day and flag days above the threshold."""
    zone = RawZone(spark, raw)
    code_columns = ("espcampus", "espturno", "espmodalidade")
    specialities = zone.stream(SPECIALITIES, pace.files_per_batch, complete=False)
    standardised = zone.codes.standardise(specialities, *code_columns)
    error_conditions = {
        "missing_key_count": ~is_filled("espcod"),
        "bad_time_count": F.col("changed_at").isNull(),
        "unmapped_count": reduce(operator.or_, map(is_unmapped, code_columns)),
    }
    counts = standardised.groupBy(
        timestamp_to_date("landed_at").alias("landing_day")
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in error_conditions.items()
        ),
        F.count_if(reduce(operator.or_, error_conditions.values())).alias(
            "bad_row_count"
        ),
    )
    report = counts.withColumn(
        "alert", F.col("bad_row_count") > max_bad_share * F.col("row_count")
    )
    output = output or new_scratch_path(spark, "monitor")
    table = KeyedTable(spark, f"{output}/totals", report.schema, ["landing_day"])
    update_writer = report.writeStream.outputMode("update")
    writer = update_writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
    run_stream(spark, writer, output, pace, _DAY_STATE_SETTINGS)
    return table.read()
