"""Handle late-arriving lookups: history entries that land before the module they reference."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null
from coursemill.functions.times import elapsed_seconds
from coursemill.operators.lookup import enrich
from coursemill.operators.skew import (
    POSITION_COLUMN,
    JoinSide,
    find_hot_keys,
    positioned,
)
from coursemill.schema import drop_fields
from coursemill.sinks.table import KeyedTable
from coursemill.sources.feeds import ED_HISTORY, ED_MODULES
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import materialize, new_scratch_path

PENDING_ENTRIES_SCHEMA = drop_fields(ED_HISTORY.schema, ED_HISTORY.time_column)


def late_lookup_repair(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Return history entries that landed before their module, and store unmatched ones for retry.

    Pending entries are saved as a table. A later run with the same output and a ``since``
    watermark for new entries retries them without rereading older history.
    """
    zone = RawZone(spark, raw)
    output = output or new_scratch_path(spark, "parked-entries")
    pending_table = KeyedTable(spark, output, PENDING_ENTRIES_SCHEMA, ["change_id"])
    new_entries = (zone.landed_since(since) if since else zone).rows(ED_HISTORY)
    new_entries = positioned(
        new_entries.where(all_not_null("modu_cd")).select(*PENDING_ENTRIES_SCHEMA.names)
    )
    entries = new_entries.union(
        pending_table.read().withColumn(POSITION_COLUMN, F.hash("change_id"))
    )

    first_arrivals = (
        zone.rows(ED_MODULES)
        .groupBy("modu_cd")
        .agg(F.min(F.struct("landed_at", "change_id", "ecur_cd")).alias("module"))
    )
    (hot_module_keys,) = find_hot_keys(JoinSide(entries, ["modu_cd"]))
    is_pending = F.col("module").isNull()
    early_entries = enrich(
        entries, first_arrivals, ["modu_cd"], hot=hot_module_keys
    ).where(is_pending | (F.col("module.landed_at") > F.col("landed_at")))
    deduplicated = materialize(
        early_entries.drop(POSITION_COLUMN).distinct(), "early-entries"
    )
    pending_table.replace(deduplicated.where(is_pending))
    return deduplicated.select(
        "change_id",
        "modu_cd",
        "tpof_cd",
        F.when(is_pending, "pending").otherwise("released").alias("outcome"),
        "module.ecur_cd",
        elapsed_seconds("landed_at", "module.landed_at").alias("waited_seconds"),
    )
