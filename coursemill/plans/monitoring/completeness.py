"""Check feeds for gaps in the change ID sequence and for duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import total
from coursemill.operators.stack import union_by_name
from coursemill.sources.feeds import FEEDS
from coursemill.sources.raw_zone import RawLocation, RawZone

# Each 64-bit bitmap word tracks the presence of 2^6 consecutive change IDs.
_WORD_BITS = 6


def feed_completeness_report(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Count redelivered rows and missing change IDs per feed.

    An ID is missing if it lies between the feed's minimum and maximum IDs but has no row. Tasks
    shuffle bitmaps instead of individual IDs, and the counts are still exact. Empty feeds are
    reported with counts of 0.
    """
    change_id = F.col("change_id")
    bitmaps = (
        RawZone(spark, raw)
        .stacked(*FEEDS)
        .groupBy("table_name", F.shiftright(change_id, _WORD_BITS).alias("word"))
        .agg(
            F.count("*").alias("rows"),
            F.expr(
                f"bit_or(shiftleft(1L, int(change_id & {2**_WORD_BITS - 1})))"
            ).alias("seen"),
            F.min(change_id).alias("first"),
            F.max(change_id).alias("last"),
        )
    )
    change_count = total(F.bit_count("seen"))
    min_id = F.min("first")
    max_id = F.max("last")
    missing_count = F.when(change_count == 0, 0).otherwise(
        F.try_subtract(max_id - (change_count - 1), min_id)
    )
    feed_names = spark.range(1).select(F.explode(F.lit([feed.name for feed in FEEDS])))
    all_feeds = union_by_name([bitmaps, feed_names.toDF("table_name")])
    return all_feeds.groupBy("table_name").agg(
        min_id.alias("first_change_id"),
        max_id.alias("last_change_id"),
        change_count.alias("change_count"),
        (total("rows") - change_count).alias("redelivered_rows"),
        missing_count.alias("missing_changes"),
    )
