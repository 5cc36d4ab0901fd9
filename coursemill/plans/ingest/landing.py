"""Land raw changes in date partitions, and read batches back by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursemill.sources.feeds import SPECIALITIES, get_feed
from coursemill.sources.landing import (
    DAY_PARTITION_COLUMNS,
    write_landing_batches,
    read_batch,
)
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import new_scratch_path


def land_feed(spark: SparkSession, raw: RawLocation, feed: str, output: str) -> None:
    """Write all rows of a feed to new year/month/day partitions by landing date."""
    write_landing_batches(read_feed(spark, raw, feed), output, DAY_PARTITION_COLUMNS)


def read_feed(spark: SparkSession, raw: RawLocation, feed: str) -> DataFrame:
    """Read a feed's files of any schema version using its declared schema; reject incomplete files."""
    feed_definition = get_feed(feed)
    return RawZone(spark, raw).verified(feed_definition).rows(feed_definition)


def landing_folder_scan(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    batch: str = "year=2024/month=2",
) -> DataFrame:
    """Land the speciality feed in daily partitions, and read one batch back.

    Only files under the batch path are listed and read, but the result keeps all three partition
    columns. A batch with no landed data returns an empty DataFrame.
    """
    output = output or new_scratch_path(spark, "landing")
    land_feed(spark, raw, SPECIALITIES.name, output)
    df = read_batch(
        spark,
        SPECIALITIES,
        f"{output}/{batch}",
        DAY_PARTITION_COLUMNS,
        may_be_absent=True,
    )
    return df.select(
        "change_id",
        "espcod",
        "espcampus",
        "curcod",
        "espdesc",
        "tp_oper",
        "dt_atlz",
        *DAY_PARTITION_COLUMNS,
    )
