"""Landing zone: feed rows partitioned by landing date, so that a path identifies a batch."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from coursemill import files
from coursemill.functions.times import date_parts
from coursemill.schema import INT, extend
from coursemill.sinks.folders import rebalance_by_partition, write_partitioned
from coursemill.sources.feeds import Feed
from coursemill.sources.scan import require_columns, scan

MONTH_PARTITION_COLUMNS = ("year", "month")
DAY_PARTITION_COLUMNS = ("year", "month", "day")


class Batch(NamedTuple):
    """One monthly partition of a landed feed. Its execution ID is the month as ``yyyyMM``."""

    execution_id: int
    path: str


def write_landing_batches(
    rows: DataFrame, root: str, partition_cols: Sequence[str] = MONTH_PARTITION_COLUMNS
) -> list[Batch]:
    """Write raw rows to a new root, partitioned by landing date, and return the monthly batches.

    There are few monthly partitions, so they are written without a shuffle. Daily partitions are
    more numerous, so their rows are rebalanced first to avoid small files.
    """
    partition_exprs = date_parts("landed_at")
    dated_rows = rows.withColumns(
        {name: partition_exprs[name] for name in partition_cols}
    )
    write_partitioned(
        (
            rebalance_by_partition(dated_rows, partition_cols)
            if "day" in partition_cols
            else dated_rows
        ),
        root,
        partition_cols,
    )
    return list_monthly_batches(rows.sparkSession, root)


def list_monthly_batches(spark: SparkSession, root: str) -> list[Batch]:
    """List the landed monthly batches, oldest first, without reading any files."""
    batches = []
    for path in files.find(spark, f"{root}/year=*/month=*"):
        year, month = re.search(r"year=(\d+)/month=(\d+)$", path).groups()
        batches.append(Batch(int(year) * 100 + int(month), path))
    return sorted(batches)


def largest_batch_bytes(spark: SparkSession, batches: Sequence[Batch]) -> int:
    """Return the on-disk size of the largest batch, or zero if there are no batches."""
    return max((files.size(spark, batch.path) for batch in batches), default=0)


def read_batch(
    spark: SparkSession,
    feed: Feed,
    path: str,
    partition_cols: Sequence[str] = (),
    may_be_absent: bool = False,
) -> DataFrame:
    """Read only the files under a path, using the feed's declared schema.

    The result includes all ``partition_cols``, even those whose values are fixed by the path.
    """
    schema = extend(feed.schema, **dict.fromkeys(partition_cols, INT))
    base_path = path.rsplit(f"/{partition_cols[0]}=", 1)[0] if partition_cols else None
    return scan(spark, path, schema, base_path, may_be_absent)


def validate_batch_columns(spark: SparkSession, feed: Feed, *paths: str) -> None:
    """Raise `MissingColumnError` if any batch file is missing the feed's key or time column."""
    if paths:
        require_columns(spark, dict.fromkeys(paths, feed.required))
