"""Sinks for partitioned Parquet datasets."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill import files
from coursemill.schema import LONG
from coursemill.sources.scan import scan
from coursemill.workspace import SPLITTABLE_PARQUET_OPTIONS

# These outputs are retained, and their repetitive text is about a third smaller than with Snappy.
_CODEC = "zstd"


class PublishedFolder(NamedTuple):
    """A published partition's path, and a DataFrame that reads it with the written schema."""

    path: str
    rows: DataFrame


class EmptyReplacementError(RuntimeError):
    """Raised when an empty load attempts to overwrite a non-empty partition."""


def rebalance_by_partition(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns to avoid a small file per task and partition.

    Spark splits large partitions across multiple tasks according to their size.
    """
    return rows.hint("rebalance", *partition_cols)


def write_partitioned(
    rows: DataFrame, path: str, partition_cols: Sequence[str]
) -> None:
    """Write a new partitioned dataset, failing if the path already exists."""
    rows.write.options(**SPLITTABLE_PARQUET_OPTIONS).partitionBy(
        *partition_cols
    ).parquet(path, compression=_CODEC)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_cols: Sequence[str]
) -> None:
    """Overwrite the partitions present in ``rows``, leaving all others unchanged."""
    _stage_and_swap(rebalance_by_partition(rows, partition_cols), path, partition_cols)


def publish_folder(
    rows: DataFrame, path: str, **partition_spec: int
) -> PublishedFolder:
    """Publish the rows as the single partition identified by ``partition_spec``.

    Each task writes its own rows, so there is no shuffle. A new partition is written in place,
    which also avoids the sort of a partitioned write; an existing one is swapped only once its
    replacement is complete. An empty load raises `EmptyReplacementError` instead of deleting
    published rows.
    """
    spark = rows.sparkSession
    dtypes = dict(rows.dtypes)
    rows = rows.withColumns(
        {
            name: F.lit(value).cast(dtypes.get(name, LONG))
            for name, value in partition_spec.items()
        }
    )
    location = "/".join(
        [path, *(f"{name}={value}" for name, value in partition_spec.items())]
    )
    if files.exists(spark, location):
        previous_files = files.find(spark, f"{location}/*.parquet")
        _stage_and_swap(rows, path, list(partition_spec))
        is_unchanged = previous_files == files.find(spark, f"{location}/*.parquet")
        if is_unchanged and not scan(spark, location, rows.schema).isEmpty():
            raise EmptyReplacementError(
                f"The load for {location} is empty; the folder was kept"
            )
    else:
        rows.drop(*partition_spec).write.parquet(location, compression=_CODEC)
    return PublishedFolder(location, scan(spark, location, rows.schema, root=path))


def _stage_and_swap(rows: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Use dynamic partition overwrite to stage files and swap them in once all tasks succeed."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(path, compression=_CODEC)


def write_new(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a path that must not exist yet, and return a scan of the output."""
    rows.write.parquet(path)
    return scan(rows.sparkSession, path, rows.schema)
