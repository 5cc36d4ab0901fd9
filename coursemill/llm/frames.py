"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from coursemill.session import temporary_settings
from coursemill.workspace import materialize

# A key is hot if it has at least 1 / HOT_KEYS of the rows, so at most HOT_KEYS keys are hot.
HOT_KEYS = 1024

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_to_scratch(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to shared scratch storage, clean up shuffle files, and read the rows back."""
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, label)


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid4().int}"


def deterministic_uniform(seed: int, key: Column) -> Column:
    """Hash the seed and key to a deterministic uniform value in [0, 1), in steps of 2 ** -53."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(1 << 53)


def group_by_partition_id(rows: DataFrame, number: str, num_groups: int) -> GroupedData:
    """Group by an integer column below ``num_groups``, spreading groups evenly over partitions."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        num_groups, max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
    return rows.repartitionById(num_partitions, number).groupBy(number)


def with_derived_columns(
    rows: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate an expensive expression once per row, and add or replace columns derived from it."""
    temp_column = temp_column_name("value")
    return (
        rows.withColumn(temp_column, value)
        .withColumns(dict(derive(F.col(temp_column))))
        .drop(temp_column)
    )


def with_key_summary(
    rows: DataFrame,
    key: Column,
    summary: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
    salt_by: Column,
) -> DataFrame:
    """Add columns derived from a per-key summary, using a skew-tolerant join.

    ``summary`` has one row per ``key``, including null, with the key's row count in ``n_rows``.
    ``derive`` receives that row as a struct, or null if there is no match. Hot keys (see
    `HOT_KEYS`) use a broadcast join, and their rows are salted by ``salt_by`` so that they do not
    skew the join for the remaining keys.
    """
    key_column, hot_column, cold_column = (
        temp_column_name(prefix) for prefix in ("key", "hot", "cold")
    )
    hot_summary = summary.where(
        F.col("n_rows") * HOT_KEYS >= summary.agg(F.sum("n_rows")).scalar()
    )
    hot_joined = rows.withColumn(key_column, key).join(
        F.broadcast(hot_summary.select(F.struct("*").alias(hot_column))),
        F.col(key_column).eqNullSafe(F.col(hot_column)["key"]),
        "left",
    )
    salt = F.when(F.col(hot_column).isNotNull(), F.hash(salt_by)).otherwise(0)
    joined = hot_joined.join(
        summary.select(F.struct("*").alias(cold_column)),
        _salted_key(F.col(key_column), salt)
        == _salted_key(F.col(cold_column)["key"], F.lit(0)),
        "left",
    )
    return joined.withColumns(dict(derive(F.coalesce(hot_column, cold_column)))).drop(
        key_column, hot_column, cold_column
    )


def salted_join(
    rows: DataFrame, other: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Inner join materialized ``rows`` with ``other``, salting hot keys. Null keys never match.

    A key gets one salt bucket for every 1 / `HOT_KEYS` of the rows that it holds, which bounds the
    number of broadcast keys. Its rows are assigned to buckets by hashing ``salt_by``, and the
    matching rows of ``other`` are replicated to every bucket.
    """
    buckets_column = temp_column_name("parts")
    salt_column = temp_column_name("part")
    rows_per_bucket = rows.count() // HOT_KEYS + 1
    bucket_counts = rows.groupBy(key).agg(
        F.floor(F.count("*") / rows_per_bucket).alias(buckets_column)
    )
    hot_keys = F.broadcast(bucket_counts.where(F.col(buckets_column) > 1))
    num_buckets = F.coalesce(buckets_column, F.lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        salt_column, F.pmod(F.xxhash64(salt_by), num_buckets)
    )
    replicated = other.join(hot_keys, key, "left").withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted.drop(buckets_column)
        .join(replicated.drop(buckets_column), [key, salt_column])
        .drop(salt_column)
    )


def _salted_key(key: Column, salt: Column) -> Column:
    return F.struct(key.alias("key"), salt.alias("salt"))
