"""Temporal joins: to a record's version at a point in time, or to its versions in an interval.

An equi-join with a time condition compares every row of a key with every version of it. These
joins merge both inputs into one ordered sequence instead, so they handle hot keys on either side.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null
from coursemill.functions.times import timestamp_literal
from coursemill.operators.latest import CHANGE_ORDER
from coursemill.operators.lookup import enrich
from coursemill.operators.sequence import KeyOrder, running_max
from coursemill.operators.stack import union_by_name
from coursemill.workspace import materialize_all

# An interval is joined to the versions it spans in pages of this size.
_VERSIONS_PER_PAGE = 32


def interval_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_column: str,
    take: Sequence[str],
    row_id: Sequence[str],
    rank: Sequence[str] = CHANGE_ORDER,
) -> DataFrame:
    """As-of join each row to a version of its key, adding that version's ``take`` columns.

    Both sides have ``time_column``. Of the versions at or before the row's time, the last one in
    ``rank`` order is used. A null key, a null time or no matching version yields nulls. Rows with
    the same ``row_id`` and time are deduplicated. Both inputs are read up to three times, so
    materialize expensive ones first.
    """
    candidate = F.struct(F.struct(*rank).alias("rank"), F.struct(*take).alias("taken"))
    valid_versions = versions.where(all_not_null(key, time_column))
    best_versions = valid_versions.groupBy(key, time_column).agg(
        F.max(candidate).alias("_version")
    )
    tagged_rows = df.withColumn("_is_row", F.lit(True))
    # On equal timestamps, versions sort before rows so that the match is inclusive.
    version_tags = {"_is_row": F.lit(False)} | dict.fromkeys(row_id, F.lit(None))
    sort_columns = [time_column, "_is_row", *row_id]
    order = KeyOrder.sampled(
        [key], sort_columns, tagged_rows, valid_versions.withColumns(version_tags)
    )
    combined = union_by_name([tagged_rows, best_versions.withColumns(version_tags)])
    enriched = order.scan_distinct(combined, _best=running_max("_version")).where(
        "_is_row"
    )
    return enriched.select(*df.columns, "_best.taken.*")


def overlap_join(
    intervals: DataFrame,
    versions: DataFrame,
    key: str,
    take: Sequence[str],
    row_id: Sequence[str],
) -> DataFrame:
    """Split intervals at their key's version boundaries and add each version's ``take`` columns.

    Both sides have ``valid_from`` and an exclusive ``valid_to``, which is null if open-ended.
    ``row_id`` identifies an interval. A key's versions must be contiguous in time and have
    consecutive ``version_no``. The part of an interval before the first version gets nulls.
    """
    intervals, versions = materialize_all(intervals=intervals, versions=versions)
    placeholder_versions = versions.groupBy(key).agg(
        (F.min("version_no") - 1).alias("version_no"),
        timestamp_literal(datetime.min).alias("valid_from"),
        F.min("valid_from").alias("valid_to"),
    )
    versions = union_by_name([versions, placeholder_versions])
    version_ranges = _with_version_range(intervals, versions, key, row_id)

    first = F.col("_first")
    last = F.col("_last")
    version_no = F.col("_version.version_no")
    version_struct = F.struct("version_no", "valid_from", "valid_to").alias("_version")
    paged_versions = versions.select(
        key, _version_page("version_no").alias("_page"), version_struct, *take
    )
    pages = F.explode_outer(F.sequence(_version_page("_first"), _version_page("_last")))
    joined = enrich(
        version_ranges.withColumn("_page", pages), paged_versions, [key, "_page"]
    )
    overlap = {
        "valid_from": F.greatest("valid_from", "_version.valid_from"),
        "valid_to": F.least("valid_to", "_version.valid_to"),
    }
    segments = joined.where(
        version_no.isNull() | version_no.between(first, last)
    ).withColumns(overlap)
    return segments.select(*intervals.columns, *take)


def _with_version_range(
    intervals: DataFrame, versions: DataFrame, key: str, row_id: Sequence[str]
) -> DataFrame:
    """Add ``_first`` and ``_last``, the version numbers at each interval's first and last instant."""
    inclusive_end = F.timestamp_micros(F.unix_micros("valid_to") - 1)
    bounds = F.array(
        "valid_from", F.coalesce(inclusive_end, timestamp_literal(datetime.max))
    )
    endpoints = intervals.withColumn("_at", F.explode(bounds))
    version_starts = versions.withColumnRenamed("valid_from", "_at")
    return (
        interval_join(
            endpoints,
            version_starts,
            key,
            "_at",
            ["version_no"],
            row_id,
            rank=["version_no"],
        )
        .groupBy(*intervals.columns)
        .agg(F.min("version_no").alias("_first"), F.max("version_no").alias("_last"))
    )


def _version_page(version_column: str) -> Column:
    return F.floor(F.col(version_column) / _VERSIONS_PER_PAGE)
