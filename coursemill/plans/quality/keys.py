"""Audit duplicate, missing and padded keys and join fan-out, aggregating by key before any join."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null, total
from coursemill.functions.text import is_filled
from coursemill.operators.lookup import enrich
from coursemill.operators.stack import union_by_name, union_with_labels
from coursemill.plans.dimensions.course import MAPPING_VALUE_COLUMNS
from coursemill.sources.feeds import (
    COORDINATORS,
    COURSES,
    ED_COURSE_TYPES,
    ED_COURSES,
    ED_HISTORY,
    ED_MODULES,
    ED_OFFER_TYPES,
    MAPPING_KEY,
    SPECIALITIES,
    UNIT_MAPPINGS,
    Feed,
)
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import materialize

# Value columns that the builds read from each lookup table.
LOOKUP_VALUE_COLUMNS = {
    UNIT_MAPPINGS: MAPPING_VALUE_COLUMNS,
    COURSES: ("corcod",),
    COORDINATORS: ("cornomechefe",),
    ED_MODULES: ("ecur_cd",),
}

# Every join in the two builds, as (child, parent, {child column: parent key column}).
FOREIGN_KEYS = (
    (SPECIALITIES, UNIT_MAPPINGS, MAPPING_KEY),
    (SPECIALITIES, COURSES, {"curcod": "curcod"}),
    (COURSES, COORDINATORS, {"corcod": "corcod"}),
    (ED_COURSES, ED_COURSE_TYPES, {"tpcs_cd": "tpcs_cd"}),
    (ED_MODULES, ED_COURSES, {"ecur_cd": "ecur_cd"}),
    (ED_HISTORY, ED_MODULES, {"modu_cd": "modu_cd"}),
    (ED_HISTORY, ED_OFFER_TYPES, {"tpof_cd": "tpof_cd"}),
)


def duplicate_key_report(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """List the lookup keys that occur more than once.

    ``row_count > change_count`` indicates redelivery, and ``change_count > value_count`` indicates
    harmless versions with identical values. If ``value_count > 1``, the lookup result depends on
    which row is selected.
    """
    zone = RawZone(spark, raw)
    reports = {
        feed.name: _find_duplicate_keys(zone.rows(feed), feed, value_columns)
        for feed, value_columns in LOOKUP_VALUE_COLUMNS.items()
    }
    return union_with_labels(reports, "table_name")


def _find_duplicate_keys(
    df: DataFrame, feed: Feed, value_columns: Iterable[str]
) -> DataFrame:
    counts_by_value = (
        df.where(all_not_null(*feed.key))
        .groupBy(*feed.key, *value_columns)
        .agg(F.count("*").alias("rows"), F.count_distinct("change_id").alias("changes"))
    )
    counts_by_key = counts_by_value.groupBy(*feed.key).agg(
        total("rows").alias("row_count"),
        total("changes").alias("change_count"),
        F.count("*").alias("value_count"),
    )
    key_1, key_2 = _pad_key_columns(feed.key)
    return counts_by_key.where(F.col("row_count") > 1).select(
        key_1.alias("key_1"),
        key_2.alias("key_2"),
        "row_count",
        "change_count",
        "value_count",
    )


def _pad_key_columns(key_columns: Iterable[str]) -> list[Column]:
    return [*map(F.col, key_columns), F.lit("")][:2]


def lookup_miss_report(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Measure referential integrity for every join in the two builds."""
    zone = RawZone(spark, raw)
    return union_by_name(
        _check_referential_integrity(zone, child, parent, on)
        for child, parent, on in FOREIGN_KEYS
    )


def _check_referential_integrity(
    zone: RawZone, child: Feed, parent: Feed, on: Mapping[str, str]
) -> DataFrame:
    """Count matched, orphaned and null-key child rows, aggregating over a union to avoid a join."""
    child_keys = zone.rows(child).select(*on, F.lit(True).alias("is_child"))
    parent_keys = zone.rows(parent).select(*on.values(), F.lit(False))
    key_stats = (
        child_keys.union(parent_keys)
        .groupBy(*on)
        .agg(
            F.count_if("is_child").alias("rows"),
            F.bool_and("is_child").alias("orphaned"),
        )
    )
    has_key = all_not_null(*on)
    is_orphaned = F.col("orphaned")
    return key_stats.agg(
        F.lit(child.name).alias("child_table"),
        F.lit(parent.name).alias("parent_table"),
        total("rows").alias("child_rows"),
        total("rows", where=~has_key).alias("null_key_rows"),
        total("rows", where=has_key & ~is_orphaned).alias("matched_rows"),
        total("rows", where=has_key & is_orphaned).alias("missed_rows"),
        F.count_if(has_key & is_orphaned).alias("missed_keys"),
    )


def padded_key_suggestions(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """List foreign keys that fail to match only because of surrounding spaces or leading zeros.

    The builds join on exact keys, so these rows lose their lookup values or are dropped. A parent
    key is suggested if it is the only match after stripping the padding from each key column. All
    joins in the builds are covered; ``key_2`` is empty for single-column keys.
    """
    zone = RawZone(spark, raw)
    table_columns = ("child_table", "parent_table")
    key_columns = ("key_1", "key_2")
    key_occurrences = union_by_name(
        zone.rows(feed)
        .where(reduce(operator.and_, map(is_filled, key)))
        .select(
            F.lit(child.name),
            F.lit(parent.name),
            *_pad_key_columns(key),
            F.lit(feed is parent),
        )
        .toDF(*table_columns, *key_columns, "is_parent")
        for child, parent, on in FOREIGN_KEYS
        for feed, key in ((child, on.keys()), (parent, on.values()))
    )
    normalised_key = F.array(
        *(F.regexp_replace(F.trim(column), "^0+", "") for column in key_columns)
    )
    key_stats = key_occurrences.groupBy(*table_columns, *key_columns).agg(
        F.count("*").alias("row_count"), F.bool_or("is_parent").alias("is_parent")
    )
    key_stats = materialize(key_stats.withColumn("bare_key", normalised_key), "keys")
    candidates = (
        key_stats.where("is_parent")
        .groupBy(*table_columns, "bare_key")
        .agg(
            F.count("*").alias("candidate_count"),
            F.min(F.struct(*key_columns)).alias("candidate"),
        )
    )
    suggested_key = F.when(F.col("candidate_count") == 1, F.col("candidate"))
    return enrich(
        key_stats.where("NOT is_parent"),
        candidates,
        [*table_columns, "bare_key"],
        "inner",
    ).select(
        *table_columns,
        *key_columns,
        "row_count",
        "candidate_count",
        *(suggested_key[column].alias(f"suggested_{column}") for column in key_columns),
    )


def join_fanout_audit(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Report the specialities that fan out in the full build, with row counts after each join.

    Fan-out is computed by multiplying per-key row counts instead of running the row-level joins.
    """
    zone = RawZone(spark, raw)

    def count_by_keys(feed: Feed, keys: Iterable[str], count_column: str) -> DataFrame:
        return zone.rows(feed).groupBy(*keys).agg(F.count("*").alias(count_column))

    assignment_counts = enrich(
        count_by_keys(COURSES, ["curcod", "corcod"], "versions"),
        count_by_keys(COORDINATORS, ["corcod"], "names"),
        ["corcod"],
    ).fillna(1)
    course_factors = assignment_counts.groupBy("curcod").agg(
        F.sum("versions").alias("course_factor"),
        F.sum(F.col("versions") * F.col("names")).alias("chain_factor"),
    )
    mapping_factors = count_by_keys(UNIT_MAPPINGS, UNIT_MAPPINGS.key, "mapping_factor")
    input_counts = count_by_keys(
        SPECIALITIES, ["espcod", "espcampus", "curcod"], "rows"
    )
    factors = enrich(
        enrich(input_counts, mapping_factors, MAPPING_KEY), course_factors, ["curcod"]
    ).fillna(1)

    rows_after_mapping = F.col("rows") * F.col("mapping_factor")
    audit = factors.groupBy("espcod").agg(
        total("rows").alias("rows_in"),
        total(rows_after_mapping).alias("rows_after_mapping"),
        total(rows_after_mapping * F.col("course_factor")).alias("rows_after_course"),
        total(rows_after_mapping * F.col("chain_factor")).alias("rows_out"),
    )
    return audit.where(F.col("rows_out") > F.col("rows_in"))
