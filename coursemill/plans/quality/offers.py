"""Audit the second source's five-table join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null, first_matching_label
from coursemill.operators.latest import (
    CHANGE_ORDER,
    get_latest_per_key,
    get_latest_with_aggregates,
)
from coursemill.operators.lookup import enrich
from coursemill.sources.feeds import (
    ED_COURSE_TYPES,
    ED_COURSES,
    ED_HISTORY,
    ED_MODULES,
    ED_OFFER_TYPES,
    Feed,
)
from coursemill.sources.raw_zone import RawLocation, RawZone


def offer_dropped_courses(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """List courses dropped by the offer dimension's inner joins, with the first unmatched join."""
    zone = RawZone(spark, raw)

    def add_match_flag(df: DataFrame, lookup_feed: Feed, flag_column: str) -> DataFrame:
        lookup_keys = (
            zone.rows(lookup_feed)
            .select(*lookup_feed.key, F.lit(True).alias(flag_column))
            .distinct()
        )
        return enrich(df, lookup_keys, lookup_feed.key)

    module_flags = (
        add_match_flag(zone.rows(ED_HISTORY), ED_OFFER_TYPES, "offered")
        .groupBy("modu_cd")
        .agg(F.lit(True).alias("taken"), F.max("offered").alias("offered"))
    )
    course_flags = (
        enrich(zone.rows(ED_MODULES), module_flags, ["modu_cd"])
        .groupBy("ecur_cd")
        .agg(
            F.lit(True).alias("has_module"),
            F.max("taken").alias("has_history"),
            F.max("offered").alias("has_offer_type"),
        )
    )
    versions = add_match_flag(
        zone.changes(ED_COURSES), ED_COURSE_TYPES, "typed"
    ).select("ecur_cd", "ecur_nm", "tp_oper", "typed", *CHANGE_ORDER)
    courses = get_latest_with_aggregates(
        versions.where(all_not_null("ecur_cd")),
        ["ecur_cd"],
        has_course_type=F.max("typed"),
    )
    join_names = ("course_type", "module", "history", "offer_type")
    reason = first_matching_label(
        {f"no_{name}": F.col(f"has_{name}").isNull() for name in join_names}
    )
    classified = courses.join(course_flags, "ecur_cd", "left").select(
        "ecur_cd", "ecur_nm", "tp_oper", reason.alias("reason")
    )
    return classified.where(all_not_null("reason"))


def latest_tie_audit(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Find (course, offer type) pairs whose operation time is nondeterministic due to ties.

    When ordered only by the course's change time, all joined rows of its latest version tie. Their
    count is a product of version counts across five tables, so they are never materialised. Each
    table is aggregated to per-key statistics, which are then combined along the joins.
    """
    zone = RawZone(spark, raw)
    type_stats = _compute_key_stats(zone.changes(ED_COURSE_TYPES), "tpcs_cd")
    version_stats = _compute_key_stats(
        zone.changes(ED_COURSES), "ecur_cd", "tpcs_cd", "changed_at"
    )
    stats_by_time = _merge_stats(
        _compute_join_stats(version_stats, type_stats, "tpcs_cd"),
        "ecur_cd",
        "changed_at",
    )
    latest_course_stats = get_latest_per_key(stats_by_time, ["ecur_cd"], ["changed_at"])

    module_stats = _compute_key_stats(zone.changes(ED_MODULES), "modu_cd", "ecur_cd")
    history_stats = _compute_key_stats(zone.changes(ED_HISTORY), "modu_cd", "tpof_cd")
    pair_stats = _merge_stats(
        _compute_join_stats(module_stats, history_stats, "modu_cd"),
        "ecur_cd",
        "tpof_cd",
    )
    offer_stats = _compute_join_stats(
        pair_stats,
        _compute_key_stats(zone.changes(ED_OFFER_TYPES), "tpof_cd"),
        "tpof_cd",
    )

    tie_stats = _compute_join_stats(offer_stats, latest_course_stats, "ecur_cd")
    return tie_stats.where(F.col("earliest") < F.col("latest")).select(
        "ecur_cd",
        "tpof_cd",
        F.col("rows").alias("tied_rows"),
        F.col("earliest").alias("earliest_dt_oper"),
        F.col("latest").alias("latest_dt_oper"),
    )


# Statistics for a set of joined rows: the row count, whether any operation time is null, and the
# earliest and latest non-null operation times.
_STATS_COLUMNS = ("rows", "untimed", "earliest", "latest")


def _compute_key_stats(changes: DataFrame, *keys: str) -> DataFrame:
    changed_at = F.col("changed_at")
    row_stats = {
        "rows": F.lit(1),
        "untimed": changed_at.isNull(),
        "earliest": changed_at,
        "latest": changed_at,
    }
    return _merge_stats(changes.withColumns(row_stats), *keys)


def _merge_stats(stats: DataFrame, *keys: str) -> DataFrame:
    """Merge partial statistics into one row per key."""
    return stats.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.bool_or("untimed").alias("untimed"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )


def _compute_join_stats(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Derive the statistics of an inner join from the statistics of its inputs.

    A joined row takes the later of its two timestamps, so the earliest is the greater of the two
    sides' minimums. If one side has a null timestamp, the other side's minimum is also a candidate.
    """
    right = right.withColumnsRenamed({name: f"other_{name}" for name in _STATS_COLUMNS})
    earliest = F.least(
        F.greatest("earliest", "other_earliest"),
        F.when(F.col("other_untimed"), F.col("earliest")),
        F.when(F.col("untimed"), F.col("other_earliest")),
    )
    combined_stats = {
        "rows": F.col("rows") * F.col("other_rows"),
        "untimed": F.col("untimed") & F.col("other_untimed"),
        "earliest": earliest,
        "latest": F.greatest("latest", "other_latest"),
    }
    joined = enrich(left, right, [join_key], "inner").withColumns(combined_stats)
    return joined.drop(*(f"other_{name}" for name in _STATS_COLUMNS))
