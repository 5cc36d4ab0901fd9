"""Lookup joins that stay balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null, quoted
from coursemill.operators.skew import (
    NO_HOT_KEYS,
    POSITION_COLUMN,
    HotKeys,
    stored_bytes,
)


class DuplicateKeyError(ValueError):
    """Raised when a lookup that must have unique keys contains duplicates."""


def require_unique_keys(
    lookup: DataFrame, keys: Sequence[str], lookup_name: str
) -> DataFrame:
    """Return the lookup, or raise `DuplicateKeyError` if duplicate keys could fan out a join."""
    counts = (
        lookup.where(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
    )
    duplicate = counts.where(F.col("_rows") > 1).first()
    if duplicate:
        example = ", ".join(f"{key}={duplicate[key]!r}" for key in keys)
        raise DuplicateKeyError(
            f"Lookup {lookup_name} has {duplicate['_rows']} rows for {example}"
        )
    return lookup


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the lookup's total input size is within the session's broadcast threshold."""
    sql_conf = lookup.sparkSession._jsparkSession.sessionState().conf()
    return stored_bytes(lookup) <= sql_conf.autoBroadcastJoinThreshold()


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    hot: HotKeys = NO_HOT_KEYS,
    hot_in_lookup: HotKeys = NO_HOT_KEYS,
    even: bool = False,
) -> DataFrame:
    """Equi-join ``df`` to the lookup and add its non-key columns. Null keys never match.

    ``on`` lists join keys that both sides share, or maps the keys of ``df`` to the lookup's.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    No broadcast is forced: Spark broadcasts a lookup whose size is below its threshold. In a
    shuffle join, the rows of a ``hot`` key are salted and the key's lookup rows are replicated for
    each salt. Keys in ``hot_in_lookup`` are salted the other way round, and a key that is hot on
    both sides uses every pair of salts. A side with hot keys must have ``POSITION_COLUMN``.
    Adaptive query execution splits any other oversized partition.

    ``even`` declares that neither side can have many rows per key. Such a join needs no skew
    handling and can share its shuffles with adjacent operations.
    """
    if hot_in_lookup.parts and how not in ("left", "inner"):
        raise ValueError(
            f"A {how} join needs each lookup key only once; make the keys distinct"
        )
    key_mapping = dict(on) if isinstance(on, Mapping) else {key: key for key in on}
    key_aliases = {name: f"_key_{name}" for name in key_mapping.values()}
    left_keys = list(key_mapping)
    right_keys = list(key_aliases.values())
    lookup = lookup.where(all_not_null(*key_aliases))
    lookup = lookup.withColumnsRenamed(
        key_aliases | {POSITION_COLUMN: "_lookup_position"}
    )
    key_expr = quoted if even else _force_shuffle_key_expr
    predicates = (
        f"{key_expr(left)} = {key_expr(right)}"
        for left, right in zip(left_keys, right_keys)
    )
    join_condition = F.expr(" AND ".join(predicates))
    if hot.parts:
        lookup = lookup.withColumn("_salt", F.explode(hot.all_salts(right_keys)))
        join_condition &= hot.row_salt(left_keys, POSITION_COLUMN) == F.col("_salt")
    if hot_in_lookup.parts:
        is_replicated = all_not_null(*left_keys) & hot_in_lookup.contains(left_keys)
        salts = F.when(is_replicated, hot_in_lookup.all_salts(left_keys)).otherwise(
            F.lit([0])
        )
        df = df.withColumn("_lookup_salt", F.explode(salts))
        join_condition &= hot_in_lookup.row_salt(
            right_keys, "_lookup_position"
        ) == F.col("_lookup_salt")
    joined = df.join(lookup, join_condition, how)
    if hot_in_lookup.parts:
        # A replicated row is known to have a match, so drop replicas whose salt had no lookup rows.
        joined = joined.where(all_not_null(*right_keys) | ~is_replicated)
    return joined.drop(*right_keys, "_salt", "_lookup_salt", "_lookup_position")


def _force_shuffle_key_expr(key: str) -> str:
    """Wrap the key in a no-op SQL expression so adjacent operations can't share its partitioning.

    Spark splits a skewed join only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A lookup that was just aggregated by its key would
    otherwise silently disable skew join handling.
    """
    return f"CASE WHEN {quoted(key)} IS NOT NULL THEN {quoted(key)} END"
