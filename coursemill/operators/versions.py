"""Build a type 2 slowly changing dimension (SCD2) from a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null, is_distinct_from
from coursemill.operators.latest import CHANGE_ORDER, get_latest_per_key
from coursemill.operators.sequence import (
    KeyOrder,
    next_non_null,
    previous_non_null,
    running_sum,
)


def build_scd2_versions(
    changes: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    is_delete: Column | None = None,
) -> DataFrame:
    """Return each key's versions, collapsing consecutive changes with equal ``tracked_cols``.

    The output has the key, ``version_no`` (1-based), the tracked columns, ``valid_from`` and
    ``valid_to`` (exclusive, null for the current version). Changes with the same key and timestamp
    are deduplicated to the last one. A delete closes a version without opening a new one. Changes
    with a null key or timestamp are ignored.
    """
    valid_changes = changes.where(all_not_null(key, "changed_at"))
    order = KeyOrder.sampled([key], ["changed_at"], changes)
    exists = F.lit(True) if is_delete is None else ~is_delete
    current_state = F.struct(exists.alias("_exists"), *tracked_cols)
    states = valid_changes.select(key, *CHANGE_ORDER, current_state.alias("_now"))
    deduplicated = get_latest_per_key(states, [key, "changed_at"], ["change_id"])
    with_previous = order.scan(deduplicated, _before=previous_non_null("_now"))
    transitions = with_previous.where(is_distinct_from("_now", "_before")).select(
        key, "changed_at", "_now"
    )
    versions = order.scan(
        transitions,
        version_no=running_sum(F.col("_now._exists").cast("int")),
        valid_to=next_non_null("changed_at"),
    )
    return versions.where("_now._exists").select(
        key,
        F.col("version_no").cast("int"),
        *(F.col("_now")[name].alias(name) for name in tracked_cols),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )
