"""Validate speciality changes before they are published."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_matching_labels
from coursemill.functions.numbers import is_number
from coursemill.functions.text import is_filled
from coursemill.operators.stack import union_by_name
from coursemill.session import run_concurrently
from coursemill.sinks.folders import publish_folder
from coursemill.sinks.table import save_table
from coursemill.sources.code_maps import is_unmapped
from coursemill.sources.feeds import SPECIALITIES, has_valid_operation
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import new_scratch_path

logger = logging.getLogger(__name__)


def quarantine_conditions() -> dict[str, Column]:
    """Return the quarantine conditions by reason. The campus must already be standardised."""
    return {
        "missing_key": ~is_filled("espcod"),
        "bad_time": F.col("changed_at").isNull(),
        "bad_operation": ~has_valid_operation(),
        "bad_duration": is_filled("espduracao") & ~is_number("espduracao"),
        "unmapped_campus": is_unmapped("espcampus"),
    }


def course_dim_gated_publish(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    execution_id: int = 0,
    max_bad_share: float = 0.25,
) -> DataFrame:
    """Quarantine invalid speciality changes and publish the rest unless the error rate is too high.

    Invalid rows are always written to ``quarantine`` under ``output``, with their raw values and
    all failure reasons. Valid rows are written to ``accepted`` only if the error rate is at most
    ``max_bad_share``; otherwise it is left unchanged. Returns the validation result for every row.
    """
    output = output or new_scratch_path(spark, "gated-load")
    zone = RawZone(spark, raw).verified(SPECIALITIES)
    changes_df = zone.changes(SPECIALITIES)
    validated_df = zone.codes.standardise(changes_df, "espcampus").select(
        *SPECIALITIES.schema.names,
        all_matching_labels(quarantine_conditions()).alias("reasons"),
    )
    is_valid = F.col("reasons").isNull()

    quarantine_path = f"{output}/quarantine/{execution_id}"
    invalid_df = save_table(validated_df.where(~is_valid), quarantine_path)
    valid_df = validated_df.where(is_valid).drop("reasons")
    invalid_count, total_count = run_concurrently(
        spark, invalid_df.count, changes_df.count
    )
    passed = invalid_count <= max_bad_share * total_count
    if passed:
        valid_df = publish_folder(
            valid_df, f"{output}/accepted", id_execucao=execution_id
        ).rows
    else:
        logger.warning(
            "Load refused: %d of %d rows are in %s",
            invalid_count,
            total_count,
            quarantine_path,
        )
    return union_by_name([invalid_df, valid_df]).select(
        "change_id",
        "espcod",
        F.when(is_valid, "accepted").otherwise("quarantined").alias("verdict"),
        "reasons",
        F.lit(passed).alias("load_passed"),
    )
