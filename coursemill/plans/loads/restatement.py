"""Publish standard codes by landing day, and restate them when the code dictionaries change.

The target stores each row's raw codes, so a release can be applied without re-reading the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_matching_labels, is_distinct_from
from coursemill.functions.keys import published_key
from coursemill.functions.times import timestamp_to_date
from coursemill.operators.conform import conform_to_schema
from coursemill.operators.lookup import enrich, require_unique_keys
from coursemill.schema import DATE, LONG, STRING, build_schema, extend
from coursemill.sinks.folders import overwrite_partitions
from coursemill.sources.code_maps import CODE_MAPS_SCHEMA, CodeMaps, get_standard_column
from coursemill.sources.feeds import SPECIALITIES, SPECIALITY_SOURCE_ID
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.sources.scan import scan

RAW_CODE_COLUMNS = ("espcampus", "espturno", "espmodalidade")

CODED_CHANGES_SCHEMA = build_schema(
    change_id=LONG,
    cd_curso=STRING,
    landing_day=DATE,
    cd_unidade=STRING,
    id_unidade=STRING,
    ds_turno_padronizado=STRING,
    ds_modalidade_padronizado=STRING,
    restated_columns=STRING,
    id_execucao=LONG,
)
_STORAGE_SCHEMA = extend(
    CODED_CHANGES_SCHEMA, **dict.fromkeys(RAW_CODE_COLUMNS, STRING)
)


def publish_coded_changes(
    spark: SparkSession, raw: RawLocation, output: str, execution_id: int
) -> None:
    """Publish deduplicated speciality changes with standard codes, partitioned by landing day."""
    zone = RawZone(spark, raw).verified(SPECIALITIES)
    changes_df = zone.rows(SPECIALITIES).select(
        "change_id",
        F.col("espcod").alias("cd_curso"),
        timestamp_to_date("landed_at").alias("landing_day"),
        *RAW_CODE_COLUMNS,
    )
    standardised_df = zone.codes.standardise(changes_df.distinct(), *RAW_CODE_COLUMNS)
    _publish(standardised_df.withColumn("id_execucao", F.lit(execution_id)), output)


def apply_dictionary_release(
    spark: SparkSession, release: str, output: str, execution_id: int
) -> DataFrame:
    """Restate published rows whose standard codes change in a release, and return the full target.

    ``release`` is a path to Parquet files with the ``code_maps`` schema; a null ``std_code``
    removes the mapping. Only partitions with restated rows are rewritten, so reruns are idempotent.
    """
    entries_df = scan(spark, release, CODE_MAPS_SCHEMA)
    code_maps = CodeMaps(
        require_unique_keys(entries_df, ["map_name", "raw_code"], "release")
    )
    existing_df = scan(spark, output, _STORAGE_SCHEMA, may_be_absent=True)
    compared_df = _compare_standard_codes(existing_df, code_maps)
    is_restated = F.col("changed").isNotNull()
    affected_days_df = compared_df.where(is_restated).select("landing_day").distinct()
    if days := [day for (day,) in affected_days_df.collect()]:
        audit_columns = {
            "restated_columns": F.coalesce("changed", "restated_columns"),
            "id_execucao": F.when(is_restated, execution_id).otherwise(
                F.col("id_execucao")
            ),
        }
        _publish(
            compared_df.where(F.col("landing_day").isin(days)).withColumns(
                audit_columns
            ),
            output,
        )
    return scan(spark, output, CODED_CHANGES_SCHEMA, may_be_absent=True)


def _compare_standard_codes(df: DataFrame, release: CodeMaps) -> DataFrame:
    """Apply the release's standard codes and list the modified columns in ``changed``."""
    new_codes = {}
    for raw_col in RAW_CODE_COLUMNS:
        entry_col = f"{raw_col}_entry"
        standard_col = get_standard_column(raw_col)
        entries_df = release.entries(raw_col).select(
            "raw_code", F.struct("std_code").alias(entry_col)
        )
        df = enrich(df, entries_df, {raw_col: "raw_code"})
        new_codes[standard_col] = F.nvl2(
            entry_col, f"{entry_col}.std_code", standard_col
        )
    changed_columns = all_matching_labels(
        {name: is_distinct_from(name, code) for name, code in new_codes.items()}
    )
    return df.withColumns({**new_codes, "changed": changed_columns})


def _publish(df: DataFrame, output: str) -> None:
    keyed_df = df.withColumn(
        "id_unidade", published_key(SPECIALITY_SOURCE_ID, "cd_unidade")
    )
    overwrite_partitions(
        conform_to_schema(keyed_df, _STORAGE_SCHEMA), output, ["landing_day"]
    )
