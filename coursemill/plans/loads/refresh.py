"""Incrementally refresh the second source's dimension from changes landed since the last run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.codes import map_code
from coursemill.operators.compare import diff_snapshots
from coursemill.operators.lookup import enrich
from coursemill.operators.stack import union_by_name
from coursemill.plans.dimensions.offer import OFFER_KEY, offer_pairs
from coursemill.schema import STRING, TIMESTAMP, build_schema
from coursemill.sinks.table import KeyedTable
from coursemill.sources.feeds import (
    DELETE,
    ED_COURSE_TYPES,
    ED_COURSES,
    ED_HISTORY,
    ED_MODULES,
    ED_OFFER_TYPES,
    INSERT,
    UPDATE,
)
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import materialize, new_scratch_path

OFFER_PAIRS_SCHEMA = build_schema(
    cd_curso=STRING,
    cd_tipo_oferta=STRING,
    ds_curso=STRING,
    ds_turno=STRING,
    ds_modalidade=STRING,
    ds_tipo_curso=STRING,
    tp_oper=STRING,
    dt_oper=TIMESTAMP,
)
_OPERATION_TO_OUTCOME = {INSERT: "inserted", UPDATE: "updated", None: "unchanged"}


def offer_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of (course, offer type) pairs at ``path``."""
    return KeyedTable(spark, path, OFFER_PAIRS_SCHEMA, OFFER_KEY)


def find_affected_courses(zone: RawZone, since: datetime) -> DataFrame:
    """Return each course's ``ecur_cd`` if rows landed in any table from ``since`` on affect it."""
    incremental_zone = zone.landed_since(since)

    def semi_join(df: DataFrame, changes_df: DataFrame, join_key: str) -> DataFrame:
        return enrich(
            df, changes_df.select(join_key).distinct(), [join_key], "left_semi"
        )

    history_df = incremental_zone.rows(ED_HISTORY)
    offer_types_df = incremental_zone.rows(ED_OFFER_TYPES)
    # A full history scan is only needed when an offer type changes, which is rare.
    if not offer_types_df.isEmpty():
        history_df = union_by_name(
            [history_df, semi_join(zone.rows(ED_HISTORY), offer_types_df, "tpof_cd")]
        )
    affected_dfs = [
        incremental_zone.rows(ED_COURSES),
        semi_join(
            zone.rows(ED_COURSES), incremental_zone.rows(ED_COURSE_TYPES), "tpcs_cd"
        ),
        incremental_zone.rows(ED_MODULES),
        semi_join(zone.rows(ED_MODULES), history_df, "modu_cd"),
    ]
    return union_by_name(df.select("ecur_cd") for df in affected_dfs).distinct()


def refresh_offers(zone: RawZone, table: KeyedTable, since: datetime) -> DataFrame:
    """Rebuild the affected courses, upsert the new or changed pairs, and return those changes.

    The feeds are append-only, so pairs are never deleted. The write is skipped if nothing changed.
    """
    courses_df = materialize(find_affected_courses(zone, since), "affected-courses")
    existing_df = table.read(matching=courses_df.toDF("cd_curso"))
    changes_df = diff_snapshots(existing_df, offer_pairs(zone, courses_df), OFFER_KEY)
    changes_df = materialize(
        changes_df.where(F.col("operation") != DELETE), "offer-changes"
    )
    if not changes_df.isEmpty():
        table.upsert(changes_df)
    return changes_df


def offer_dim_incremental_refresh(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    since: datetime = datetime(2024, 6, 24),
) -> DataFrame:
    """Apply the changes landed from ``since`` onwards and return every pair with its outcome.

    If the table does not exist, it is first initialised from the data landed before ``since``.
    """
    zone = RawZone(spark, raw)
    table = offer_table(spark, output or new_scratch_path(spark, "offer-pairs"))
    if not table.exists():
        table.replace(offer_pairs(zone.landed_before(since)))
    changes_df = refresh_offers(zone, table, since).select(*OFFER_KEY, "operation")
    refreshed_df = table.read().join(changes_df, list(OFFER_KEY), "left")
    return refreshed_df.select(
        *OFFER_PAIRS_SCHEMA.names,
        map_code("operation", _OPERATION_TO_OUTCOME).alias("outcome"),
    )
