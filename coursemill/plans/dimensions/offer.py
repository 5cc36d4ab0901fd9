"""Course dimension for the second source, with one row per course and offer type.

A course has an offer type if one of its modules was ever taken under it. Joining the five change
tables directly would fan out across all their versions, so each table is first reduced to either
the latest row or the last change time per key.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null
from coursemill.functions.keys import SENTINEL_KEY
from coursemill.operators.latest import CHANGE_ORDER, get_latest_per_key
from coursemill.operators.lookup import enrich
from coursemill.plans.dimensions.course import COURSE_DIMENSION_SCHEMA
from coursemill.plans.dimensions.definition import CodeMap, EntityDefinition
from coursemill.schema import STRING, extend, drop_fields
from coursemill.sinks.folders import publish_folder
from coursemill.sources.feeds import (
    ED_COURSE_TYPES,
    ED_COURSES,
    ED_HISTORY,
    ED_MODULES,
    ED_OFFER_TYPES,
    OFFER_FEEDS,
    OFFER_SOURCE_ID,
    Feed,
)
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import materialize, new_scratch_path

OFFER_KEY = ("cd_curso", "cd_tipo_oferta")
OFFER_DIMENSION_SCHEMA = extend(
    drop_fields(COURSE_DIMENSION_SCHEMA, "cd_unidade", "ds_coordenador_curso"),
    cd_tipo_oferta=STRING,
)


def offer_pairs(zone: RawZone, only_courses: DataFrame | None = None) -> DataFrame:
    """Return the latest attributes per course and offer type, using the dimension's column names.

    ``dt_oper`` is the latest change time across all contributing rows. Pass ``only_courses``, a
    DataFrame of ``ecur_cd`` values, to process only those courses.
    """
    courses, modules, history = read_offer_inputs(zone, only_courses)
    versions = courses.select(*ED_COURSES.key, *ED_COURSES.attributes, *CHANGE_ORDER)
    with_type = enrich(
        versions,
        _get_latest_types(zone, ED_COURSE_TYPES, "typed_at"),
        ["tpcs_cd"],
        "inner",
    )
    module_offers = enrich(
        _get_last_change_times(modules, ("modu_cd", "ecur_cd"), "assigned_at"),
        _get_last_change_times(history, ("modu_cd", "tpof_cd"), "taken_at"),
        ["modu_cd"],
        "inner",
    )
    pairs = module_offers.groupBy("ecur_cd", "tpof_cd").agg(
        F.max(F.greatest("assigned_at", "taken_at")).alias("linked_at")
    )
    pairs = enrich(
        pairs,
        _get_latest_types(zone, ED_OFFER_TYPES, "offered_at"),
        ["tpof_cd"],
        "inner",
    )
    latest_courses = get_latest_per_key(with_type, ["ecur_cd"])
    return enrich(pairs, latest_courses, ["ecur_cd"], "inner", even=True).select(
        F.col("ecur_cd").alias("cd_curso"),
        F.col("tpof_cd").alias("cd_tipo_oferta"),
        F.col("ecur_nm").alias("ds_curso"),
        F.col("ecur_tp_turno").alias("ds_turno"),
        F.col("tpof_ds").alias("ds_modalidade"),
        F.col("tpcs_ds").alias("ds_tipo_curso"),
        "tp_oper",
        F.greatest("changed_at", "typed_at", "linked_at", "offered_at").alias(
            "dt_oper"
        ),
    )


def read_offer_inputs(
    zone: RawZone, only_courses: DataFrame | None
) -> tuple[DataFrame, ...]:
    """Read the course, module and module history changes, optionally filtered to given courses.

    The filter is applied before timestamps are parsed.
    """
    courses, modules, history = (
        zone.rows(feed) for feed in (ED_COURSES, ED_MODULES, ED_HISTORY)
    )
    if only_courses is not None:
        courses = enrich(courses, only_courses, ["ecur_cd"], "left_semi")
        # Materialize the modules so Spark knows their size and can broadcast a small set in the history join.
        modules = materialize(
            enrich(modules, only_courses, ["ecur_cd"], "left_semi"), "modules"
        )
        history = enrich(
            history, modules.select("modu_cd").distinct(), ["modu_cd"], "left_semi"
        )
    return (
        ED_COURSES.timed(courses),
        ED_MODULES.timed(modules),
        ED_HISTORY.timed(history),
    )


def _get_latest_types(zone: RawZone, feed: Feed, time_alias: str) -> DataFrame:
    latest = zone.latest(feed, *feed.attributes)
    return latest.drop("change_id").withColumnRenamed("changed_at", time_alias)


def _get_last_change_times(
    changes: DataFrame, keys: tuple[str, str], time_alias: str
) -> DataFrame:
    valid_changes = changes.where(all_not_null(*keys))
    return valid_changes.groupBy(*keys).agg(F.max("changed_at").alias(time_alias))


def offer_definition(source_id: int = OFFER_SOURCE_ID) -> EntityDefinition:
    """Define the offer entity's standard codes and keys. The source has no units, so use the sentinel."""
    return EntityDefinition(
        source_id=source_id,
        inputs=OFFER_FEEDS,
        join=offer_pairs,
        columns={"id_unidade": F.lit(SENTINEL_KEY)},
        code_maps={
            "ds_turno_padronizado": CodeMap("ds_turno", "turno"),
            "ds_modalidade_padronizado": CodeMap("ds_modalidade", "modalidade"),
        },
        keys={"id_curso": OFFER_KEY},
        target=COURSE_DIMENSION_SCHEMA,
    )


def offer_dimension(zone: RawZone, source_id: int = OFFER_SOURCE_ID) -> DataFrame:
    """Build the `offer_definition` rows in this source's own schema, which includes the offer type."""
    return replace(offer_definition(source_id), target=OFFER_DIMENSION_SCHEMA).rows(
        zone
    )


def offer_dim_build(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    source_id: int = OFFER_SOURCE_ID,
) -> DataFrame:
    """Build the second source's course dimension from its five change tables, and publish it.

    Columns missing from this source are typed nulls. Timestamp ties resolve to the later change, so
    a rerun publishes the same rows and keys. Returns the published rows.
    """
    output = output or new_scratch_path(spark, "offer-dimension")
    dimension = offer_dimension(RawZone(spark, raw).verified(*OFFER_FEEDS), source_id)
    return publish_folder(dimension, output, id_sistema_origem=source_id).rows
