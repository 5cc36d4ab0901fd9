"""Course entity definitions for both source systems, run by the generic entity pipeline."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coursemill.functions.keys import published_key
from coursemill.functions.numbers import months_to_semesters, to_number
from coursemill.operators.skew import positioned
from coursemill.plans.dimensions.course import (
    COURSE_DIMENSION_SCHEMA,
    DIMENSION_COLUMN_MAP,
    CourseLookups,
    incremental_rules,
)
from coursemill.plans.dimensions.definition import (
    CodeMap,
    EntityDefinition,
    build_entity,
)
from coursemill.plans.dimensions.offer import offer_definition
from coursemill.sources.feeds import (
    SPECIALITIES,
    SPECIALITY_FEEDS,
    SPECIALITY_SOURCE_ID,
)
from coursemill.sources.raw_zone import RawLocation, RawZone


def _enrich_specialities(zone: RawZone) -> DataFrame:
    changes = positioned(zone.changes(SPECIALITIES))
    joined = CourseLookups.current_coordinators(zone, changes).join(changes)
    return joined.withColumnsRenamed(DIMENSION_COLUMN_MAP)


def speciality_definition() -> EntityDefinition:
    """Define the speciality entity: one row per change and mapping, with the current coordinator."""
    return EntityDefinition(
        source_id=SPECIALITY_SOURCE_ID,
        inputs=SPECIALITY_FEEDS,
        join=_enrich_specialities,
        columns={
            "qt_duracao_curso": to_number("espduracao"),
            "qt_duracao_curso_semestre": months_to_semesters(to_number("espduracao")),
            "raw_shift": "ds_turno",
            **incremental_rules(),
        },
        code_maps={
            "cd_unidade": CodeMap("espcampus", "camcod"),
            "ds_turno_padronizado": CodeMap("raw_shift", "turno"),
            "ds_modalidade_padronizado": CodeMap("ds_modalidade", "modalidade"),
        },
        keys={"id_curso": ["cd_curso"], "id_unidade": ["cd_unidade"]},
        key_rule=published_key,
        target=COURSE_DIMENSION_SCHEMA,
    )


ENTITY_DEFINITIONS = {"specialities": speciality_definition, "offers": offer_definition}


def load_course_entity(
    spark: SparkSession,
    raw: RawLocation,
    source: str,
    execution_id: int,
    output: str,
    batch_path: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load ``specialities`` or ``offers`` into a shared target and return the validation report.

    Without ``batch_path`` the full source is read. ``run_time`` defaults to the current time.
    """
    if source not in ENTITY_DEFINITIONS:
        raise ValueError(
            f"Unknown source {source}; choose from {list(ENTITY_DEFINITIONS)}"
        )
    definition = ENTITY_DEFINITIONS[source]()
    run = build_entity(
        spark, raw, definition, output, execution_id, batch_path, run_time
    )
    return run.validation
