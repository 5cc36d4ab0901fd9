"""Conformed course dimension shared by both source systems."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coursemill.operators.conform import conform_to_schema
from coursemill.operators.skew import positioned
from coursemill.plans.dimensions.course import (
    COURSE_DIMENSION_SCHEMA,
    CourseLookups,
    build_course_changes,
)
from coursemill.plans.dimensions.offer import offer_dimension
from coursemill.session import run_concurrently
from coursemill.sinks.folders import publish_folder
from coursemill.sources.feeds import (
    OFFER_FEEDS,
    OFFER_SOURCE_ID,
    SPECIALITIES,
    SPECIALITY_FEEDS,
    SPECIALITY_SOURCE_ID,
)
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.sources.scan import scan
from coursemill.workspace import new_scratch_path


def _build_speciality_dimension(zone: RawZone) -> DataFrame:
    changes = positioned(zone.changes(SPECIALITIES))
    return build_course_changes(
        changes, CourseLookups.current_coordinators(zone, changes)
    )


# Source name -> (source id, input feeds, builder function).
SOURCES = {
    "specialities": (
        SPECIALITY_SOURCE_ID,
        SPECIALITY_FEEDS,
        _build_speciality_dimension,
    ),
    "offers": (OFFER_SOURCE_ID, OFFER_FEEDS, offer_dimension),
}


def course_dim_all_sources(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    sources: Sequence[str] = tuple(SOURCES),
) -> DataFrame:
    """Load one or both sources into the shared course dimension, and return the full dimension.

    The target is partitioned by source, and loading a source overwrites only its own partition.
    Every key includes the source id, so course keys do not collide across sources.
    """
    unknown_sources = set(sources) - set(SOURCES)
    if unknown_sources:
        raise ValueError(
            f"Unknown sources {sorted(unknown_sources)}; choose from {list(SOURCES)}"
        )
    output = output or new_scratch_path(spark, "shared-dimension")
    zone = RawZone(spark, raw)

    def load_source(name: str) -> None:
        source_id, feeds, build_dimension = SOURCES[name]
        dimension = conform_to_schema(
            build_dimension(zone.verified(*feeds)), COURSE_DIMENSION_SCHEMA
        )
        publish_folder(dimension, output, id_sistema_origem=source_id)

    run_concurrently(spark, *(partial(load_source, name) for name in set(sources)))
    return scan(spark, output, COURSE_DIMENSION_SCHEMA)
