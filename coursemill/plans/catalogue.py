"""Views of the first source system that are shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.keys import fill_null_key
from coursemill.functions.numbers import to_integer
from coursemill.operators.lookup import enrich
from coursemill.operators.skew import (
    POSITION_COLUMN,
    JoinSide,
    find_hot_keys,
    add_position_by_keys,
)
from coursemill.sources.code_maps import CodeMaps
from coursemill.sources.feeds import COORDINATORS, COURSES, SPECIALITIES, UNIT_MAPPINGS
from coursemill.sources.raw_zone import RawZone


def get_latest_mappings(zone: RawZone, *columns: str) -> DataFrame:
    """Return the given columns of the latest mapping per key, with its ``mapped_at`` timestamp."""
    latest = zone.latest(UNIT_MAPPINGS, *columns)
    return latest.drop("change_id").withColumnRenamed("changed_at", "mapped_at")


def get_course_assignments(zone: RawZone) -> DataFrame:
    """Return the current coordinator code (``corcod``) of each course (``curcod``)."""
    return zone.latest(COURSES, "corcod").select("curcod", "corcod")


def get_coordinator_names(zone: RawZone) -> DataFrame:
    """Return the current name (``cornomechefe``) of each coordinator (``corcod``)."""
    return zone.latest(COORDINATORS, "cornomechefe").select("corcod", "cornomechefe")


def get_course_coordinators(zone: RawZone) -> DataFrame:
    """Return the current coordinator name (``cornomechefe``) of each course (``curcod``).

    The two small lookup tables are joined first, so the specialities need only one join.
    """
    return enrich(
        get_course_assignments(zone), get_coordinator_names(zone), ["corcod"]
    ).drop("corcod")


def enrich_by_course(
    specialities: DataFrame, lookup: DataFrame, zone: RawZone
) -> DataFrame:
    """Join a lookup on ``curcod`` to rows that are unique by ``espcod``, salting hot courses.

    A course has at least as many changes as specialities, so hot keys are sampled from the raw
    feed, which avoids a shuffle.
    """
    (hot_keys,) = find_hot_keys(JoinSide(zone.rows(SPECIALITIES), ["curcod"]))
    return enrich(
        add_position_by_keys(specialities, "espcod"), lookup, ["curcod"], hot=hot_keys
    ).drop(POSITION_COLUMN)


def with_unit_or_sentinel(specialities: DataFrame, codes: CodeMaps) -> DataFrame:
    """Add ``cd_unidade``, using the sentinel value where the campus is null or unmapped."""
    mapped = codes.standardise(specialities, "espcampus")
    return mapped.withColumn("cd_unidade", fill_null_key("cd_unidade"))


def parse_registry_number() -> Column:
    """Parse a speciality's public course registry number; null unless it is a positive integer."""
    number = to_integer("espcodmec")
    return F.when(number > 0, number)
