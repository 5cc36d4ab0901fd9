"""Course dimension for the first source system: speciality changes joined to their lookups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.keys import published_key
from coursemill.functions.numbers import months_to_semesters, to_number
from coursemill.functions.text import blank_to_null
from coursemill.functions.times import to_utc, timestamp_literal
from coursemill.operators.conform import conform_to_schema
from coursemill.operators.lookup import enrich, fits_broadcast
from coursemill.operators.partitioned import PartitionedLookup
from coursemill.operators.skew import (
    NO_HOT_KEYS,
    POSITION_COLUMN,
    HotKeys,
    JoinSide,
    find_hot_keys,
    repartition_if_few_splits,
    positioned,
    stored_bytes,
)
from coursemill.plans.catalogue import get_course_coordinators, get_latest_mappings
from coursemill.schema import DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema, extend
from coursemill.session import run_concurrently
from coursemill.sinks.folders import publish_folder
from coursemill.sources.code_maps import CodeMaps
from coursemill.sources.feeds import (
    COORDINATORS,
    COURSES,
    INSERT,
    MAPPING_KEY,
    SPECIALITIES,
    SPECIALITY_FEEDS,
    SPECIALITY_SOURCE_ID,
    UNIT_MAPPINGS,
)
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import materialize, materialize_all, new_scratch_path

# Business columns of the course dimension, shared by both source systems.
COURSE_DIMENSION_SCHEMA = build_schema(
    "id_curso",
    "id_sistema_origem",
    "id_unidade",
    id_curso=STRING,
    cd_curso=STRING,
    ds_curso=STRING,
    ds_curso_mkt=STRING,
    ds_turno=STRING,
    ds_turno_padronizado=STRING,
    ds_modalidade=STRING,
    ds_modalidade_padronizado=STRING,
    qt_duracao_curso=DOUBLE,
    qt_duracao_curso_semestre=DOUBLE,
    cd_curso_mec=LONG,
    ds_tipo_curso=STRING,
    fl_migrar=INT,
    id_sistema_origem=LONG,
    id_unidade=STRING,
    nr_centro_custo=STRING,
    cd_conta_curso=STRING,
    cd_unidade=STRING,
    ds_coordenador_curso=STRING,
    tp_oper=STRING,
    dt_oper=TIMESTAMP,
)
BATCH_TARGET_SCHEMA = extend(COURSE_DIMENSION_SCHEMA, id_execucao=LONG)
FULL_TARGET_SCHEMA = extend(
    BATCH_TARGET_SCHEMA, dt_atlz=TIMESTAMP, year=INT, month=INT, day=INT
)

# Maps raw column names to dimension column names.
DIMENSION_COLUMN_MAP = {
    "espcod": "cd_curso",
    "espdesc": "ds_curso",
    "ds_especialidade_mkt": "ds_curso_mkt",
    "espturno": "ds_turno",
    "espmodalidade": "ds_modalidade",
    "espcodmec": "cd_curso_mec",
    "esptipo": "ds_tipo_curso",
    "sgcustcodigoctb": "nr_centro_custo",
    "sgcontcodigoctb": "cd_conta_curso",
    "cornomechefe": "ds_coordenador_curso",
}

# Raw columns the dimension is built from, excluding operation types and timestamps.
SPECIALITY_VALUE_COLUMNS = (
    *(name for name in SPECIALITIES.schema.names if name in DIMENSION_COLUMN_MAP),
    "espcampus",
    "curcod",
    "espduracao",
)
MAPPING_VALUE_COLUMNS = ("ds_especialidade_mkt", "fl_migrar")

# Fixed timestamp that makes trial runs reproducible.
TRIAL_RUN_TIME = datetime(2024, 7, 1, 3)

# On-disk bytes of batch and mapping data per task; decoded rows are about ten times larger.
_PARTITION_BYTES = 8 << 20


@dataclass(frozen=True)
class CourseLookups:
    """Lookup tables used to enrich specialities. Builds differ in which versions they join to.

    A lookup that keeps full history also carries its hot keys: those with too many versions for
    one task. ``hot_changes`` holds the hot keys of the changes, for the mapping join and the course
    join. ``one_coordinator`` declares that ``coordinators`` has at most one row per course.
    """

    mappings: DataFrame
    coordinators: DataFrame
    codes: CodeMaps
    hot_mappings: HotKeys = NO_HOT_KEYS
    hot_coordinators: HotKeys = NO_HOT_KEYS
    hot_changes: Sequence[HotKeys] = ()
    one_coordinator: bool = False
    kept_mappings: PartitionedLookup | None = None

    @classmethod
    def all_versions(
        cls, zone: RawZone, changes: DataFrame | None = None
    ) -> CourseLookups:
        """Load the full history of every lookup, so duplicate keys fan out the specialities."""
        courses = positioned(zone.rows(COURSES).select("curcod", "corcod"))
        names = positioned(zone.rows(COORDINATORS).select("corcod", "cornomechefe"))
        return cls.of_versions(
            _read_mapping_history(zone), courses, names, zone.codes, changes
        )

    @classmethod
    def of_versions(
        cls,
        mappings: DataFrame,
        courses: DataFrame,
        names: DataFrame,
        codes: CodeMaps,
        changes: DataFrame | None,
    ) -> CourseLookups:
        """Build lookups from `positioned` rows, joining courses to all coordinator name versions."""
        (hot_mappings, *hot_changes), (coordinators, hot_coordinators) = (
            run_concurrently(
                mappings.sparkSession,
                partial(_find_lookup_hot_keys, mappings, changes),
                partial(_build_coordinator_history, courses, names),
            )
        )
        return cls(
            mappings, coordinators, codes, hot_mappings, hot_coordinators, hot_changes
        )

    @classmethod
    def current_coordinators(
        cls, zone: RawZone, changes: DataFrame | None = None
    ) -> CourseLookups:
        """Load the full mapping history and each course's current coordinator."""
        mappings = _read_mapping_history(zone)
        coordinators = get_course_coordinators(zone)
        hot_mappings, *hot_changes = _find_lookup_hot_keys(mappings, changes)
        lookups = cls(
            mappings, coordinators, zone.codes, hot_mappings, one_coordinator=True
        )
        return replace(lookups, hot_changes=hot_changes)

    @classmethod
    def current(cls, zone: RawZone) -> CourseLookups:
        """Load the latest row per key of every lookup, so the joins never fan out."""
        return cls(
            get_latest_mappings(zone, *MAPPING_VALUE_COLUMNS),
            get_course_coordinators(zone),
            zone.codes,
        )

    def stored(self) -> CourseLookups:
        """Return a materialized copy of the lookups for reuse across the batches of a run."""
        mappings, coordinators = materialize_all(
            mappings=self.mappings, coordinators=self.coordinators
        )
        return replace(self, mappings=mappings, coordinators=coordinators)

    def split_for(self, changes: DataFrame) -> CourseLookups:
        """Return a copy with ``hot_changes`` detected from ``changes``, unless already set."""
        return replace(
            self,
            hot_changes=self.hot_changes or find_hot_keys(*_build_join_sides(changes)),
        )

    @contextmanager
    def kept_for(self, changes: DataFrame, batch_bytes: int) -> Iterator[CourseLookups]:
        """Yield lookups with the mapping table partitioned once for all batches of ``changes``.

        ``batch_bytes`` is the on-disk size of the largest batch.
        """
        if not self._can_share_a_shuffle:
            yield self
            return
        lookups = self.split_for(changes)
        parallelism = changes.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, (batch_bytes + stored_bytes(self.mappings)) // _PARTITION_BYTES
        )
        partitioned_mappings = PartitionedLookup.of(
            self.mappings, MAPPING_KEY, lookups.hot_changes[0], num_partitions
        )
        with partitioned_mappings.kept():
            yield replace(lookups, kept_mappings=partitioned_mappings)

    @property
    def _can_share_a_shuffle(self) -> bool:
        """Whether both joins can share a shuffle. Hot mapping keys need a separate salted join."""
        return self.one_coordinator and not self.hot_mappings.parts

    def join(self, changes: DataFrame) -> DataFrame:
        """Enrich speciality changes with the mapped values and the coordinator name.

        If both joins would shuffle the changes, they share a single shuffle where possible.
        """
        hot_by_mapping, hot_by_course = self.hot_changes or (NO_HOT_KEYS, NO_HOT_KEYS)
        partitioned_mappings = self.kept_mappings
        lookup_dfs = (self.mappings, self.coordinators)
        if (
            not partitioned_mappings
            and self._can_share_a_shuffle
            and not any(map(fits_broadcast, lookup_dfs))
        ):
            partitioned_mappings = PartitionedLookup.of(
                self.mappings, MAPPING_KEY, hot_by_mapping
            )
        if partitioned_mappings:
            return partitioned_mappings.join(
                changes, self.coordinators, ["curcod"], hot_by_course
            )
        df = enrich(
            changes,
            self.mappings,
            MAPPING_KEY,
            "left",
            hot_by_mapping,
            self.hot_mappings,
        )
        return enrich(
            df,
            self.coordinators,
            ["curcod"],
            "left",
            hot_by_course,
            self.hot_coordinators,
        )


def _build_join_sides(changes: DataFrame) -> list[JoinSide]:
    return [JoinSide(changes, MAPPING_KEY), JoinSide(changes, ["curcod"])]


def _find_lookup_hot_keys(
    mappings: DataFrame, changes: DataFrame | None
) -> list[HotKeys]:
    """Return the hot keys of the mappings, then those of ``changes`` if given, in a single job."""
    change_sides = [] if changes is None else _build_join_sides(changes)
    return find_hot_keys(JoinSide(mappings, UNIT_MAPPINGS.key), *change_sides)


def _read_mapping_history(zone: RawZone) -> DataFrame:
    columns = (*UNIT_MAPPINGS.key, *MAPPING_VALUE_COLUMNS, "changed_at AS mapped_at")
    return positioned(zone.changes(UNIT_MAPPINGS).selectExpr(*columns))


def _build_coordinator_history(
    courses: DataFrame, names: DataFrame
) -> tuple[DataFrame, HotKeys]:
    hot_keys = find_hot_keys(JoinSide(courses, ["corcod"]), JoinSide(names, ["corcod"]))
    joined = enrich(courses, names, ["corcod"], "left", *hot_keys)
    history = positioned(
        materialize(joined.drop("corcod", POSITION_COLUMN), "coordinators")
    )
    return history, *find_hot_keys(JoinSide(history, ["curcod"]))


def enrich_speciality_changes(changes: DataFrame, lookups: CourseLookups) -> DataFrame:
    """Enrich speciality changes and rename their columns to match the dimension.

    Columns that the dimension does not use are passed through.
    """
    df = lookups.join(changes.withColumn("qt_duracao_curso", to_number("espduracao")))
    df = lookups.codes.standardise(df, "espcampus", "espturno", "espmodalidade")
    derived_cols = {
        "id_sistema_origem": F.lit(SPECIALITY_SOURCE_ID),
        "id_curso": published_key(SPECIALITY_SOURCE_ID, "espcod"),
        "id_unidade": published_key(SPECIALITY_SOURCE_ID, "cd_unidade"),
        "qt_duracao_curso_semestre": months_to_semesters("qt_duracao_curso"),
    }
    return df.withColumns(derived_cols).withColumnsRenamed(DIMENSION_COLUMN_MAP)


def apply_initial_load_rules(enriched: DataFrame) -> DataFrame:
    """Apply the full build rules: every row is an insert with the speciality's own timestamp."""
    return enriched.withColumns(
        {"tp_oper": F.lit(INSERT), "dt_oper": F.col("changed_at")}
    )


def incremental_rules() -> dict[str, Column]:
    """Return the column expressions for incremental loads.

    A blank shift becomes null, and ``dt_oper`` is the later of the change and mapping timestamps.
    """
    return {
        "ds_turno": blank_to_null("ds_turno"),
        "dt_oper": F.greatest("changed_at", "mapped_at"),
    }


def apply_incremental_rules(enriched: DataFrame) -> DataFrame:
    """Apply the `incremental_rules`."""
    return enriched.withColumns(incremental_rules())


def build_course_changes(changes: DataFrame, lookups: CourseLookups) -> DataFrame:
    """Build the dimension rows for a batch of `positioned` speciality changes."""
    enriched = enrich_speciality_changes(changes, lookups.split_for(changes))
    return conform_to_schema(apply_incremental_rules(enriched), COURSE_DIMENSION_SCHEMA)


def course_dim_full_build(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build the first source's course dimension from all raw rows, and publish it by run date.

    Nothing is deduplicated: each speciality joins to every matching version of a lookup row.
    A rerun for the same date overwrites that date's partition. Returns the published rows.

    ``run_time`` defaults to the current time, or to `TRIAL_RUN_TIME` when there is no ``output``.
    """
    run_time = run_time or (datetime.now(UTC) if output else TRIAL_RUN_TIME)
    output = output or new_scratch_path(spark, "course-dimension")
    zone = RawZone(spark, raw).verified(*SPECIALITY_FEEDS)
    specialities = positioned(zone.rows(SPECIALITIES))
    lookups = CourseLookups.all_versions(zone, specialities)
    enriched = enrich_speciality_changes(
        SPECIALITIES.timed(repartition_if_few_splits(specialities)), lookups
    )
    audit_cols = {"id_execucao": F.lit(0), "dt_atlz": timestamp_literal(run_time)}
    run_date = to_utc(run_time).date()
    published = publish_folder(
        conform_to_schema(
            apply_initial_load_rules(enriched).withColumns(audit_cols),
            FULL_TARGET_SCHEMA,
        ),
        output,
        id_sistema_origem=SPECIALITY_SOURCE_ID,
        year=run_date.year,
        month=run_date.month,
        day=run_date.day,
    )
    return published.rows
