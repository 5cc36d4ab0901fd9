"""Change data capture (CDC) feeds of the two academic systems.

Each row is one change. ``change_id`` is its sequence number, ``landed_at`` is when it first reached
the raw zone, and a string column holds its event time. A redelivered change is an exact duplicate
of the original row.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursemill.functions.columns import all_not_null
from coursemill.functions.times import parse_timestamp
from coursemill.schema import LONG, STRING, TIMESTAMP, build_schema

# Source system IDs, which are part of every surrogate key.
SPECIALITY_SOURCE_ID = 2
OFFER_SOURCE_ID = 3

# The valid values of tp_oper.
INSERT, UPDATE, DELETE = OPERATIONS = ("I", "U", "D")


def is_delete() -> Column:
    """True if a change deletes its record; never null."""
    return F.col("tp_oper").eqNullSafe(DELETE)


def has_valid_operation() -> Column:
    """True if a change is an insert, an update or a delete; never null."""
    return F.col("tp_oper").isNotNull() & F.col("tp_oper").isin(*OPERATIONS)


@dataclass(frozen=True)
class Feed:
    """A raw CDC table, defined by its natural key, attributes and event time column."""

    name: str
    key: tuple[str, ...]
    attributes: tuple[str, ...]
    time_column: str = "dt_atlz"

    @property
    def schema(self) -> StructType:
        """The schema used to read the feed's files."""
        string_cols = dict.fromkeys(
            (*self.key, *self.attributes, self.time_column), STRING
        )
        return build_schema(change_id=LONG, **string_cols, landed_at=TIMESTAMP)

    @property
    def required(self) -> tuple[str, ...]:
        """The columns that every file in this feed must contain."""
        return (*self.key, self.time_column)

    def timed(self, rows: DataFrame) -> DataFrame:
        """Add ``changed_at``, the parsed event time, which is null if parsing fails."""
        return rows.withColumn("changed_at", parse_timestamp(self.time_column))

    def sequenced(self, rows: DataFrame) -> DataFrame:
        """Like `timed`, but keep only the changes with a non-null key and a valid timestamp.

        Wrapping the timestamp in ``explode`` stops the optimizer from pushing down the filter and
        parsing the value twice.
        """
        keyed_rows = rows.where(all_not_null(*self.key))
        parsed = keyed_rows.withColumn(
            "changed_at", F.explode(F.array(parse_timestamp(self.time_column)))
        )
        return parsed.where(F.col("changed_at").isNotNull())


SPECIALITIES = Feed(
    "specialities",
    key=("espcod",),
    attributes=(
        "espcampus",
        "curcod",
        "espdesc",
        "espturno",
        "espduracao",
        "espduracaomaxima",
        "esptipo",
        "espcodmec",
        "espdescexibicao",
        "sgcontcodigoctb",
        "sgcustcodigoctb",
        "espmodalidade",
        "sist_orig",
        "tp_oper",
    ),
)
UNIT_MAPPINGS = Feed(
    "unit_mappings",
    key=("cd_unidade", "cd_especialidade"),
    attributes=("ds_turno", "ds_modalidade", "fl_migrar", "ds_especialidade_mkt"),
    time_column="dt_insr",
)
COURSES = Feed("courses", key=("curcod",), attributes=("corcod",))
COORDINATORS = Feed("coordinators", key=("corcod",), attributes=("cornomechefe",))

ED_COURSES = Feed(
    "ed_courses",
    key=("ecur_cd",),
    attributes=("ecur_nm", "ecur_tp_turno", "tpcs_cd", "tp_oper"),
)
ED_MODULES = Feed("ed_modules", key=("modu_cd",), attributes=("ecur_cd",))
ED_HISTORY = Feed("ed_history", key=("modu_cd", "tpof_cd"), attributes=())
ED_OFFER_TYPES = Feed("ed_offer_types", key=("tpof_cd",), attributes=("tpof_ds",))
ED_COURSE_TYPES = Feed("ed_course_types", key=("tpcs_cd",), attributes=("tpcs_ds",))

SPECIALITY_LOOKUPS = (UNIT_MAPPINGS, COURSES, COORDINATORS)
SPECIALITY_FEEDS = (SPECIALITIES, *SPECIALITY_LOOKUPS)
OFFER_FEEDS = (ED_COURSES, ED_MODULES, ED_HISTORY, ED_OFFER_TYPES, ED_COURSE_TYPES)
FEEDS = (*SPECIALITY_FEEDS, *OFFER_FEEDS)


class CourseFeed(NamedTuple):
    """A source system's course feed, with its course name and shift columns."""

    id: int
    feed: Feed
    name_column: str
    shift_column: str


COURSE_FEEDS = (
    CourseFeed(SPECIALITY_SOURCE_ID, SPECIALITIES, "espdesc", "espturno"),
    CourseFeed(OFFER_SOURCE_ID, ED_COURSES, "ecur_nm", "ecur_tp_turno"),
)

# Join key from specialities to the mapping sheet.
MAPPING_KEY = {"espcampus": "cd_unidade", "espcod": "cd_especialidade"}


def get_feed(name: str) -> Feed:
    """Look up a feed by its table name."""
    for feed in FEEDS:
        if feed.name == name:
            return feed
    raise ValueError(
        f"Unknown feed {name}; choose from {[feed.name for feed in FEEDS]}"
    )
