"""Build any entity from its definition: read, join, transform, write, validate.

Under the output directory, ``dimension`` holds the rows partitioned by source, run date and
execution, and ``validation`` holds the reports partitioned by source and execution.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursemill.functions.codes import map_code
from coursemill.functions.columns import ColumnLike, as_column
from coursemill.functions.keys import surrogate_key
from coursemill.functions.times import to_utc, timestamp_literal
from coursemill.operators.conform import conform_to_schema
from coursemill.operators.latest import get_latest_per_key
from coursemill.operators.lookup import enrich, require_unique_keys
from coursemill.operators.profile import (
    DataSet,
    observe_profile_metrics,
    profile_datasets,
)
from coursemill.schema import LONG, TIMESTAMP, extend
from coursemill.sinks.folders import publish_folder
from coursemill.sources.feeds import Feed
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.sources.scan import scan

logger = logging.getLogger(__name__)


class InputTable(NamedTuple):
    """An input table that is not a change feed, with its expected primary key."""

    name: str
    schema: StructType
    key: Sequence[str]


def _read_input_table(zone: RawZone, table: InputTable | Feed) -> DataFrame:
    return scan(zone.spark, zone.path(table.name), table.schema)


@dataclass(frozen=True)
class Lookup:
    """A many-to-one join that adds the ``take`` columns of an input table.

    ``on`` maps left-side columns to the input's join keys. With ``latest_by``, the input is
    deduplicated to the latest row per key in that order; otherwise a duplicate key is an error.
    """

    input: InputTable | Feed
    on: Mapping[str, str]
    take: Sequence[str]
    latest_by: Sequence[str] = ()
    how: str = "left"

    def apply(self, df: DataFrame, zone: RawZone) -> DataFrame:
        """Enrich ``df`` with columns from the input table."""
        lookup_df = _read_input_table(zone, self.input)
        keys = list(self.on.values())
        if self.latest_by:
            required_cols = dict.fromkeys([*keys, *self.take, *self.latest_by])
            lookup_df = get_latest_per_key(
                lookup_df.select(*required_cols), keys, self.latest_by
            )
        else:
            lookup_df = require_unique_keys(lookup_df, keys, self.input.name)
        return enrich(df, lookup_df.select(*keys, *self.take), self.on, self.how)


def make_lookup_join(
    base: InputTable | Feed, *lookups: Lookup
) -> Callable[[RawZone], DataFrame]:
    """Return a function that joins the base table to each lookup in order, without fan-out."""

    def join(zone: RawZone) -> DataFrame:
        df = _read_input_table(zone, base)
        for lookup in lookups:
            df = lookup.apply(df, zone)
        return df

    return join


@dataclass(frozen=True)
class CodeMap:
    """A column and its dictionary: a ``code_maps`` name or an inline mapping (see `map_code`)."""

    column: str
    dictionary: str | Mapping[str | None, str]

    def apply(self, df: DataFrame, output_col: str, zone: RawZone) -> DataFrame:
        """Add the standardised code as ``output_col``; unmapped codes become null."""
        if isinstance(self.dictionary, str):
            return zone.codes.translate(df, self.column, self.dictionary, output_col)
        return df.withColumn(output_col, map_code(self.column, self.dictionary))


@dataclass(frozen=True, kw_only=True)
class EntityDefinition:
    """Declarative specification of an entity's inputs, transformations and target schema.

    The first of the ``inputs`` is the one loaded in batches. Steps are applied in field order, and
    each can use columns from earlier steps. ``keys`` maps each surrogate key, starting with the
    entity's own, to the columns that ``key_rule`` derives it from.
    """

    source_id: int
    inputs: Sequence[InputTable | Feed]
    join: Callable[[RawZone], DataFrame]
    columns: Mapping[str, ColumnLike] = field(default_factory=dict)
    code_maps: Mapping[str, CodeMap] = field(default_factory=dict)
    keys: Mapping[str, Sequence[str]]
    key_rule: Callable[..., Column] = surrogate_key
    target: StructType

    def rows(self, zone: RawZone) -> DataFrame:
        """Build the entity's rows, conformed to the target schema."""
        derived_cols = {name: as_column(value) for name, value in self.columns.items()}
        df = self.join(zone).withColumns(
            {"id_sistema_origem": F.lit(self.source_id), **derived_cols}
        )
        for name, code_map in self.code_maps.items():
            df = code_map.apply(df, name, zone)
        keys = {
            name: self.key_rule(self.source_id, *cols)
            for name, cols in self.keys.items()
        }
        return conform_to_schema(df.withColumns(keys), self.target)


class EntityRun(NamedTuple):
    """The output of one execution: its rows in the target schema and the validation report."""

    rows: DataFrame
    validation: DataFrame


def build_entity(
    spark: SparkSession,
    raw: RawLocation,
    definition: EntityDefinition,
    output: str,
    execution_id: int,
    batch_path: str | None = None,
    run_time: datetime | None = None,
) -> EntityRun:
    """Build and publish an entity as one execution, then validate its inputs and output.

    With a ``batch_path``, the first input is read only from files under that path. Every row stores
    ``run_time`` (default: now) as ``dt_atlz``. Rerunning an execution on the same run date
    overwrites only its own partition. Validation findings never roll back the write.
    """
    run_time = to_utc(run_time or datetime.now(UTC))
    batches = {definition.inputs[0].name: batch_path} if batch_path else {}
    feeds = (table for table in definition.inputs if isinstance(table, Feed))
    zone = RawZone(spark, raw, batches=batches).verified(*feeds)
    df, metrics = observe_profile_metrics(definition.rows(zone))
    published = publish_folder(
        df.withColumn("dt_atlz", timestamp_literal(run_time)),
        f"{output}/dimension",
        id_sistema_origem=definition.source_id,
        year=run_time.year,
        month=run_time.month,
        day=run_time.day,
        id_execucao=execution_id,
    )
    logger.info("Execution %s is published at %s", execution_id, published.path)
    df = published.rows.select(*definition.target.names)
    input_datasets = (
        DataSet(
            table.name, zone.path(table.name), _read_input_table(zone, table), table.key
        )
        for table in definition.inputs
    )
    report = profile_datasets(
        *input_datasets,
        DataSet("result", published.path, df, list(definition.keys)[:1], metrics),
    )
    partition = {"id_sistema_origem": definition.source_id, "id_execucao": execution_id}
    return EntityRun(
        df, publish_folder(report, f"{output}/validation", **partition).rows
    )


def read_entity(
    spark: SparkSession, output: str, target_schema: StructType
) -> DataFrame:
    """Read the rows of all executions under ``output``, with ``id_execucao`` and ``dt_atlz``."""
    schema = extend(target_schema, id_execucao=LONG, dt_atlz=TIMESTAMP)
    return scan(spark, f"{output}/dimension", schema, may_be_absent=True)
