"""Access to the raw tables as full change logs, current records or streams."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill import files
from coursemill.functions.columns import all_not_null
from coursemill.functions.times import timestamp_literal
from coursemill.operators.latest import CHANGE_ORDER, get_latest_per_key
from coursemill.operators.stack import add_source_labels, union_by_name
from coursemill.sources.code_maps import CODE_MAPS_SCHEMA, CODE_MAPS_TABLE, CodeMaps
from coursemill.sources.feeds import Feed, is_delete
from coursemill.sources.scan import (
    with_missing_column_defaults,
    fail_on_missing_columns,
    require_columns,
    scan,
)

# A root folder with a `<table>.parquet` file or folder per table, or a mapping of table to path.
RawLocation = str | Mapping[str, str]


@dataclass(frozen=True, eq=False)
class RawZone:
    """Reader for the raw tables at a location, optionally filtered by the ``visible`` predicate.

    If a table has a path in ``batches``, only the files under that path are read.
    """

    spark: SparkSession
    location: RawLocation
    visible: Column | None = None
    batches: Mapping[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        """Return the path to a table's files."""
        if table in self.batches:
            return self.batches[table]
        if isinstance(self.location, Mapping):
            return self.location[table]
        return f"{str(self.location).rstrip('/')}/{table}.parquet"

    def verified(self, *feeds: Feed) -> RawZone:
        """Validate that every file in these feeds has its key and time columns; return the zone."""
        require_columns(
            self.spark, {self.path(feed.name): feed.required for feed in feeds}
        )
        return self

    def where(self, condition: Column) -> RawZone:
        """Return a view of the zone filtered to the changes that match a condition."""
        predicate = condition if self.visible is None else self.visible & condition
        return replace(self, visible=predicate)

    def landed_before(self, cutoff: datetime) -> RawZone:
        """Return a point-in-time view of the changes that landed before ``cutoff``."""
        return self.where(F.col("landed_at") < timestamp_literal(cutoff))

    def landed_since(self, cutoff: datetime) -> RawZone:
        """Return a view of the changes that landed at or after ``cutoff``."""
        return self.where(F.col("landed_at") >= timestamp_literal(cutoff))

    def rows(self, feed: Feed) -> DataFrame:
        """Return the feed's raw rows as delivered."""
        rows = scan(self.spark, self.path(feed.name), feed.schema)
        if self.visible is None:
            return rows
        return feed.timed(rows).where(self.visible).drop("changed_at")

    def changes(self, feed: Feed) -> DataFrame:
        """Return the feed's rows with the parsed ``changed_at`` timestamp."""
        return feed.timed(self.rows(feed))

    def sequenced(self, feed: Feed) -> DataFrame:
        """Return the changes that have a non-null key and a valid timestamp."""
        return feed.sequenced(self.rows(feed))

    def logs(self, *feeds: Feed) -> list[DataFrame]:
        """Return each feed's changes, with ``table_name`` and its first key as ``natural_key``."""
        change_logs = {
            feed.name: self.changes(feed).withColumnRenamed(feed.key[0], "natural_key")
            for feed in feeds
        }
        return add_source_labels(change_logs, "table_name")

    def stacked(self, *feeds: Feed) -> DataFrame:
        """Union the `logs` of several feeds into one DataFrame."""
        return union_by_name(self.logs(*feeds))

    def latest(self, feed: Feed, *columns: str) -> DataFrame:
        """Return the key, event time, change ID and given columns of each key's latest change."""
        keyed_rows = self.changes(feed).where(all_not_null(*feed.key))
        selected_cols = dict.fromkeys([*feed.key, *CHANGE_ORDER, *columns])
        return get_latest_per_key(keyed_rows.select(*selected_cols), feed.key)

    def live(self, feed: Feed, *columns: str) -> DataFrame:
        """Return the key and given columns of the records whose latest change is not a delete."""
        latest = self.latest(feed, "tp_oper", *columns)
        return latest.where(~is_delete()).select(*feed.key, *columns)

    def stream(
        self, feed: Feed, files_per_batch: int | None = None, complete: bool = True
    ) -> DataFrame:
        """Like `changes`, but stream the files as they arrive at the feed's location.

        If ``complete`` is true, a file that is missing a key or time column fails the stream.
        """
        schema = (
            with_missing_column_defaults(feed.schema, feed.required)
            if complete
            else feed.schema
        )
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", "true"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self.path(feed.name)
        if not files.is_directory(self.spark, path):
            # A file stream source requires a folder or glob, so express a single file as a glob.
            parent, separator, filename = path.rpartition("/")
            path = f"{parent}{separator}{{{filename}}}"
        changes = feed.timed(
            fail_on_missing_columns(reader.parquet(path), feed.required)
        )
        return changes if self.visible is None else changes.where(self.visible)

    @property
    def codes(self) -> CodeMaps:
        """The code maps used to standardise raw codes."""
        return CodeMaps(scan(self.spark, self.path(CODE_MAPS_TABLE), CODE_MAPS_SCHEMA))
