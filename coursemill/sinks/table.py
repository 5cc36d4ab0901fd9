"""A table with one row per key, stored as an append-only sequence of Parquet folders."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursemill import files
from coursemill.operators.conform import conform_to_schema
from coursemill.operators.latest import get_latest_per_key
from coursemill.operators.lookup import enrich
from coursemill.schema import INT, extend
from coursemill.sources.scan import empty_dataframe
from coursemill.workspace import SPLITTABLE_PARQUET_OPTIONS

# Once readers have to merge this many folders, the newest are compacted into one.
MAX_LIVE_FOLDERS = 16

# Maximum number of keys pushed down to the Parquet reader, in IN lists short enough for pushdown.
MAX_PUSHED_KEYS = 500
_KEYS_PER_LIST = 10

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose upserts write only changed rows, with periodic compaction.

    Each write adds a versioned folder that becomes visible once its commit marker exists, so an
    interrupted write leaves the previous contents readable. The latest row per key is chosen by
    ``order``, with ties broken by write version. Writes are therefore idempotent and, with an
    ``order``, can be applied in any sequence. Concurrent writers are not supported.

    A folder is rewritten only once the newer ones together reach its size. An ``indexed`` table
    sorts its large folders by key, enabling data skipping for lookups on the first key column.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    order: Sequence[str] = ()
    indexed: bool = False

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``matching``."""
        return self._merged(self._live_folders(), matching)

    def written(self, matching: DataFrame | None = None) -> DataFrame:
        """Like `read`, but skip deduplication to avoid a shuffle; may include superseded rows."""
        return self._scan(self._live_folders(), matching).drop("_write_no")

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._live_folders())

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert or update rows, at most one per key, and return a scan of just these rows."""
        live_folders = self._live_folders()
        if len(live_folders) >= MAX_LIVE_FOLDERS:
            self._fold(live_folders)
        return self._commit(rows, "changes" if live_folders else "snapshot")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with the given rows, at most one per key, and return a scan of it."""
        return self._commit(rows, "snapshot")

    def compact(self) -> None:
        """Compact all changes into one snapshot that any Parquet reader can use directly."""
        if len(self._live_folders()) > 1:
            self.replace(self.read())

    def obsolete_folders(self) -> list[str]:
        """List the superseded folders that a retention policy can expire."""
        live_folders = self._live_folders()
        older_folders = (
            folder
            for folder in self._all_folders()
            if live_folders and folder < live_folders[-1]
        )
        return [folder for folder in older_folders if folder not in live_folders]

    def _fold(self, live_folders: Sequence[str]) -> None:
        sizes = [files.size(self.spark, folder) for folder in live_folders]
        eligible_indices = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        start = next(eligible_indices, len(live_folders) - 2)
        kind = (
            f"changes-since-{_parse_version_number(live_folders[start])}"
            if start
            else "snapshot"
        )
        self._commit(self._merged(live_folders[start:], None), kind)

    def _merged(self, folders: Sequence[str], matching: DataFrame | None) -> DataFrame:
        rows = self._scan(folders, matching)
        if len(folders) > 1:
            rows = get_latest_per_key(rows, self.keys, [*self.order, "_write_no"])
        return rows.drop("_write_no")

    def _scan(self, folders: Sequence[str], matching: DataFrame | None) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        rows = self.spark.read.schema(extend(self.schema, _write_no=INT)).parquet(
            *folders
        )
        if matching is None:
            return rows
        lookup_keys = matching.dropna().distinct()
        if self.indexed and matching.columns == [self.keys[0]]:
            values = [value for (value,) in lookup_keys.take(MAX_PUSHED_KEYS + 1)]
            if len(values) <= MAX_PUSHED_KEYS:
                offsets = range(0, len(values), _KEYS_PER_LIST)
                predicates = (
                    F.col(self.keys[0]).isin(values[i : i + _KEYS_PER_LIST])
                    for i in offsets
                )
                return rows.where(reduce(operator.or_, predicates, F.lit(False)))
        return enrich(rows, lookup_keys, matching.columns, "left_semi")

    def _commit(self, rows: DataFrame, kind: str) -> DataFrame:
        version = max(map(_parse_version_number, self._all_folders()), default=0) + 1
        folder = f"{self.path}/{version:010d}-{kind}"
        rows = conform_to_schema(rows, self.schema)
        # Snapshots match the table schema exactly. Their _write_no is null and sorts as the oldest.
        if kind != "snapshot":
            rows = rows.withColumn("_write_no", F.lit(version))
        if self.indexed and kind != "changes":
            rows = rows.orderBy(*self.keys)
        rows.write.options(**SPLITTABLE_PARQUET_OPTIONS).parquet(folder)
        files.touch(self.spark, f"{folder}/{_COMMIT_MARKER}")
        return self.spark.read.schema(self.schema).parquet(folder)

    def _all_folders(self) -> list[str]:
        return files.find(self.spark, f"{self.path}/[0-9]*-{{changes*,snapshot}}")

    def _live_folders(self) -> list[str]:
        """List the committed folders that have not been superseded, oldest first."""
        live_folders: list[str] = []
        for marker in files.find(self.spark, f"{self.path}/*/{_COMMIT_MARKER}"):
            folder = marker.rpartition("/")[0]
            if folder.endswith("-snapshot"):
                live_folders = []
            elif start_version := folder.rpartition("/")[2].partition("-since-")[2]:
                live_folders = [
                    path
                    for path in live_folders
                    if _parse_version_number(path) < int(start_version)
                ]
            live_folders.append(folder)
        return live_folders


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition("/")[2].partition("-")[0])


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Save rows as the latest snapshot of a full-refresh table, and return a scan of it."""
    return KeyedTable(rows.sparkSession, path, rows.schema, keys=()).replace(rows)
