"""Deduplicate redelivered changes, however late the original or its duplicates arrive."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursemill import files
from coursemill.functions.times import timestamp_to_date
from coursemill.schema import DATE, LONG, extend
from coursemill.sinks.folders import overwrite_partitions
from coursemill.sources.scan import empty_dataframe, scan


@dataclass(frozen=True)
class DeduplicationStore:
    """Stores a stream's deduplicated changes, partitioned by landing day and micro-batch.

    A duplicate has the same ``change_id`` and ``landed_at`` as the original, so each micro-batch is
    checked only against the stored IDs for its own landing days. Stored IDs never expire, and the
    streaming query is stateless.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return unseen changes. Replaying a micro-batch returns the same rows."""
        seen_ids = self.before(batch_id, near=batch_df).select("change_id")
        new_changes = (
            batch_df.select(*self.schema.names)
            .distinct()
            .join(seen_ids, "change_id", "left_anti")
        )
        partition_columns = {
            "landing_day": timestamp_to_date("landed_at"),
            "batch_id": F.lit(batch_id),
        }
        overwrite_partitions(
            new_changes.withColumns(partition_columns),
            self.path,
            list(partition_columns),
        )
        return self._scan("*", batch_id)

    def before(self, batch_id: int, near: DataFrame, days: int = 0) -> DataFrame:
        """Return earlier micro-batches' changes within ``days`` of the landing days in ``near``."""
        landing_days = (
            near.select(timestamp_to_date("landed_at")).dropna().distinct().collect()
            if batch_id
            else []
        )
        days_to_scan = {
            day + timedelta(offset)
            for (day,) in landing_days
            for offset in range(-days, days + 1)
        }
        return self._scan(f"{{{','.join(map(str, days_to_scan))}}}").where(
            F.col("batch_id") < batch_id
        )

    def read(self) -> DataFrame:
        """Return all deduplicated changes with their ``landing_day`` and ``batch_id``."""
        return self._scan("*")

    def _scan(self, day_glob: str, batch_id: int | str = "*") -> DataFrame:
        partition_glob = f"{self.path}/landing_day={day_glob}/batch_id={batch_id}"
        schema = extend(self.schema, landing_day=DATE, batch_id=LONG)
        if not files.find(self.spark, partition_glob):
            return empty_dataframe(self.spark, schema)
        return scan(self.spark, partition_glob, schema, root=self.path)
