"""Backfill the course dimension from landed batches, using a checkpoint ledger for restarts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators.skew import positioned
from coursemill.operators.stack import union_by_name
from coursemill.plans.dimensions.course import CourseLookups, build_course_changes
from coursemill.plans.loads.batch import publish_course_changes
from coursemill.schema import LONG, TIMESTAMP, build_schema
from coursemill.sinks.table import KeyedTable
from coursemill.sources.feeds import SPECIALITIES, SPECIALITY_LOOKUPS
from coursemill.sources.landing import (
    Batch,
    largest_batch_bytes,
    list_monthly_batches,
    read_batch,
    validate_batch_columns,
)
from coursemill.sources.raw_zone import RawLocation, RawZone

LEDGER_SCHEMA = build_schema(
    id_execucao=LONG,
    rows_read=LONG,
    rows_written=LONG,
    course_count=LONG,
    last_dt_oper=TIMESTAMP,
)


class Backfill:
    """A single backfill run over the monthly batches in a landing folder.

    Each batch is written first and then recorded in the ledger. If a run fails in between, the
    next run overwrites the same folder, so the batch ends up in the target exactly once.
    """

    def __init__(
        self, spark: SparkSession, raw: RawLocation, landing: str, output: str
    ) -> None:
        self.spark = spark
        self.landing = landing
        self.output = output
        self.ledger = KeyedTable(
            spark, f"{output}/ledger", LEDGER_SCHEMA, ["id_execucao"]
        )
        zone = RawZone(spark, raw).verified(*SPECIALITY_LOOKUPS)
        self.lookups = CourseLookups.current_coordinators(zone).stored()

    def pending(self) -> list[Batch]:
        """Return the batches not yet recorded in the ledger, which has one row per month."""
        completed_ids = {
            row.id_execucao
            for row in self.ledger.read().select("id_execucao").collect()
        }
        batches = list_monthly_batches(self.spark, self.landing)
        return [batch for batch in batches if batch.execution_id not in completed_ids]

    @contextmanager
    def prepared_for(self, batches: Sequence[Batch]) -> Iterator[None]:
        """Prepare lookups so batch writes reuse one sample and one shuffle of the mapping sheet."""
        if not batches:
            yield
            return
        paths = (batch.path for batch in batches)
        changes_df = self.spark.read.schema(SPECIALITIES.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        original_lookups = self.lookups
        try:
            with original_lookups.kept_for(
                changes_df, largest_batch_bytes(self.spark, batches)
            ) as shared_lookups:
                self.lookups = shared_lookups
                yield
        finally:
            self.lookups = original_lookups

    def write(self, batch: Batch) -> DataFrame:
        """Publish a batch and return a ledger entry with its load metrics."""
        batch_df = read_batch(self.spark, SPECIALITIES, batch.path)
        dimension_df = build_course_changes(
            SPECIALITIES.timed(positioned(batch_df)), self.lookups
        )
        published = publish_course_changes(
            dimension_df, self.output, batch.execution_id
        )
        read_df = batch_df.select(F.lit(True).alias("read"))
        written_df = published.rows.select(
            F.lit(True).alias("written"), "cd_curso", "dt_oper"
        )
        return union_by_name([read_df, written_df]).agg(
            F.lit(batch.execution_id).alias("id_execucao"),
            F.count("read").alias("rows_read"),
            F.count("written").alias("rows_written"),
            F.count_distinct("cd_curso").alias("course_count"),
            F.max("dt_oper").alias("last_dt_oper"),
        )

    def record(self, entry_df: DataFrame) -> None:
        """Mark a batch as complete by upserting its ledger entry."""
        self.ledger.upsert(entry_df)


def backfill_course_dimension(
    spark: SparkSession, raw: RawLocation, landing: str, output: str
) -> DataFrame:
    """Load the monthly batches missing from the ledger, oldest first, and return the ledger."""
    backfill = Backfill(spark, raw, landing, output)
    pending = backfill.pending()
    validate_batch_columns(spark, SPECIALITIES, *(batch.path for batch in pending))
    with backfill.prepared_for(pending):
        for batch in pending:
            backfill.record(backfill.write(batch))
    return backfill.ledger.read()
