"""Load landed batches of speciality changes into the course dimension, and validate each load.

Under the output path, ``dimension`` holds the data and ``validation`` holds the reports, both
partitioned by execution.
"""

from __future__ import annotations

import logging
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators.lookup import fits_broadcast
from coursemill.operators.profile import (
    DataSet,
    observe_profile_metrics,
    profile_datasets,
)
from coursemill.operators.skew import positioned
from coursemill.plans.dimensions.course import (
    BATCH_TARGET_SCHEMA,
    CourseLookups,
    build_course_changes,
)
from coursemill.session import run_concurrently
from coursemill.sinks.folders import PublishedFolder, publish_folder
from coursemill.sources.feeds import (
    SPECIALITIES,
    SPECIALITY_FEEDS,
    SPECIALITY_LOOKUPS,
    SPECIALITY_SOURCE_ID,
    UNIT_MAPPINGS,
)
from coursemill.sources.landing import (
    Batch,
    write_landing_batches,
    largest_batch_bytes,
    read_batch,
    validate_batch_columns,
)
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.sources.scan import scan
from coursemill.workspace import materialize, new_scratch_path

JOB_NAME = "load_course_batch"

logger = logging.getLogger(__name__)


def publish_course_changes(
    rows: DataFrame, output: str, execution_id: int
) -> PublishedFolder:
    """Publish dimension rows to an execution's partition, overwriting any earlier attempt."""
    partition_spec = {
        "id_sistema_origem": SPECIALITY_SOURCE_ID,
        "id_execucao": execution_id,
    }
    published = publish_folder(rows, f"{output}/dimension", **partition_spec)
    logger.info("Execution %s is published at %s", execution_id, published.path)
    return published


def read_course_dimension(spark: SparkSession, output: str) -> DataFrame:
    """Read the dimension rows of all executions published under ``output``."""
    return scan(spark, f"{output}/dimension", BATCH_TARGET_SCHEMA, may_be_absent=True)


@dataclass(frozen=True)
class BatchLoader:
    """Loads batches into one output path, reusing the same lookups and mapping profile."""

    spark: SparkSession
    output: str
    lookups: CourseLookups
    mapping_profile: DataFrame

    @classmethod
    def of(cls, zone: RawZone, output: str, changes: DataFrame) -> BatchLoader:
        """Create a loader for batches of ``changes``, using the zone's current lookup data."""
        feed = UNIT_MAPPINGS
        mapping_dataset = DataSet(
            feed.name, zone.path(feed.name), zone.rows(feed), feed.key
        )
        lookups = CourseLookups.current_coordinators(zone, changes)
        return cls(zone.spark, output, lookups, profile_datasets(mapping_dataset))

    def stored(self) -> BatchLoader:
        """Return a copy with the lookups and profile materialized for reuse across batches."""
        materialize_profile = partial(
            materialize, self.mapping_profile, "mapping-profile"
        )
        lookups, mapping_profile = run_concurrently(
            self.spark, self.lookups.stored, materialize_profile
        )
        return replace(self, lookups=lookups, mapping_profile=mapping_profile)

    def load(self, batch: Batch) -> DataFrame:
        """Publish a batch, then write and return a validation report on its inputs and output."""
        batch_df = read_batch(self.spark, SPECIALITIES, batch.path)
        dimension_df, metrics = observe_profile_metrics(
            build_course_changes(SPECIALITIES.timed(positioned(batch_df)), self.lookups)
        )
        published = publish_course_changes(
            dimension_df, self.output, batch.execution_id
        )
        profile_df = profile_datasets(
            DataSet(SPECIALITIES.name, batch.path, batch_df, SPECIALITIES.key),
            DataSet("result", published.path, published.rows, ["id_curso"], metrics),
        )
        report_df = profile_df.union(self.mapping_profile).withColumn(
            "job", F.lit(JOB_NAME)
        )
        report_path = f"{self.output}/validation"
        return publish_folder(
            report_df, report_path, id_execucao=batch.execution_id
        ).rows


def load_course_batch(
    spark: SparkSession,
    raw: RawLocation,
    batch_path: str,
    execution_id: int,
    output: str,
) -> DataFrame:
    """Load a batch of speciality files into the dimension and return the validation report.

    Other executions are left unchanged. The batch, the mapping sheet and the output are
    validated after the write, and validation findings never trigger a rollback.
    """
    validate_batch_columns(spark, SPECIALITIES, batch_path)
    zone = RawZone(spark, raw).verified(*SPECIALITY_LOOKUPS)
    loader = BatchLoader.of(zone, output, read_batch(spark, SPECIALITIES, batch_path))
    return loader.load(Batch(execution_id, batch_path))


def course_dim_batch_build(
    spark: SparkSession, raw: RawLocation, output: str | None = None
) -> DataFrame:
    """Split the speciality feed into monthly batches, load them, and return the dimension.

    Batches write to separate partitions, so they load concurrently and share precomputed lookups.
    """
    output = output or new_scratch_path(spark, "course-batches")
    zone = RawZone(spark, raw).verified(*SPECIALITY_FEEDS)
    batches, loader = run_concurrently(
        spark,
        lambda: write_landing_batches(
            zone.rows(SPECIALITIES), new_scratch_path(spark, "landing")
        ),
        lambda: BatchLoader.of(zone, output, zone.rows(SPECIALITIES)).stored(),
    )
    if fits_broadcast(loader.lookups.mappings):
        lookups_context = nullcontext(loader.lookups)
    else:
        max_batch_bytes = largest_batch_bytes(spark, batches)
        lookups_context = loader.lookups.kept_for(
            zone.rows(SPECIALITIES), max_batch_bytes
        )
    with lookups_context as lookups:
        load_batch = replace(loader, lookups=lookups).load
        run_concurrently(spark, *(partial(load_batch, batch) for batch in batches))
    return read_course_dimension(spark, output)


def batch_validation_report(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    execution_id: int = 0,
) -> DataFrame:
    """Load the whole speciality feed as one batch, and return the load's validation report."""
    output = output or new_scratch_path(spark, "validated-load")
    feed_path = RawZone(spark, raw).path(SPECIALITIES.name)
    report_df = load_course_batch(spark, raw, feed_path, execution_id, output)
    return report_df.drop("path", "job", "id_execucao")
