"""Incrementally update the course-to-coordinator lookup as either feed changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null
from coursemill.operators.latest import CHANGE_ORDER, get_latest_per_key
from coursemill.operators.lookup import enrich
from coursemill.operators.stack import union_by_name, union_with_labels
from coursemill.schema import STRING, TIMESTAMP, build_schema, extend, drop_fields
from coursemill.session import run_concurrently
from coursemill.sinks.table import KeyedTable
from coursemill.sources.feeds import COORDINATORS, COURSES, Feed
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from coursemill.workspace import new_scratch_path

COORDINATOR_LOOKUP_SCHEMA = build_schema(
    curcod=STRING, corcod=STRING, cornomechefe=STRING, dt_oper=TIMESTAMP
)

# Every course ever assigned to a coordinator, used to find the courses affected by a rename.
_COORDINATOR_COURSES_SCHEMA = build_schema(corcod=STRING, curcod=STRING)


class CoordinatorLookup:
    """Maintains the lookup table and the latest record for each course and coordinator."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        def build_latest_table(feed: Feed) -> KeyedTable:
            schema = extend(
                drop_fields(feed.schema, feed.time_column, "landed_at"),
                changed_at=TIMESTAMP,
            )
            table_path = f"{path}/{feed.name}"
            return KeyedTable(
                spark, table_path, schema, feed.key, CHANGE_ORDER, indexed=True
            )

        self.records = {
            feed: build_latest_table(feed) for feed in (COURSES, COORDINATORS)
        }
        self.ever_led = KeyedTable(
            spark,
            f"{path}/led",
            _COORDINATOR_COURSES_SCHEMA,
            _COORDINATOR_COURSES_SCHEMA.names,
            indexed=True,
        )
        self.entries = KeyedTable(
            spark, f"{path}/lookup", COORDINATOR_LOOKUP_SCHEMA, ["curcod"]
        )

    def apply(self, changes: DataFrame) -> None:
        """Upsert changes from both feeds and refresh the lookup entries of affected courses."""
        tasks = (partial(self._store, feed, changes) for feed in self.records)
        course_updates, coordinator_updates = run_concurrently(
            self.entries.spark, *tasks
        )
        self.ever_led.upsert(course_updates.where(all_not_null("corcod")))
        courses, coordinators = self._reached(course_updates, coordinator_updates)
        coordinators = coordinators.select(
            "corcod", "cornomechefe", F.col("changed_at").alias("named_at")
        )
        entries = enrich(courses, coordinators, ["corcod"])
        self.entries.upsert(
            entries.withColumn("dt_oper", F.greatest("changed_at", "named_at"))
        )

    def _store(self, feed: Feed, changes: DataFrame) -> DataFrame:
        feed_changes = changes.where(
            (F.col("feed") == feed.name) & all_not_null(*feed.key)
        )
        return self.records[feed].upsert(get_latest_per_key(feed_changes, feed.key))

    def _reached(
        self, course_updates: DataFrame, coordinator_updates: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the current records of the affected courses and their coordinators."""
        courses = self.records[COURSES]
        coordinators = self.records[COORDINATORS]
        if not self.entries.exists():
            return courses.read(), coordinators.read()
        assignments = self.ever_led.written(
            matching=coordinator_updates.select("corcod")
        )
        affected_courses = courses.read(
            matching=union_by_name([course_updates, assignments]).select("curcod")
        )
        return affected_courses, coordinators.read(
            matching=affected_courses.select("corcod")
        )


def stream_coordinator_lookup(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the course-to-coordinator lookup from both feeds and return it.

    Each micro-batch refreshes the changed courses and all courses of the changed coordinators, so
    a rename propagates to every affected course regardless of which feed arrives first.
    """
    output = output or new_scratch_path(spark, "lookup-stream")
    zone = RawZone(spark, raw)
    lookup = CoordinatorLookup(spark, output)
    streams = {
        feed.name: zone.stream(feed, pace.files_per_batch) for feed in lookup.records
    }
    changes = union_with_labels(streams, "feed")
    writer = changes.writeStream.foreachBatch(
        lambda batch_df, _: lookup.apply(batch_df)
    )
    run_stream(spark, writer, output, pace)
    return lookup.entries.read()
