"""Ingest the second source's history feed and derive offers from it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null
from coursemill.operators.lookup import enrich
from coursemill.operators.stack import union_by_name
from coursemill.schema import LONG, STRING, TIMESTAMP, build_schema
from coursemill.session import run_concurrently
from coursemill.sinks.table import KeyedTable
from coursemill.sources.feeds import ED_HISTORY, ED_MODULES
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.streaming.deliveries import DeduplicationStore
from coursemill.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from coursemill.workspace import new_scratch_path

DISCOVERED_OFFERS_SCHEMA = build_schema(
    ecur_cd=STRING, tpof_cd=STRING, known_since=TIMESTAMP, module_count=LONG
)

_HISTORY_SCHEMA = build_schema(
    change_id=LONG,
    modu_cd=STRING,
    tpof_cd=STRING,
    changed_at=TIMESTAMP,
    landed_at=TIMESTAMP,
)


def stream_deduplicate_changes(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate the history feed, store each change exactly once, and return the target table."""
    output = output or new_scratch_path(spark, "history-stream")
    history_store = DeduplicationStore(spark, f"{output}/history", _HISTORY_SCHEMA)
    changes = (
        RawZone(spark, raw)
        .stream(ED_HISTORY, pace.files_per_batch)
        .select(*_HISTORY_SCHEMA.names)
    )
    run_stream(
        spark, changes.writeStream.foreachBatch(history_store.admit), output, pace
    )
    return history_store.read().drop("landed_at", "batch_id")


class OfferDiscovery:
    """Maintains the offers table and each module's first-seen time per course and per offer type.

    Each first-seen table is sorted by its first key column, which is its lookup key.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        def build_first_seen_table(name: str, *keys: str) -> KeyedTable:
            schema = build_schema(
                **dict.fromkeys(keys, STRING), seen_at=TIMESTAMP, earliness=LONG
            )
            return KeyedTable(
                spark, f"{path}/{name}", schema, keys, ["earliness"], indexed=True
            )

        self.courses_of_module = build_first_seen_table(
            "courses_of_module", "modu_cd", "ecur_cd"
        )
        self.types_of_module = build_first_seen_table(
            "types_of_module", "modu_cd", "tpof_cd"
        )
        self.modules_of_course = build_first_seen_table(
            "modules_of_course", "ecur_cd", "modu_cd"
        )
        self.offers = KeyedTable(
            spark, f"{path}/offers", DISCOVERED_OFFERS_SCHEMA, ["ecur_cd", "tpof_cd"]
        )

    def apply(self, changes: DataFrame) -> None:
        """Upsert first-seen times and recompute offers for courses with a module in ``changes``."""
        tables = (self.courses_of_module, self.types_of_module, self.modules_of_course)
        tasks = (partial(self._store, table, changes) for table in tables)
        modules, offer_types = self._reached(
            union_by_name(run_concurrently(self.offers.spark, *tasks))
        )
        offer_types = offer_types.selectExpr(
            "modu_cd", "tpof_cd", "seen_at AS taken_at"
        )
        module_offers = enrich(modules, offer_types, ["modu_cd"], "inner")
        offers = module_offers.groupBy("ecur_cd", "tpof_cd").agg(
            F.min(F.greatest("seen_at", "taken_at")).alias("known_since"),
            F.count("*").alias("module_count"),
        )
        self.offers.upsert(offers)

    @staticmethod
    def _store(table: KeyedTable, changes: DataFrame) -> DataFrame:
        keyed_changes = changes.where(all_not_null(*table.keys))
        first_seen = keyed_changes.groupBy(*table.keys).agg(
            F.min("landed_at").alias("seen_at")
        )
        return table.upsert(
            first_seen.withColumn("earliness", -F.unix_micros("seen_at"))
        )

    def _reached(self, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all modules of the affected courses, and the offer types of those modules."""
        if not self.offers.exists():
            return self.modules_of_course.read(), self.types_of_module.read()
        affected_courses = self.courses_of_module.written(
            matching=updates.select("modu_cd")
        )
        modules = self.modules_of_course.read(
            matching=affected_courses.select("ecur_cd")
        )
        return modules, self.types_of_module.read(matching=modules.select("modu_cd"))


def stream_offer_discovery(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Derive (course, offer type) pairs from module and history changes, and return them.

    Matching rows may land years apart, so a stream-stream join would need unbounded state. Instead,
    each side's first-seen times are stored in a table, and each micro-batch recomputes the offers
    of the courses whose modules it references.
    """
    output = output or new_scratch_path(spark, "offer-stream")
    zone = RawZone(spark, raw)
    discovery = OfferDiscovery(spark, output)
    changes = union_by_name(
        zone.stream(feed, pace.files_per_batch).select(
            "modu_cd", key_column, "landed_at"
        )
        for feed, key_column in ((ED_MODULES, "ecur_cd"), (ED_HISTORY, "tpof_cd"))
    )
    writer = changes.writeStream.foreachBatch(
        lambda batch_df, _: discovery.apply(batch_df)
    )
    run_stream(spark, writer, output, pace)
    return discovery.offers.read()
