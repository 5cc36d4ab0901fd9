"""Check that each new speciality has a matching unit mapping within the time bounds."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null
from coursemill.functions.times import elapsed_interval
from coursemill.operators.lookup import enrich
from coursemill.operators.skew import POSITION_COLUMN, JoinSide, find_hot_keys
from coursemill.operators.stack import union_by_name, union_with_labels
from coursemill.schema import LONG, STRING, TIMESTAMP, build_schema
from coursemill.session import run_concurrently
from coursemill.sinks.folders import publish_folder
from coursemill.sources.feeds import INSERT, MAPPING_KEY, SPECIALITIES, UNIT_MAPPINGS
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.sources.scan import scan
from coursemill.streaming.deliveries import DeduplicationStore
from coursemill.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from coursemill.workspace import new_scratch_path

# How long before and after an insert its mapping row may land.
MAX_MAPPING_LEAD = timedelta(hours=6)
MAX_MAPPING_LAG = timedelta(hours=48)
_MAX_DAYS_APART = ceil(max(MAX_MAPPING_LEAD, MAX_MAPPING_LAG) / timedelta(days=1))

PAIRINGS_SCHEMA = build_schema(
    change_id=LONG,
    mapping_change_id=LONG,
    espcod=STRING,
    espcampus=STRING,
    ds_especialidade_mkt=STRING,
)
_INSERTS_SCHEMA = build_schema(
    change_id=LONG, espcampus=STRING, espcod=STRING, landed_at=TIMESTAMP
)
_MAPPINGS_SCHEMA = build_schema(
    change_id=LONG,
    cd_unidade=STRING,
    cd_especialidade=STRING,
    ds_especialidade_mkt=STRING,
    landed_at=TIMESTAMP,
)


def stream_mapping_join(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Left join speciality inserts to the mapping rows that land within the time bounds.

    A stream-stream join would need a watermark and would drop late files. Instead, both sides are
    stored partitioned by landing day, and each micro-batch appends its new matches. An insert is
    returned as unmatched until it has a match, so the result is always complete.
    """
    output = output or new_scratch_path(spark, "mapping-stream")
    zone = RawZone(spark, raw)
    insert_store = DeduplicationStore(spark, f"{output}/inserts", _INSERTS_SCHEMA)
    mapping_store = DeduplicationStore(spark, f"{output}/mappings", _MAPPINGS_SCHEMA)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_inserts, new_mappings = run_concurrently(
            spark,
            partial(insert_store.admit, batch_df.where("side = 'insert'"), batch_id),
            partial(mapping_store.admit, batch_df.where("side = 'mapping'"), batch_id),
        )
        old_inserts = insert_store.before(batch_id, new_mappings, _MAX_DAYS_APART)
        candidate_mappings = union_by_name(
            [new_mappings, mapping_store.before(batch_id, new_inserts, _MAX_DAYS_APART)]
        )
        matches = union_by_name(
            [
                join_within_time_bounds(new_inserts, candidate_mappings),
                join_within_time_bounds(old_inserts, new_mappings),
            ]
        )
        publish_folder(matches, f"{output}/pairs", batch_id=batch_id)

    specialities = zone.stream(SPECIALITIES, pace.files_per_batch)
    unit_mappings = zone.stream(UNIT_MAPPINGS, pace.files_per_batch)
    streams = {
        "insert": specialities.where(F.col("tp_oper") == INSERT).select(
            *_INSERTS_SCHEMA.names
        ),
        "mapping": unit_mappings.where(all_not_null(*UNIT_MAPPINGS.key)).select(
            *_MAPPINGS_SCHEMA.names
        ),
    }
    run_stream(
        spark,
        union_with_labels(streams, "side").writeStream.foreachBatch(join_batch),
        output,
        pace,
    )
    matches = scan(spark, f"{output}/pairs", PAIRINGS_SCHEMA, may_be_absent=True)
    unmatched_inserts = insert_store.read().join(
        matches.select("change_id").distinct(), "change_id", "left_anti"
    )
    return union_by_name([matches, unmatched_inserts]).select(*PAIRINGS_SCHEMA.names)


def join_within_time_bounds(inserts: DataFrame, mappings: DataFrame) -> DataFrame:
    """Join deduplicated inserts and mappings within the time bounds.

    The join key includes a time bucket, so only rows that landed close together are compared. Hot
    keys are salted by a hash of ``change_id``, on either side of the join.
    """
    time_buckets = F.explode(
        F.sequence(_time_bucket(-MAX_MAPPING_LEAD), _time_bucket(MAX_MAPPING_LAG))
    ).alias("slot")
    position = F.hash("change_id").alias(POSITION_COLUMN)
    bucketed_inserts = inserts.select(*_INSERTS_SCHEMA.names, time_buckets, position)
    bucketed_mappings = mappings.select(
        *_MAPPINGS_SCHEMA.names, _time_bucket().alias("slot"), position
    ).withColumnsRenamed({"change_id": "mapping_change_id", "landed_at": "mapped_at"})
    join_keys = {**MAPPING_KEY, "slot": "slot"}
    hot_keys = find_hot_keys(
        JoinSide(bucketed_inserts, list(join_keys)),
        JoinSide(bucketed_mappings, list(join_keys.values())),
    )
    within_bounds = elapsed_interval("landed_at", "mapped_at").between(
        -MAX_MAPPING_LEAD, MAX_MAPPING_LAG
    )
    return (
        enrich(bucketed_inserts, bucketed_mappings, join_keys, "inner", *hot_keys)
        .where(within_bounds)
        .select(*PAIRINGS_SCHEMA.names)
    )


def _time_bucket(offset: timedelta = timedelta()) -> Column:
    seconds = F.unix_seconds("landed_at") + offset.total_seconds()
    return F.floor(seconds / (MAX_MAPPING_LEAD + MAX_MAPPING_LAG).total_seconds())
