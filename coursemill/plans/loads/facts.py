"""Load the second source's history into a fact table with a foreign key to the course dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import first_matching_label
from coursemill.functions.keys import fill_null_key
from coursemill.operators.as_of import interval_join
from coursemill.operators.latest import CHANGE_ORDER
from coursemill.operators.lookup import enrich
from coursemill.operators.skew import JoinSide, find_hot_keys, positioned
from coursemill.plans.dimensions.offer import OFFER_KEY, offer_dim_build
from coursemill.session import run_concurrently
from coursemill.sinks.table import save_table
from coursemill.sources.feeds import ED_HISTORY, ED_MODULES
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import materialize, materialize_all, new_scratch_path


def offer_fact_load(
    spark: SparkSession, raw: RawLocation, output: str | None = None
) -> DataFrame:
    """Write the offer dimension, then write and return one fact row per module enrolment.

    Each fact references the course that the module belonged to at that time. Facts without a
    matching dimension row get the sentinel key, and ``key_status`` records the reason.
    """
    output = output or new_scratch_path(spark, "offer-facts")
    dimension_df, entries_df = run_concurrently(
        spark,
        lambda: offer_dim_build(spark, raw, f"{output}/dimension"),
        lambda: positioned(
            materialize(_join_entries_to_courses(RawZone(spark, raw)), "entries")
        ),
    )
    (hot_keys,) = find_hot_keys(JoinSide(entries_df, OFFER_KEY))
    joined_df = enrich(
        entries_df, dimension_df.select(*OFFER_KEY, "id_curso"), OFFER_KEY, hot=hot_keys
    )
    status_conditions = {
        "no_time": F.col("taken_at").isNull(),
        "no_course": F.col("cd_curso").isNull(),
        "not_in_dimension": F.col("id_curso").isNull(),
        "resolved": F.lit(True),
    }
    facts_df = joined_df.select(
        "change_id",
        fill_null_key("id_curso").alias("id_curso"),
        *OFFER_KEY,
        "modu_cd",
        "taken_at",
        first_matching_label(status_conditions).alias("key_status"),
    )
    return save_table(facts_df, f"{output}/facts")


def _join_entries_to_courses(zone: RawZone) -> DataFrame:
    history_df, modules_df = materialize_all(
        history=zone.changes(ED_HISTORY).select(*ED_HISTORY.key, *CHANGE_ORDER),
        modules=zone.sequenced(ED_MODULES).select("modu_cd", "ecur_cd", *CHANGE_ORDER),
    )
    joined_df = interval_join(
        history_df, modules_df, "modu_cd", "changed_at", ["ecur_cd"], ["change_id"]
    )
    column_map = {
        "ecur_cd": "cd_curso",
        "tpof_cd": "cd_tipo_oferta",
        "changed_at": "taken_at",
    }
    return joined_df.withColumnsRenamed(column_map)
