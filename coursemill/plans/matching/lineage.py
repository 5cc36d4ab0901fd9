"""Course lineage: speciality families and course successor chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null
from coursemill.functions.text import blank_to_null, is_filled
from coursemill.operators.graph import resolve_terminal_nodes, group_by_component
from coursemill.operators.latest import CHANGE_ORDER
from coursemill.operators.lookup import enrich
from coursemill.operators.sequence import KeyOrder, previous_non_null
from coursemill.plans.catalogue import parse_registry_number
from coursemill.sources.feeds import SPECIALITIES
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import materialize


def course_family_components(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Group specialities into families transitively linked by a shared course or registry number.

    Families are the connected components of a graph of courses and registry numbers. Each
    speciality links all of its nodes to one of them, its anchor. This avoids generating pairs of
    specialities, even when a million of them share a course.
    """
    specialities = RawZone(spark, raw).rows(SPECIALITIES).where(all_not_null("espcod"))
    node_ids = F.array(
        F.concat(F.lit("course "), blank_to_null("curcod")),
        F.concat(F.lit("registry "), parse_registry_number().cast("string")),
    )
    versions = specialities.select("espcod", "curcod", "espcodmec").distinct()
    links = materialize(
        versions.select("espcod", F.explode(node_ids).alias("tie")), "links"
    )
    anchors = links.groupBy("espcod").agg(F.min("tie").alias("anchor"))
    edges = enrich(links, anchors, ["espcod"], "inner").select("anchor", "tie")
    return group_by_component(anchors, "espcod", "anchor", edges).select(
        "espcod",
        F.col("group_id").alias("family_id"),
        F.col("group_size").alias("family_size"),
    )


def course_successor_chains(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Resolve each course's successor chain to its terminal course, unless it reaches a cycle.

    A course's successor is the one to which the most specialities moved from it.
    """
    zone = RawZone(spark, raw)
    key_order = KeyOrder.sampled(["espcod"], CHANGE_ORDER, zone.changes(SPECIALITIES))
    assignments = zone.sequenced(SPECIALITIES).where(is_filled("curcod"))
    with_previous_course = key_order.scan_distinct(
        assignments.select("espcod", *CHANGE_ORDER, "curcod"),
        node=previous_non_null("curcod"),
    )
    transitions = with_previous_course.where(F.col("node") != F.col("curcod"))
    successors = (
        transitions.groupBy("node", "curcod")
        .agg(F.count_distinct("espcod").alias("movers"))
        .groupBy("node")
        .agg(F.min(F.struct(-F.col("movers"), "curcod"))["curcod"].alias("successor"))
    )
    return resolve_terminal_nodes(successors).select(
        F.col("node").alias("curcod"),
        "successor",
        F.col("end").alias("final_curcod"),
        F.col("hops").cast("int"),
        F.col("end").isNull().alias("reaches_cycle"),
    )
