"""Graph algorithms whose iteration count is logarithmic in the size of the graph.

Each iteration is materialized to a scratch table, so losing an executor repeats at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators.lookup import enrich
from coursemill.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of an undirected, two-column edge list with its ``component`` label.

    The label is one of the component's nodes. Every iteration contracts each node into a neighbour
    chosen by hash, which shrinks any graph by a constant factor, including long paths (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). Neighbours are aggregated
    without being collected into lists, so high-degree nodes need no special handling.
    """
    contractions = []
    edges = _canonicalize_edges(edges.toDF("a", "b"))
    while not edges.isEmpty():
        contraction = materialize(
            _choose_leaders(edges, seed=len(contractions)), "leaders"
        )
        contractions.append(contraction)
        edges = _canonicalize_edges(
            _relabel(_relabel(edges, "a", contraction), "b", contraction)
        )
    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", labels)
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.where(F.col("a") != F.col("b")).distinct(), "edges")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node in its neighbourhood, then to that node's leader."""
    hashed = (
        F.struct(F.xxhash64(F.lit(seed), column), F.col(column).alias("node"))
        for column in "ab"
    )
    endpoint = F.explode(F.array("a", "b"))
    candidates = edges.select(endpoint.alias("node"), F.least(*hashed).alias("best"))
    leaders = candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))
    return _relabel(leaders, "component", leaders)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in a column with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select("node", F.col("component").alias("_label"))
    labelled = enrich(df, lookup, {column: "node"})
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def group_by_component(
    df: DataFrame, member_column: str, node_column: str, edges: DataFrame
) -> DataFrame:
    """Group members by their node's connected component; one with a null node is its own group.

    Adds ``group_id`` (the group's minimum ``member_column`` value) and ``group_size``.
    """
    labelled = df.withColumn("_component", F.col(node_column))
    labelled = materialize(
        _relabel(labelled, "_component", connected_components(edges)), "members"
    )
    groups = labelled.groupBy("_component").agg(
        F.min(member_column).alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = enrich(labelled, groups, ["_component"]).drop("_component")
    return grouped.withColumn("group_id", F.coalesce("group_id", member_column)).fillna(
        {"group_size": 1}
    )


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow ``(node, successor)`` edges, one per node, to a terminal node with no successor.

    Adds the terminal node as ``end`` and the distance to it as ``hops``; both are null if the chain
    enters a cycle. Every iteration doubles the distance covered. Once an iteration resolves no
    chain, none of the remaining chains has a terminal node.
    """
    edges = materialize(edges, "steps")
    flagged_edges = enrich(
        edges, edges.selectExpr("node", "true AS open"), {"successor": "node"}
    )
    initial_chains = flagged_edges.withColumns(
        {"end": F.col("successor"), "hops": F.lit(1).cast("bigint")}
    )
    chains = materialize(initial_chains.fillna({"open": False}), "chains")
    previous_open_count = None
    open_count = chains.where("open").count()
    while open_count not in (0, previous_open_count):
        chains = materialize(_apply_pointer_jumping(chains), "chains")
        previous_open_count = open_count
        open_count = chains.where("open").count()
    resolved_columns = {
        name: F.when(~F.col("open"), F.col(name)) for name in ("end", "hops")
    }
    return chains.withColumns(resolved_columns).drop("open")


def _apply_pointer_jumping(chains: DataFrame) -> DataFrame:
    jump_targets = chains.select(
        "node", F.struct("end", "hops", "open").alias("onward")
    )
    extended_chains = enrich(
        chains.where("open"), jump_targets, {"end": "node"}, "inner"
    ).select(
        "node",
        "successor",
        "onward.open",
        "onward.end",
        (F.col("hops") + F.col("onward.hops")).alias("hops"),
    )
    return chains.where(~F.col("open")).unionByName(extended_chains)
