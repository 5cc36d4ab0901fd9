"""Mix corpus sources to target weights, with a cap on the number of epochs per source.

Capped water-filling assigns each source a target size. Every document is copied once per full
epoch, and the fractional epoch is sampled in a seeded order until the target is met. The mixing
plan has one row per source and is never collected, so it scales to one source per website.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.llm.frames import (
    checkpoint_to_scratch,
    deterministic_uniform,
    with_key_summary,
)

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_PLACE_BITS = 33


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    num_words = F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(num_words, F.lit(0)).cast("long")


def assign_cyclic_weights(sources: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to one column's distinct values, by code point with nulls last."""
    sorted_sources = (
        sources.toDF("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    indexed_sources = checkpoint_to_scratch(
        sorted_sources.withColumn("number", F.monotonically_increasing_id()), "sources"
    )
    indexed_sources = indexed_sources.withColumn(
        "part", F.shiftright("number", _PLACE_BITS)
    )
    # One row per partition of the sorted sources.
    partition_counts = indexed_sources.groupBy("part").count()
    partition_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    rank = F.col("before") + F.col("number") % (1 << _PLACE_BITS)
    weight = F.get(
        F.lit([float(value) for value in pattern]), (rank % len(pattern)).cast("int")
    )
    sources_with_offsets = indexed_sources.join(
        F.broadcast(partition_counts.withColumn("before", partition_offset)), "part"
    )
    return sources_with_offsets.select("source", weight.alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    into: str = "mix",
) -> DataFrame:
    """Compute each document's number of copies, given ``weights`` (``source``, ``weight``).

    The budget, ``budget_share`` times the total size, is split across sources by weight. Each
    target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by
    weight to the other sources, up to their caps. A source's sampled size is within half a document
    of its target.

    Adds or replaces the column ``into``: a struct of ``source_size``, ``target`` and ``copies``.

    A null or negative size counts as 0. Null is treated as a regular source. A source without a
    positive weight or size gets target 0 and no copies; duplicate weights are summed. Rows in a
    source that share an id, including null, are sampled together as one document. Empty input gives
    empty output.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget must not be negative, and the epochs must be positive"
        )
    source = F.col(source_column)
    doc_id = F.col(id_column)
    draw = deterministic_uniform(seed, doc_id)
    size = F.greatest(size.cast("long"), F.lit(0))
    draws = documents.select(
        source.alias("key"), draw.alias("draw"), size.alias("size")
    )
    draws = checkpoint_to_scratch(draws, "draws")
    source_stats = checkpoint_to_scratch(
        _aggregate_source_stats(draws, weights), "source-sizes"
    )
    targets = _water_fill(source_stats, budget_share, max_epochs)
    mixing_plan = checkpoint_to_scratch(
        _left_join_null_safe(targets, _compute_sampling_thresholds(draws, targets)),
        "mixing-plan",
    )

    def build_mix_column(source_plan: Column) -> dict[str, Column]:
        extra_copy = F.when(draw <= source_plan["last_draw"], 1).otherwise(0)
        copies = (F.floor(source_plan["epochs"]) + extra_copy).alias("copies")
        source_fields = (
            source_plan[name].alias(name) for name in ("source_size", "target")
        )
        return {into: F.struct(*source_fields, copies)}

    return with_key_summary(documents, source, mixing_plan, build_mix_column, doc_id)


def build_mixed_dataset(
    documents: DataFrame, weights: DataFrame, size: Column, **options: float | str
) -> DataFrame:
    """Return one row per copy assigned by `mix_sources`, adding or replacing ``epoch`` (1-based)."""
    copies = F.col("epoch.copies")
    sampled_documents = mix_sources(
        documents, weights, size, into="epoch", **options
    ).where(copies > 0)
    return sampled_documents.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), copies))
    )


def _left_join_null_safe(left: DataFrame, right: DataFrame) -> DataFrame:
    right = right.withColumnRenamed("key", "other")
    return left.join(right, F.col("key").eqNullSafe(F.col("other")), "left").drop(
        "other"
    )


def _aggregate_source_stats(draws: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = draws.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("source_size")
    )
    valid_weights = weights.where(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(F.col("source").alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return _left_join_null_safe(source_sizes, source_weights).fillna({"weight": 0.0})


def _water_fill(
    source_stats: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute targets by raising the level (size per unit weight) until no new source is capped."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_epochs)
    level, prev_clamped_count = 0.0, -1
    while True:
        is_clamped = weight * level > cap
        totals = source_stats.agg(
            F.count_if(is_clamped).alias("clamped"),
            F.sum(
                size * float(budget_share) - F.when(is_clamped, cap).otherwise(0)
            ).alias("left"),
            F.sum(F.when(~is_clamped, weight)).alias("open_weight"),
        ).first()
        if totals.clamped == prev_clamped_count or not totals.open_weight:
            break
        level = max(level, totals.left / totals.open_weight)
        prev_clamped_count = totals.clamped
    target = F.least(weight * level, cap)
    epochs = F.when(
        size > 0, F.least(target / size, F.lit(float(max_epochs)))
    ).otherwise(0.0)
    return source_stats.withColumns({"target": target, "epochs": epochs})


def _compute_sampling_thresholds(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the largest random draw included in each source's fractional epoch.

    The draws of a source with n rows are split into sqrt(n) bands. A cumulative sum over the bands
    finds the one containing the cutoff, and a second sum within that band finds the cutoff
    document, so no task processes more than about sqrt(n) rows of a source.
    """

    def assign_band_and_budget(source: Column) -> dict[str, Column]:
        return {
            "band": F.floor(F.col("draw") * F.ceil(F.sqrt(source["n_rows"]))),
            "wanted": source["epochs"] % 1 * source["source_size"],
        }

    banded_draws = with_key_summary(
        draws, F.col("key"), targets, assign_band_and_budget, F.col("draw")
    ).where("wanted > 0")
    size, budget = F.col("size"), F.col("wanted")
    bands = banded_draws.groupBy("key", "band", "wanted").agg(
        F.sum(size).alias("size"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    cutoff_bands = _find_budget_cutoff(bands, "band").select(
        "key", "wanted", "low", "high"
    )
    cutoff_bands = checkpoint_to_scratch(
        _left_join_null_safe(targets.select("key", "n_rows"), cutoff_bands),
        "last-bands",
    )

    def assign_remaining_budget(band: Column) -> dict[str, Column]:
        return {
            "wanted": F.when(
                F.col("draw").between(band["low"], band["high"]), band["wanted"]
            )
        }

    cutoff_band_draws = with_key_summary(
        draws, F.col("key"), cutoff_bands, assign_remaining_budget, F.col("draw")
    ).where(budget > 0)
    draw_sizes = cutoff_band_draws.groupBy("key", "draw", "wanted").agg(
        F.sum(size).alias("size")
    )
    threshold = F.when(2 * budget >= size, F.col("draw")).otherwise(
        F.col("draw") - 2.0**-53
    )
    return _find_budget_cutoff(draw_sizes, "draw").select(
        "key", threshold.alias("last_draw")
    )


def _find_budget_cutoff(df: DataFrame, order_column: str) -> DataFrame:
    """Return each source's row where cumulative ``size`` reaches ``wanted``, with the remainder."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy(order_column)
    ) - F.col("size")
    remaining_budgets = df.withColumn("wanted", F.col("wanted") - preceding_size)
    return remaining_budgets.where("0 < wanted AND wanted <= size")
