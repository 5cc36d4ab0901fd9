"""Find all string pairs within Levenshtein distance 2, using blocking to avoid a cross join.

Each string is split into equal segments (cells). Two edits affect at most two cells, so a similar
string matches everywhere else, offset by any insertions or deletions. Each string therefore gets
one blocking key per pair of cells: a hash of the text outside those cells. On the probe side, a
key is generated for every offset the edits could have caused. Only strings that share a blocking
key, and so belong to the same block, can match.

Strings with long common substrings, such as "Bacharelado em ...", produce oversized blocks. These
are re-blocked with smaller cells until one side of each block is small or a cell is a single
character. No candidate is ever dropped, and strings are never truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.operators.graph import connected_components
from coursemill.operators.lookup import enrich
from coursemill.operators.stack import union_by_name
from coursemill.workspace import materialize

MAX_EDITS = 2

# Number of sub-cells each cell is split into per refinement pass.
_CELL_SPLIT = 3


def find_edit_distance_pairs(
    texts: DataFrame, other_texts: DataFrame | None = None, block_rows: int = 256
) -> DataFrame:
    """Return ``text``, ``other`` and ``distance`` for all pairs at edit distance 1 or 2.

    Each input has a single string column. Without ``other_texts`` this is a self-join, and each
    pair appears once. A block stops being split once either side has at most ``block_rows`` rows;
    this threshold affects performance only, not the result.
    """
    probe_df, build_df = _build_candidate_blocks(texts, other_texts, block_rows)
    candidates = enrich(probe_df, build_df.hint("merge"), ["block"], "inner")
    if other_texts is None:
        candidates = candidates.where(
            (F.col("surplus") > 0) | (F.col("text") > F.col("other"))
        )
    return (
        _filter_by_edit_distance(candidates)
        .select("text", "other", "distance")
        .distinct()
    )


def find_spanning_edges(texts: DataFrame, block_rows: int = 256) -> DataFrame:
    """Return a sparse edge list with the same connected components as `find_edit_distance_pairs`.

    Each string is first compared only with the minimum string of each of its blocks, which already
    connects dense clusters. Blocks that still span several components are then searched for
    cross-component pairs, and each pair of adjacent components gets one edge. The output columns
    are ``text`` and ``other``.
    """
    probe_df, build_df = _build_candidate_blocks(texts, None, block_rows)
    hubs = build_df.groupBy("block").agg(
        F.min(F.struct("other", "other_parity")).alias("hub")
    )
    hub_pairs = enrich(
        probe_df, hubs.select("block", "hub.*").hint("merge"), ["block"], "inner"
    )
    components = materialize(
        connected_components(
            _filter_by_edit_distance(hub_pairs).select("text", "other")
        ),
        "stars",
    )

    def add_component_label(df: DataFrame, text_col: str, label_col: str) -> DataFrame:
        joined = enrich(df, components, {text_col: "node"})
        return joined.withColumn(label_col, F.coalesce("component", text_col)).drop(
            "component"
        )

    probe_df = add_component_label(probe_df, "text", "ours")
    build_df = add_component_label(build_df, "other", "theirs")
    single_component = F.when(
        F.min("theirs") == F.max("theirs"), F.min("theirs")
    ).alias("ours")
    block_components = build_df.groupBy("block").agg(single_component)
    unresolved = enrich(
        probe_df, block_components.hint("merge"), ["block", "ours"], "left_anti"
    )
    cross_component_pairs = enrich(
        unresolved, build_df.hint("merge"), ["block"], "inner"
    ).where("ours != theirs")
    return components.union(
        _filter_by_edit_distance(cross_component_pairs)
        .select("ours", "theirs")
        .distinct()
    ).toDF("text", "other")


def _build_candidate_blocks(
    texts: DataFrame, other_texts: DataFrame | None, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the probe-side and build-side rows of every block that could contain a match."""
    # In a self-join, only the longer string of a pair needs to be on the probe side.
    is_self_join = other_texts is None
    build_texts = texts if is_self_join else other_texts
    sides = union_by_name(
        [
            _prepare_join_side(texts, is_probe=True),
            _prepare_join_side(build_texts, is_probe=False),
        ]
    )
    # Strings are small but their blocking keys are expensive, so repartition across all cores.
    repartitioned = sides.repartition(
        texts.sparkSession.sparkContext.defaultParallelism, "text"
    )
    materialized = materialize(
        repartitioned.withColumn("parity", _character_parity("text")), "texts"
    )

    is_probe = F.col("is_probe")
    length_diffs = F.lit(list(range(0 if is_self_join else -MAX_EDITS, MAX_EDITS + 1)))
    unsegmented = materialized.withColumns(
        {
            "surplus": F.explode(F.when(is_probe, length_diffs).otherwise(F.lit([0]))),
            "first_shift": F.when(~is_probe, 0),
            "first_cell": F.lit(0).cast("bigint"),
            "second_cell": F.lit(0).cast("bigint"),
        }
    )
    blocked = _split_oversized_blocks(unsegmented, block_rows)
    probe_df = blocked.where(is_probe).select("block", "text", "parity", "surplus")
    build_df = blocked.where(~is_probe).selectExpr(
        "block", "text AS other", "parity AS other_parity"
    )
    return probe_df, build_df


def _filter_by_edit_distance(candidates: DataFrame) -> DataFrame:
    """Keep candidate pairs at edit distance 1 or 2 and add a ``distance`` column."""
    differing_bits = F.bit_count(F.col("parity").bitwiseXOR(F.col("other_parity")))
    prefiltered = candidates.where(
        (differing_bits <= 2 * MAX_EDITS) & (F.col("text") != F.col("other"))
    )
    with_distance = prefiltered.withColumn(
        "distance", F.levenshtein("text", "other", MAX_EDITS)
    )
    return with_distance.where(F.col("distance") > 0)


def _prepare_join_side(texts: DataFrame, is_probe: bool) -> DataFrame:
    return (
        texts.toDF("text").dropna().distinct().withColumn("is_probe", F.lit(is_probe))
    )


def _character_parity(text_col: str) -> Column:
    """Return a bitmask with one bit per character bucket, set if the bucket's count is odd.

    An edit flips at most two bits, which prunes most candidates before computing edit distance.
    """
    return F.expr(
        f"aggregate(split({text_col}, ''), 0L, (bits, c) -> bits ^ shiftleft(1L, ascii(c)))"
    )


def _split_oversized_blocks(pending: DataFrame, block_rows: int) -> DataFrame:
    """Split oversized blocks until none remain, keeping only blocks that could contain a match."""
    finalized, num_cells = [], 1
    while not finalized or not pending.isEmpty():
        num_cells *= _CELL_SPLIT
        blocked = _refine_edit_cells(pending).withColumn(
            "block", _blocking_key(num_cells)
        )
        block_stats = blocked.groupBy("block").agg(
            F.least(F.count_if("is_probe"), F.count_if(~F.col("is_probe"))).alias(
                "smaller_side"
            ),
            (F.min(F.xxhash64("text")) != F.max(F.xxhash64("text"))).alias("varied"),
        )
        candidate_blocks = block_stats.where(
            (F.col("smaller_side") > 0) & F.col("varied")
        ).drop("varied")
        # Spark's size estimates ignore exploded rows, so it must not pick a broadcast join here.
        with_size = materialize(
            enrich(blocked, candidate_blocks.hint("merge"), ["block"], "inner"),
            "blocks",
        )
        is_oversized = (F.col("smaller_side") > block_rows) & (
            _match_length() > num_cells
        )
        finalized.append(with_size.where(~is_oversized))
        pending = with_size.where(is_oversized).drop("block", "smaller_side")
    return union_by_name(finalized)


def _refine_edit_cells(df: DataFrame) -> DataFrame:
    """Explode each row into every pair of sub-cells that could contain its two edits.

    Once there is a gap between the two cells, probe rows also enumerate how much of the length
    difference (``surplus``) comes from the first edit.
    """
    for cell_col in ("first_cell", "second_cell"):
        sub_cells = (
            F.col(cell_col) * _CELL_SPLIT + offset for offset in range(_CELL_SPLIT)
        )
        df = df.withColumn(cell_col, F.explode(F.array(*sub_cells)))
    first = F.col("first_cell")
    second = F.col("second_cell")
    shift = F.col("first_shift")
    length_diff = F.col("surplus")
    candidate_shifts = F.sequence(
        F.greatest(length_diff - 1, F.lit(-1)), F.least(length_diff + 1, F.lit(1))
    )
    shifts = F.when(shift.isNull() & (second > first + 1), candidate_shifts).otherwise(
        F.array(shift)
    )
    return df.where(first <= second).withColumn("first_shift", F.explode(shifts))


def _blocking_key(num_cells: int) -> Column:
    """Hash the substrings before, between and after a row's two edit cells."""
    first = F.col("first_cell")
    second = F.col("second_cell")
    length = _match_length()

    def slice_cells(
        from_cell: Column | int, to_cell: Column | int, shift: Column | int
    ) -> Column:
        start, end = (
            F.floor(length * cell / num_cells).cast("int")
            for cell in (from_cell, to_cell)
        )
        return F.col("text").substr(start + shift + 1, end - start)

    return F.xxhash64(
        F.lit(num_cells),
        length,
        first,
        second,
        slice_cells(0, first, 0),
        slice_cells(first + 1, second, F.coalesce("first_shift", F.lit(0))),
        slice_cells(second + 1, num_cells, F.col("surplus")),
    )


def _match_length() -> Column:
    """Return the length of the strings a row can match, which determines the cell boundaries."""
    return (F.length("text") - F.col("surplus")).cast("bigint")
