"""Group near-duplicate texts by SimHash, using the pigeonring filter to find similar fingerprints.

Fingerprints are split into ``m`` segments arranged in a ring. If two differ in at most ``d`` bits,
there is a starting segment from which every chain of ``l`` segments differs in at most ``l d / m``
bits (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018). Few
XOR patterns satisfy these thresholds, so each fingerprint probes all of them, and two fingerprints
become a candidate pair only if an entire chain is viable.

Fingerprints are deduplicated first. A chain of three 16-bit segments then limits each join key to
65,536 fingerprints, regardless of how many exact and near duplicates the corpus contains.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.arrays import (
    join_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from coursemill.llm.bloom import apply_to_bloom_candidates
from coursemill.llm.frames import (
    temp_column_name,
    checkpoint_to_scratch,
    with_key_summary,
)
from coursemill.llm.words import map_texts, split_on_whitespace
from coursemill.operators.graph import connected_components

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Transitively group texts whose fingerprints are within Hamming distance ``max_distance``.

    Returns one row per input row: the id, the ``fingerprint`` as a signed 64-bit integer, and
    ``component_id``, the smallest id in the row's group.

    Null texts and texts without words have fingerprint 0 and are grouped like any other. Grouping
    depends only on the text, so ids need not be unique. ``component_id`` is null only if every id
    in the group is null. Empty input produces empty output. Other columns are ignored.
    """
    key = simhash(F.col(text_column), shingle_words).alias("key")
    fingerprints = checkpoint_to_scratch(
        documents.select(F.col(id_column).alias("id"), key), "fingerprints"
    )
    distinct_keys = fingerprints.groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("n_rows")
    )
    distinct_keys = checkpoint_to_scratch(distinct_keys, "distinct-fingerprints")
    components = connected_components(
        find_hamming_pairs(distinct_keys.select("key"), max_distance)
    )
    linked = checkpoint_to_scratch(
        distinct_keys.join(components, F.col("key") == F.col("node")),
        "linked-fingerprints",
    )
    groups = linked.groupBy(F.col("component").alias("key")).agg(
        F.min("id").alias("id"), F.count("*").alias("n_rows")
    )
    relabelled = with_key_summary(
        linked,
        F.col("component"),
        groups,
        lambda summary: {"id": summary["id"]},
        F.col("node"),
    )
    isolated = distinct_keys.join(linked.select("key"), "key", "left_anti")
    component_ids = checkpoint_to_scratch(
        isolated.unionByName(relabelled.select(*distinct_keys.columns)),
        "named-fingerprints",
    )
    grouped = with_key_summary(
        fingerprints,
        F.col("key"),
        component_ids,
        lambda summary: {"component_id": summary["id"]},
        F.col("id"),
    )
    return grouped.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text.
    """
    doc_id = F.col(id_column)
    text = F.col(text_column)
    key_column = temp_column_name("identity")
    row_key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("content"),
    )
    groups = find_near_duplicate_groups(
        documents.select(row_key.alias("doc_id"), text.alias("text")),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    should_drop = (F.col("doc_id") != F.col("component_id")).alias("loses")
    key_counts = groups.groupBy(F.col("doc_id").alias(key_column), should_drop).count()
    duplicate_keys = checkpoint_to_scratch(
        key_counts.where("loses OR count > 1"), "surplus-rows"
    )
    keys_to_drop = duplicate_keys.where("loses").select(key_column)

    def deduplicate(candidates: DataFrame) -> DataFrame:
        return candidates.dropDuplicates([key_column]).join(
            keys_to_drop, key_column, "anti"
        )

    keyed = documents.withColumn(key_column, row_key)
    return apply_to_bloom_candidates(
        keyed, key_column, duplicate_keys, deduplicate
    ).drop(key_column)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle is
    counted, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, lengths = split_on_whitespace(pc.ascii_lower(texts))
    buffer = join_bytes(words)
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    widths = np.minimum(lengths, shingle_words)
    shingle_counts = np.where(lengths > 0, lengths - widths + 1, 0)
    shingle_starts = concat_ranges(lengths_to_offsets(lengths)[:-1], shingle_counts)
    text_ids = lengths_to_segment_ids(shingle_counts)
    spans = zip(
        word_starts[shingle_starts].data,
        (word_starts[shingle_starts + widths[text_ids]] - 1).data,
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(buffer[start:stop], SHINGLE_SEED) for start, stop in spans),
        "<u8",
        len(shingle_starts),
    )
    row_offsets = text_ids.astype(np.int64) * 256
    bit_counts = [
        np.bincount(row_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, segments: int = 4, chain_length: int = 3
) -> DataFrame:
    """Find fingerprint pairs (``a``, ``b``) within Hamming distance ``max_distance``.

    The input is a single column of distinct fingerprints. Each pair is emitted once, in either
    order, from its first viable chain.
    """
    if max_distance < 0 or not 1 <= chain_length <= segments <= FINGERPRINT_BITS:
        raise ValueError(
            "The distance must not be negative, and a chain must fit on the ring"
        )
    ring = [
        range(FINGERPRINT_BITS * n // segments, FINGERPRINT_BITS * (n + 1) // segments)
        for n in range(segments)
    ]
    chains = [(ring + ring)[start : start + chain_length] for start in range(segments)]
    thresholds = [
        length * max_distance // segments for length in range(1, chain_length + 1)
    ]
    masks = _long_array_literal([_build_bitmask(*chain) for chain in chains])
    patterns = F.array(
        *(
            _long_array_literal(_enumerate_viable_differences(chain, thresholds))
            for chain in chains
        )
    )

    a = F.col("a")
    b = F.col("b")
    pattern = F.col("pattern")
    exploded = fingerprints.toDF("a").select(
        a, F.posexplode(masks).alias("chain", "mask")
    )
    bits = a.bitwiseAND(F.col("mask"))
    index = exploded.select("chain", bits.alias("bits"), a.alias("b"))
    # When two chain values differ, probe only from the greater one to avoid symmetric pairs.
    probes = (
        exploded.withColumn("pattern", F.explode(patterns[F.col("chain")]))
        .where(bits.bitwiseXOR(pattern) <= bits)
        .select("chain", bits.bitwiseXOR(pattern).alias("bits"), a)
    )
    difference = a.bitwiseXOR(b)
    first_viable = F.coalesce(
        *(
            F.when(_is_viable(difference, chain, thresholds), n)
            for n, chain in enumerate(chains)
        )
    )
    is_canonical_pair = (a < b) | (difference.bitwiseAND(masks[F.col("chain")]) != 0)
    # Force a sort-merge join: Spark's size estimates ignore exploded rows, so a broadcast is unsafe.
    joined = probes.join(index.hint("merge"), ["chain", "bits"])
    candidates = joined.where(is_canonical_pair & (first_viable == F.col("chain")))
    return candidates.where(F.bit_count(difference) <= max_distance).select("a", "b")


def _enumerate_viable_differences(
    chain: Sequence[range], thresholds: Sequence[int]
) -> list[int]:
    """List every XOR pattern that keeps each prefix of a chain within its distance threshold."""
    patterns = [0]
    for segment, threshold in zip(chain, thresholds):
        patterns = [
            pattern | _build_bitmask(flipped)
            for pattern in patterns
            for n_flips in range(threshold - pattern.bit_count() + 1)
            for flipped in combinations(segment, n_flips)
        ]
    return patterns


def _is_viable(
    difference: Column, chain: Sequence[range], thresholds: Sequence[int]
) -> Column:
    viable = F.lit(True)
    for length, threshold in enumerate(thresholds, start=1):
        viable &= (
            F.bit_count(
                difference.bitwiseAND(_to_signed_int64(_build_bitmask(*chain[:length])))
            )
            <= threshold
        )
    return viable


def _build_bitmask(*segments: Sequence[int]) -> int:
    return sum(1 << bit for segment in segments for bit in segment)


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.expr(
        f"array({', '.join(f'{_to_signed_int64(value)}L' for value in values)})"
    )
