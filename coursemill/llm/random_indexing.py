"""Build word vectors by random indexing and pool them into one feature vector per text.

Each word has a sparse index vector of +1 and -1 entries derived from its hash. Its context vector
is the sum of the index vectors of all its neighbours in the corpus (Sahlgren, "An introduction to
random indexing", 2005). Context vectors are stored per hash bucket, so the table covers the full
vocabulary while keeping a fixed size.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.arrays import (
    join_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack_signed,
    unpack_signed,
)
from coursemill.llm.words import encode_words, hash_words, split_batches

BUCKETS = 1 << 16
DIMENSIONS = 64
NONZERO_ENTRIES = 4
CONTEXT_WINDOW = 2

# Width of each feature group in a pooled vector, in `pool_text_features` output order.
FEATURE_GROUP_SIZES = (DIMENSIONS, DIMENSIONS, 1, 1, 1)

# Per-task tables are split into stripes and summed by tree aggregation with a bounded fan-in.
_STRIPES = 8
_FAN_IN = 64

# A word's shape is the set of character classes it contains. Other ASCII bytes form one more class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"'\"()[]-",
)


def learn_context_vectors(texts: DataFrame) -> np.ndarray:
    """Learn one unit vector per hash bucket from the ``text`` column. Unused buckets are zero."""
    texts = texts.select("text")
    schema = "part long, sums binary"
    stripes = texts.mapInArrow(_sum_contexts, schema)
    n_tables = texts.rdd.getNumPartitions()
    while n_tables > 1:
        n_tables = -(-n_tables // _FAN_IN)
        rekeyed = stripes.withColumn("part", F.col("part") % (n_tables * _STRIPES))
        repartitioned = rekeyed.repartitionById(
            n_tables * _STRIPES, F.col("part").cast("int")
        )
        stripes = repartitioned.mapInArrow(_merge_partial_sums, schema)
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for stripe in stripes.collect():
        vectors.reshape(_STRIPES, -1)[stripe.part % _STRIPES] += unpack_signed(
            stripe.sums
        )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_text_features(context_vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Pool all words of each text into one feature vector. Texts without words get zeros.

    The feature groups are: the mean context vector; the mean index vector of the word shapes, which
    also covers unseen words; the mean cosine similarity of index vectors over adjacent words and
    over all word pairs, both of which detect repetition; and ``log1p`` of the word count.
    """
    words = encode_words(texts)
    hashes = hash_words(words.vocabulary)
    text_ids = lengths_to_segment_ids(words.lengths)
    lengths = words.lengths
    buckets = _hashes_to_buckets(hashes)[words.ids]
    context_sums = np.zeros((len(texts), DIMENSIONS), np.float32)
    for text_id, (start, stop) in enumerate(
        pairwise(lengths_to_offsets(lengths).tolist())
    ):
        for chunk_start in range(start, stop, BUCKETS):
            chunk_buckets = buckets[chunk_start : min(stop, chunk_start + BUCKETS)]
            context_sums[text_id] += context_vectors.take(chunk_buckets, axis=0).sum(
                axis=0
            )
    shape_keys = text_ids * 256 + _compute_word_shapes(words.vocabulary)[words.ids]
    shape_counts = np.bincount(shape_keys, minlength=256 * len(texts)).reshape(-1, 256)
    shape_hashes = hash_words(pa.array([bytes([shape]) for shape in range(256)]))
    shape_vectors = _sum_index_vectors(
        *_build_index_vectors(shape_hashes), np.arange(256), 256
    )
    indices, signs = (
        entries.take(words.ids, axis=1) for entries in _build_index_vectors(hashes)
    )
    dot_products = (
        (indices[:, 1:] == indices[:, :-1]) * signs[:, 1:] * signs[:, :-1]
    ).sum(axis=0)
    adjacent_sums = np.bincount(
        text_ids[1:], dot_products * (text_ids[1:] == text_ids[:-1]), len(texts)
    )
    all_pair_sums = (_sum_index_vectors(indices, signs, text_ids, len(texts)) ** 2).sum(
        axis=1
    )
    feature_groups = [
        context_sums / np.maximum(lengths, 1)[:, None],
        shape_counts @ shape_vectors / np.maximum(lengths, 1)[:, None],
        adjacent_sums / NONZERO_ENTRIES / np.maximum(lengths - 1, 1),
        (all_pair_sums / NONZERO_ENTRIES - lengths)
        / np.maximum(lengths * (lengths - 1), 1),
        np.log1p(lengths),
    ]
    return np.column_stack(feature_groups).astype(np.float32)


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(8 * NONZERO_ENTRIES)) % np.uint64(BUCKETS)).astype(
        np.int64
    )


def _build_index_vectors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and signs, one row per non-zero entry. Rows use disjoint index bands."""
    low_bytes = np.ascontiguousarray(
        hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T[:NONZERO_ENTRIES]
    )
    band_width = DIMENSIONS // NONZERO_ENTRIES
    indices = (
        low_bytes % band_width
        + band_width * np.arange(NONZERO_ENTRIES, dtype=np.uint8)[:, None]
    )
    return indices, np.where(low_bytes >> 7, np.int8(1), np.int8(-1))


def _sum_index_vectors(
    indices: np.ndarray, signs: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    flat_indices = (group_ids * DIMENSIONS + indices).ravel()
    return np.bincount(flat_indices, signs.ravel(), n_groups * DIMENSIONS).reshape(
        -1, DIMENSIONS
    )


def _compute_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    byte_to_class = np.full(256, 1 << len(_CHARACTER_CLASSES), np.uint8)
    byte_to_class[ord(" ")] = 0
    for class_id, class_bytes in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(class_bytes)] = 1 << class_id
    word_starts = lengths_to_offsets(pc.binary_length(vocabulary).to_numpy() + 1)[:-1]
    return np.bitwise_or.reduceat(
        byte_to_class[np.frombuffer(join_bytes(vocabulary), np.uint8)], word_starts
    )


def _sum_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a partition's context vectors, using integers so that row order does not matter."""
    table = np.zeros(BUCKETS * DIMENSIONS, np.int32)
    for batch in split_batches(batches):
        words = encode_words(batch["text"])
        hashes, text_ids = hash_words(words.vocabulary), lengths_to_segment_ids(
            words.lengths
        )
        row_offsets = (_hashes_to_buckets(hashes) * DIMENSIONS)[words.ids, None]
        indices, signs = (
            entries.T.take(words.ids, axis=0)
            for entries in _build_index_vectors(hashes)
        )
        for distance in range(1, CONTEXT_WINDOW + 1):
            left = slice(None, -distance)
            right = slice(distance, None)
            same_text = (text_ids[left] == text_ids[right]).astype(np.int32)[:, None]
            for word, neighbour in ((left, right), (right, left)):
                flat_indices = row_offsets[word] + indices[neighbour]
                np.add.at(
                    table, flat_indices.ravel(), (signs[neighbour] * same_text).ravel()
                )
    first_part_id = TaskContext.get().partitionId() * _STRIPES
    for stripe_index, stripe in enumerate(table.reshape(_STRIPES, -1)):
        if stripe.any():
            yield pa.record_batch(
                {"part": [first_part_id + stripe_index], "sums": [pack_signed(stripe)]}
            )


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for part_id, sums in zip(batch["part"].to_pylist(), batch["sums"]):
            totals[part_id] = totals.get(part_id, 0) + unpack_signed(sums.as_py())
    for part_id, total in totals.items():
        yield pa.record_batch({"part": [part_id], "sums": [pack_signed(total)]})
