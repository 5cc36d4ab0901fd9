"""Tests for array packing, text slicing, skewed joins, the Bloom filter and example sampling."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursemill.llm import frames
from coursemill.llm.arrays import (
    lengths_to_offsets,
    pack,
    pack_segments,
    pack_signed,
    unpack,
    unpack_segments,
    unpack_signed,
)
from coursemill.llm.bloom import apply_to_bloom_candidates, with_bloom_membership
from coursemill.llm.examples import SampleLimits, sample_examples
from coursemill.llm.frames import salted_join, group_by_partition_id, with_key_summary
from coursemill.llm.words import split_on_whitespace, compute_text_slices
from coursemill.session import temporary_settings
from tests.llm.support import create_df, generate_texts
from tests.support.compare import (
    assert_rows,
    largest_partition_share,
    count_row_occurrences,
    physical_plan,
)

LABELS_SCHEMA = "doc_id long, label int"


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1)), st.lists(st.integers(-(2**61), 2**61)))
def test_pack_unpack_round_trip(unsigned, signed):
    assert unpack(pack(np.array(unsigned, np.uint64))).tolist() == unsigned
    assert unpack_signed(pack_signed(np.array(signed, np.int64))).tolist() == signed


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1)))
def test_unpack_segments_handles_sliced_arrays(segments):
    values = np.array([value for segment in segments for value in segment], np.uint64)
    packed = pack_segments(
        values,
        lengths_to_offsets(np.array([len(segment) for segment in segments], int)),
    )
    for start in range(min(len(segments), 2) + 1):
        unpacked, offsets = unpack_segments(pa.chunked_array([packed[start:]]))
        assert [
            segment.tolist() for segment in np.split(unpacked, offsets[1:])[:-1]
        ] == segments[start:]


def test_group_by_partition_id_uses_single_shuffle(spark):
    df = spark.range(600).selectExpr("int(id % 30) AS number")
    sizes_df = group_by_partition_id(df, "number", 30).applyInArrow(
        lambda group: pa.table({"size": [len(group)]}), "size long"
    )
    assert physical_plan(sizes_df).count("Exchange") == 1
    assert_rows(sizes_df, [(20,)] * 30)


def test_text_slices_are_bounded_and_preserve_word_counts():
    texts = pa.array(["a b", None, "", "x " * 500, *["some words here"] * 100])
    slices = compute_text_slices(texts, limit=500)
    assert max(text_slice.stop - text_slice.start for text_slice in slices) <= 7
    word_counts = np.concatenate(
        [split_on_whitespace(texts[text_slice])[1] for text_slice in slices]
    )
    assert word_counts.tolist() == [2, 0, 0, 500, *[3] * 100]


@pytest.mark.usefixtures("as_at_scale")
def test_key_summary_joins_hot_cold_and_null_keys_without_skew(spark, monkeypatch):
    monkeypatch.setattr(frames, "HOT_KEYS", 4)
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END AS key"
    df = spark.range(2_000).selectExpr("id", key_expr)
    summary_df = df.where("id != 1").groupBy("key").agg(F.count("*").alias("n_rows"))
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = with_key_summary(
            df, df.key, summary_df, lambda summary: {"size": summary["n_rows"]}, df.id
        )
        assert largest_partition_share(result_df) < 0.2
    assert_rows(
        result_df.groupBy("size").count(),
        [(1_000, 1_000), (500, 500), (1, 499), (None, 1)],
    )


@pytest.mark.usefixtures("as_at_scale")
def test_salted_join_matches_inner_join_without_skew(spark):
    left_df = spark.range(3_000).selectExpr(
        "id", "nullif(if(id % 2 = 0, 0, id), 7) AS key"
    )
    right_df = spark.range(900).selectExpr(
        "id AS partner", "nullif(id % 300, 7) AS key"
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        salted_df = salted_join(left_df, right_df, "key", left_df.id)
        unsalted_df = left_df.join(right_df, "key")
        assert (
            largest_partition_share(salted_df)
            < 0.2
            < 0.8
            < largest_partition_share(unsalted_df)
        )
    assert count_row_occurrences(salted_df) == count_row_occurrences(unsalted_df)


def test_overfilled_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    membership_df = with_bloom_membership(
        df, "hash", df.where("id < 600").select("hash"), "passes", 100
    )
    candidate_ids = {row.id for row in membership_df.where("passes").collect()}
    assert candidate_ids >= set(range(600)) and len(candidate_ids) < 600 + 0.03 * 20_000


def test_transform_applies_only_to_bloom_candidates(spark):
    df = spark.range(100).selectExpr("nullif(id, 0) AS id")
    keys_df = df.where("id > 2 OR id IS NULL")
    assert_rows(
        apply_to_bloom_candidates(
            df, "id", keys_df, lambda candidates: candidates.limit(0)
        ),
        [(1,), (2,)],
    )


def test_sampling_ignores_invalid_labels_and_deduplicates_texts(spark):
    texts = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (3, "b"),
        (4, "c"),
        (5, "d"),
        (6, None),
        (None, "e"),
    ]
    labels = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (6, 0),
        (None, 0),
        (8, 0),
    ]
    examples = sample_examples(
        create_df(spark, texts),
        create_df(spark, labels, LABELS_SCHEMA),
        SampleLimits(),
        0,
    )
    assert_rows(examples.rows.drop("lot"), [(1, "a", 1), (6, "", 0)])
    assert examples.positive_share == pytest.approx(2 / 3)


def test_sampling_limits_rows_per_class_when_one_id_has_many_texts(spark):
    texts = generate_texts(100) + [(0, f"text {i}") for i in range(50)]
    labels_df = create_df(
        spark, [(doc_id, int(doc_id == 0)) for doc_id in range(100)], LABELS_SCHEMA
    )
    examples = sample_examples(
        create_df(spark, texts), labels_df, SampleLimits(texts=5), 0
    )
    assert_rows(examples.rows.groupBy("label").count(), [(0, 5), (1, 5)])
    assert (examples.counts, examples.positive_share) == ((5, 5), pytest.approx(0.01))


def test_sampling_limits_bytes_per_class_without_truncating_texts(spark):
    texts = [(doc_id, f"{doc_id:010d}") for doc_id in range(40)] + [(40, "x" * 1_000)]
    labels_df = create_df(
        spark, [(doc_id, int(doc_id >= 38)) for doc_id in range(41)], LABELS_SCHEMA
    )
    examples = sample_examples(
        create_df(spark, texts), labels_df, SampleLimits(bytes=75), 0
    )
    lengths_df = examples.rows.groupBy("label", F.length("text")).count()
    assert_rows(lengths_df, [(0, 10, 7), (1, 10, 2)])
    assert examples.counts == (7, 2)
