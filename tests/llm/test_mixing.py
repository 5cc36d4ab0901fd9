"""Check source mixing against hand-computed targets and its sampling guarantees."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from coursemill.llm.mixing import (
    mix_sources,
    build_mixed_dataset,
    assign_cyclic_weights,
    word_count,
)
from coursemill.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    add_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows, count_row_occurrences

WORD_COUNTS_SCHEMA = "doc_id long, source string, words long"


def run_mixing(spark, rows, weights, **options):
    documents_df = add_conflicting_columns(
        create_df(spark, rows, WORD_COUNTS_SCHEMA), "key draw size weight target band"
    )
    weights = create_df(spark, weights, "source string, weight double")
    mixed_df = mix_sources(documents_df, weights, F.col("words"), **options)
    return mixed_df.select("doc_id", "source", "words", "mix.*")


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Of 1000 words, a's share of 400 is capped at 30. Then b's share of 485 is capped at 360, leaving 610.
    rows = [(1, "a", 10), (2, "b", 120), (3, "c", 470), (4, None, 400)]
    mixed_df = run_mixing(
        spark, rows, [("a", 4.0), ("b", 3.0), ("c", 2.0), (None, 1.0)]
    )
    expected = [
        ("a", 30.0),
        ("b", 360.0),
        ("c", round(1220 / 3, 9)),
        (None, round(610 / 3, 9)),
    ]
    assert_rows(mixed_df.select("source", "target"), expected)


@pytest.mark.usefixtures("as_at_scale")
def test_sampled_size_is_within_half_a_document_of_source_target(spark):
    rng = Random(0)
    sources = rng.choices(["hot", "b", "c", None, "rare"], [60, 15, 15, 9, 1], k=3_000)
    rows = [
        (doc_id, source, rng.randrange(101)) for doc_id, source in enumerate(sources)
    ]
    weights = [(source, 1.0) for source in set(sources)]
    results = run_mixing(spark, rows, weights).collect()
    sampled_sizes = Counter()
    for row in results:
        sampled_sizes[row.source, row.target] += row.copies * row.words
    assert all(abs(size - target) <= 50 for (_, target), size in sampled_sizes.items())
    assert sum(target for _, target in sampled_sizes) == pytest.approx(
        sum(row[2] for row in rows)
    )
    assert all(abs(row.copies - row.target / row.source_size) < 1 for row in results)
    assert {row.copies for row in results if row.source == "rare"} == {3}
    rerun_df = run_mixing(spark, rows[::-1], weights).select("doc_id", "copies")
    assert_rows(rerun_df, [(row.doc_id, row.copies) for row in results])
    assert count_row_occurrences(
        run_mixing(spark, rows, weights, seed=1).select("doc_id", "copies")
    ) != count_row_occurrences(rerun_df)


def test_handles_edge_case_sizes_ids_and_weights(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", None),
        (2, "empty", -3),
        (3, "unweighted", 90),
    ]
    mixed_df = run_mixing(
        spark, rows, [("a", 1.0), ("a", None), ("empty", 1.0), ("absent", 9.0)]
    )
    expected = [(1, 30.0, 3), (1, 30.0, 3), (None, 30.0, 3), (2, 0.0, 0), (3, 0.0, 0)]
    assert_rows(mixed_df.select("doc_id", "target", "copies"), expected)


def test_mixed_dataset_has_one_row_per_copy(spark):
    documents_df = add_conflicting_columns(
        create_df(spark, [(1, "a", 10), (2, "b", 10)], WORD_COUNTS_SCHEMA), "mix copies"
    )
    weights_df = create_df(spark, [("a", 1.0)], "source string, weight double")
    expected = [(1, "a", 10, "extra", "extra", epoch) for epoch in (1, 2)]
    assert_rows(build_mixed_dataset(documents_df, weights_df, F.col("words")), expected)


def test_cyclic_weights_follow_code_point_order_across_partitions(spark):
    sorted_sources = ["", "B", *(f"a{i:02d}" for i in range(40)), "é", "￮", "😀", None]
    sources_df = create_df(
        spark, [(source,) for source in sorted_sources[::-1] * 2], "name string"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights_df = assign_cyclic_weights(sources_df, (1, 2, 3))
    assert_rows(
        weights_df, [(source, i % 3 + 1.0) for i, source in enumerate(sorted_sources)]
    )


def test_word_count_splits_on_ascii_whitespace(spark):
    rows = [*EDGE_CASE_TEXTS, (1, "word " * 300_000)]
    counts_df = create_df(spark, rows).select(word_count(F.col("text")))
    assert_rows(counts_df, [(len(split_words(text)),) for _, text in rows])


def test_empty_input_returns_no_rows(spark):
    assert run_mixing(spark, [], []).collect() == []
