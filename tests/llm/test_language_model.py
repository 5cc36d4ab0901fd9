"""Check n-gram automaton scores against the smoothing formula applied token by token."""

from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursemill.llm.automaton import END_LABEL, ROOT_STATE, TokenStream, build_automaton
from coursemill.llm.language_model import score_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    prose,
    generate_texts,
    add_conflicting_columns,
    split_words,
)

PRIOR = 3.0


def compute_expected_scores(rows, is_training, order):
    """Yield the expected score rows. The empty token marks the boundary between texts."""
    ngram_counts = Counter()
    context_counts = Counter()
    padded_docs = [(doc_id, ["", *split_words(text), ""]) for doc_id, text in rows]
    for doc_id, tokens in padded_docs:
        for stop in range(2, len(tokens) + 1) if is_training(doc_id) else ():
            for start in range(max(0, stop - order), stop):
                ngram_counts[tuple(tokens[start:stop])] += 1
                context_counts[tuple(tokens[start : stop - 1])] += 1
    smoothed_total = (
        context_counts[()] + sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / smoothed_total
        return (ngram_counts[ngram] + PRIOR * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + PRIOR
        )

    for doc_id, tokens in padded_docs:
        ngrams = [
            tuple(tokens[max(0, stop - order) : stop])
            for stop in range(2, len(tokens) + 1)
        ]
        in_vocab_count = sum(ngram_counts[ngram[-1:]] > 0 for ngram in ngrams)
        scores = (
            sum(log10(probability(ngram[-n:])) for ngram in ngrams) for n in (1, order)
        )
        yield doc_id, is_training(doc_id), len(ngrams), in_vocab_count, context_counts[
            ()
        ], *scores


def assert_same_scores(actual, expected):
    actual_rows, expected_rows = (
        sorted(rows, key=lambda row: repr(row[:5])) for rows in (actual, expected)
    )
    assert [row[:5] for row in actual_rows] == [row[:5] for row in expected_rows]
    assert [row[5:] for row in actual_rows] == [
        pytest.approx(row[5:], rel=1e-9) for row in expected_rows
    ]


@pytest.mark.parametrize(("order", "block_bytes"), [(2, 1 << 20), (3, 2_000), (5, 70)])
def test_scores_match_formula_regardless_of_block_size(spark, order, block_bytes):
    rows = [*generate_texts(30), *EDGE_CASE_TEXTS, (100, prose(Random(1), 30_000))]
    documents_df = add_conflicting_columns(
        create_df(spark, rows), "id training block score order"
    )
    options = {
        "order": order,
        "prior": PRIOR,
        "block_bytes": block_bytes,
        "shard_ngrams": 3_000,
    }
    scores_df = score_texts(documents_df, F.col("doc_id") % 3 != 0, **options)
    expected = compute_expected_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 != 0, order
    )
    assert_same_scores(map(tuple, scores_df.collect()), expected)


def test_handles_more_shards_than_ngrams_per_block(spark):
    rows = generate_texts(12)
    options = {"prior": PRIOR, "block_bytes": 100, "shard_ngrams": 4}
    scores_df = score_texts(create_df(spark, rows), F.lit(True), **options)
    assert_same_scores(
        map(tuple, scores_df.collect()),
        compute_expected_scores(rows, lambda _: True, 3),
    )


def test_scores_are_zero_without_training_rows(spark):
    scores_df = score_texts(create_df(spark, [(1, "a b"), (2, None)]), F.lit(False))
    expected = [(1, False, 3, 0, 0, 0.0, 0.0), (2, False, 1, 0, 0, 0.0, 0.0)]
    assert_same_scores(map(tuple, scores_df.collect()), expected)


def test_empty_input_returns_no_rows(spark):
    assert score_texts(create_df(spark, []), F.lit(True)).collect() == []


def test_transition_probabilities_sum_to_one_for_every_state():
    rng = np.random.default_rng(0)
    labels = np.append(rng.integers(0, 6, 200), END_LABEL).astype(np.int32)
    # Label 6 never occurs and represents out-of-vocabulary words.
    stream = TokenStream(labels, rng.integers(0, 2**63, 7).astype(np.uint64))
    ngrams = stream.ngrams()
    counts = [np.unique(next(ngrams)[1], return_counts=True)[1] for _ in range(3)]
    counts[0] = np.bincount(labels, minlength=7)
    automaton = build_automaton(
        stream, counts, (counts[0] + 1) / (len(labels) + 7), PRIOR
    )
    reachable_states = {ROOT_STATE, *automaton.arc_targets.tolist()}
    assert len(reachable_states) > 30
    for state in reachable_states:
        assert (
            10 ** automaton.step(np.full(7, state), np.arange(7))
        ).sum() == pytest.approx(1)
