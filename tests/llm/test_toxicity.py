"""Check the block-max index against brute force and the toxicity classifier on unseen texts."""

from collections import Counter
from math import hypot, log
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursemill.llm.arrays import lengths_to_offsets
from coursemill.llm.block_max import BlockMaxIndex, SparseRows
from coursemill.llm.toxicity import STEM_LENGTHS, fit_toxicity_model, predict_toxicity
from tests.llm.support import (
    INSULTS,
    EDGE_CASE_TEXTS,
    create_df,
    insulting,
    prose,
    add_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_mixed_toxicity_texts(seed, count):
    """Generate (doc_id, text) rows in which every fifth text is toxic."""
    rng = Random(seed)
    generators = [insulting, prose, prose, prose, prose]
    return [
        (doc_id, generators[doc_id % 5](rng, rng.randrange(20, 150)))
        for doc_id in range(count)
    ]


CORPUS = generate_mixed_toxicity_texts(0, 400) + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    return fit_toxicity_model(
        add_conflicting_columns(create_df(spark, CORPUS), "id label vector place"),
        labels_df,
    )


def collect_toxicity_predictions(spark, rows, model):
    predictions_df = create_df(spark, rows).select(
        predict_toxicity(F.col("text"), model, evidence=5)
    )
    return [prediction for (prediction,) in predictions_df.collect()]


def to_sparse_rows(matrix):
    return SparseRows(
        lengths_to_offsets((matrix > 0).sum(axis=1)),
        matrix.nonzero()[1],
        matrix[matrix > 0],
    )


@pytest.mark.parametrize("k", [1, 7, 1_000])
def test_index_matches_brute_force_including_ties(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (600, 30)) / 4 * (rng.random((600, 30)) < 0.1)
    vectors = to_sparse_rows(matrix)
    index = BlockMaxIndex(vectors, 30, block_rows=16)
    for query_row in range(60):
        dot_products = matrix @ matrix[query_row]
        expected = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        row_indices, scores = index.nearest(*vectors.row(query_row), k)
        assert (row_indices.tolist(), scores.tolist()) == (
            expected.tolist(),
            dot_products[expected].tolist(),
        )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        to_sparse_rows(np.arange(1.0, 1_001)[:, None]), 1, block_rows=10
    )
    scored_blocks = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_blocks.extend(args[2]) or original_score(*args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        999,
        998,
        997,
    ]
    assert len(scored_blocks) <= 4


def test_classifies_unseen_texts_with_evidence(spark, model):
    rows = generate_mixed_toxicity_texts(1, 100)
    for (doc_id, _), prediction in zip(
        rows, collect_toxicity_predictions(spark, rows, model)
    ):
        if doc_id % 5:
            assert prediction.score < 0.1
        else:
            assert prediction.score > 0.9 and set(prediction.cues) & set(INSULTS)
            assert all(
                example.label == 1 and example.id % 5 == 0
                for example in prediction.examples
            )


def test_detects_unseen_insult_inflections_by_stem(spark, model):
    (prediction,) = collect_toxicity_predictions(
        spark, [(1, f"{prose(Random(3), 60)} Blorgs, ökelpöken grumply")], model
    )
    assert prediction.score > 0.9 and prediction.cues == [
        "blorgs",
        "grumply",
        "ökelpöken",
    ]


def test_cosine_similarities_match_tf_idf_over_full_corpus(spark, model):
    cue_ranks = {cue: rank for rank, cue in enumerate(model.cues.to_pylist())}

    def get_best_cue_rank(word):
        forms = [word, *(f"{word[:stem_length]}*" for stem_length in STEM_LENGTHS)]
        return min(cue_ranks.get(form, len(cue_ranks)) for form in forms)

    def count_terms(text):
        return Counter(
            map(get_best_cue_rank, split_words((text or "").lower(), r"\w+"))
        )

    doc_frequency = Counter(term for _, text in CORPUS for term in count_terms(text))

    def compute_tf_idf(text):
        idf = {
            term: 1 + log((1 + len(CORPUS)) / (1 + doc_frequency[term]))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / hypot(*weights.values()) for term, weight in weights.items()
        }

    example_vectors = [compute_tf_idf(text) for _, text in CORPUS[:300]]
    rows = generate_mixed_toxicity_texts(2, 20)
    for (_, text), prediction in zip(
        rows, collect_toxicity_predictions(spark, rows, model)
    ):
        query = compute_tf_idf(text)
        similarities = (
            sum(query[term] * vector.get(term, 0) for term in query)
            for vector in example_vectors
        )
        top_similarities = sorted(similarities, reverse=True)[:5]
        assert [example.cosine for example in prediction.examples] == pytest.approx(
            top_similarities
        )


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    long_text = "nothing wrong here " * 200_000 + " ".join(INSULTS * 5)
    *predictions, long_text_prediction = collect_toxicity_predictions(
        spark, [*EDGE_CASE_TEXTS, (1, long_text)], model
    )
    assert (
        all(0 <= prediction.score < 0.1 for prediction in predictions)
        and predictions[0].examples == []
    )
    assert long_text_prediction.score > 0.9 and sorted(
        long_text_prediction.cues
    ) == sorted(INSULTS)
    assert collect_toxicity_predictions(spark, [], model) == []


@pytest.mark.parametrize(
    ("rows", "label", "score"), [(0, 1, 0.0), (3, 0, 0.0), (3, 1, 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, rows, label, score):
    fitted_model = fit_toxicity_model(
        create_df(spark, CORPUS[:rows]), create_df(spark, [(0, label)], LABELS_SCHEMA)
    )
    assert {
        prediction.score
        for prediction in collect_toxicity_predictions(
            spark, CORPUS[-12:], fitted_model
        )
    } == {score}
