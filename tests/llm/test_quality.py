"""Tests for word vectors, MLP training, calibration and quality classification of unseen texts."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coursemill.llm import random_indexing
from coursemill.llm.calibration import fit_logistic, fit_temperature, sigmoid
from coursemill.llm.network import train_mlp
from coursemill.llm.quality import fit_quality_model, predict_quality
from coursemill.llm.random_indexing import (
    DIMENSIONS,
    learn_context_vectors,
    pool_text_features,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    junk,
    prose,
    generate_texts,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_mixed_quality_texts(seed, count):
    """Generate (doc_id, text) rows in which every fourth text is low quality."""
    rng = Random(seed)
    generators = [junk, prose, prose, prose]
    return [
        (doc_id, generators[doc_id % 4](rng, rng.randrange(20, 150)))
        for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    documents_df = create_df(
        spark, generate_mixed_quality_texts(0, 400) + EDGE_CASE_TEXTS
    )
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)] + [(9001, 0)]
    return fit_quality_model(
        add_conflicting_columns(documents_df, "id label vector part"),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def collect_quality_scores(spark, rows, model):
    scores_df = create_df(spark, rows).select(predict_quality(F.col("text"), model))
    return [score for (score,) in scores_df.collect()]


def test_classifies_unseen_texts(spark, model):
    rows = generate_mixed_quality_texts(1, 100)
    for (doc_id, _), score in zip(rows, collect_quality_scores(spark, rows, model)):
        assert score > 0.8 if doc_id % 4 else score < 0.2


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, model):
    text_with_spam_suffix = prose(Random(2), 20_000) + " BUY!! NOW!!" * 300_000
    *scores, long_text_score = collect_quality_scores(
        spark, [*EDGE_CASE_TEXTS, (1, text_with_spam_suffix)], model
    )
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[5] == scores[6]
    )
    assert long_text_score < 0.2
    assert collect_quality_scores(spark, [], model) == []


@pytest.mark.parametrize(
    ("rows", "label", "score"), [(0, 1, 0.5), (3, 0, 0.0), (3, 1, 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, rows, label, score):
    fitted_model = fit_quality_model(
        create_df(spark, generate_texts(rows)),
        create_df(spark, [(0, label)], LABELS_SCHEMA),
    )
    assert set(collect_quality_scores(spark, EDGE_CASE_TEXTS, fitted_model)) == {score}


def test_words_with_identical_contexts_have_identical_vectors(spark):
    rows = enumerate(
        ["the black cat sleeps", "the black dog sleeps", "prices rose", "lone"]
    )
    vectors = learn_context_vectors(create_df(spark, rows))
    cat, dog, rose, lone = pool_text_features(
        vectors, pa.array(["cat", "dog", "rose", "lone"])
    )[:, :DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and abs(cat @ rose) < 0.5 and not lone.any()


def test_word_vectors_are_independent_of_partitioning(spark, monkeypatch):
    documents_df = create_df(spark, generate_texts(50))
    single_partition_vectors = learn_context_vectors(documents_df.coalesce(1))
    monkeypatch.setattr(random_indexing, "_FAN_IN", 2)
    assert np.array_equal(
        learn_context_vectors(documents_df.repartition(3)), single_partition_vectors
    )


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1_500, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = train_mlp(points[:1_000], labels[:1_000], np.ones(1_000), 16, seed=0)
    assert np.mean((network.logits(points[1_000:]) > 0) == labels[1_000:]) > 0.95


def test_calibration_recovers_known_parameters():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, 20_000)
    weights = np.ones(20_000)
    labels = (rng.random(20_000) < sigmoid(logits / 3)).astype(int)
    assert fit_temperature(logits, labels, weights) == pytest.approx(3, rel=0.05)
    assert fit_logistic(logits + 6, labels, weights) == pytest.approx(
        (1 / 3, -2), rel=0.05
    )
