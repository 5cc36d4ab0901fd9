"""Classify text quality using pooled random-indexing vectors and a small calibrated MLP."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.arrays import lengths_to_offsets
from coursemill.llm.calibration import compute_class_weights, fit_temperature, sigmoid
from coursemill.llm.examples import SampleLimits, sample_examples
from coursemill.llm.network import MLP, build_constant_mlp, train_mlp
from coursemill.llm.random_indexing import (
    FEATURE_GROUP_SIZES,
    learn_context_vectors,
    pool_text_features,
)
from coursemill.llm.words import map_texts

# Every nth example of each class is held out from training for temperature scaling.
_CALIBRATION_STRIDE = 5

_NUM_FEATURES = sum(FEATURE_GROUP_SIZES)


class QualityModel(NamedTuple):
    """All parameters needed for scoring: about 17 MB, regardless of corpus size."""

    context_vectors: np.ndarray
    network: MLP
    centre: np.ndarray | float = 0.0
    scale: np.ndarray | float = 1.0
    temperature: float = 1.0

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        features = (
            pool_text_features(self.context_vectors, texts) - self.centre
        ) / self.scale
        return pa.array(
            sigmoid(self.network.logits(features) / self.temperature).round(12)
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_size: SampleLimits = SampleLimits(texts=10_000),
    hidden_units: int = 32,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit word vectors on all documents and a classifier on ``labels`` (id, 1 if good, else 0).

    ``sample_size`` limits the data per class used for training and calibration. See
    `sample_examples` for label edge cases. If only one class has examples, every text gets that
    label as its score. With no examples, every text scores 0.5.
    """
    text = F.col(text_column).cast("string").alias("text")
    texts = documents.select(F.col(id_column).alias("id"), text)
    context_vectors = learn_context_vectors(texts)
    examples = sample_examples(texts, labels, sample_size, seed)
    features, targets = _collect_training_features(examples.rows, context_vectors)
    if len(np.unique(targets)) < 2:
        logit = 0.0 if not len(targets) else np.inf if targets[0] else -np.inf
        return QualityModel(context_vectors, build_constant_mlp(_NUM_FEATURES, logit))
    centre = features.mean(axis=0)
    scale = _compute_feature_scales(features)
    features = (features - centre) / scale
    sample_weights = compute_class_weights(targets, examples.positive_share)
    index_in_class = np.where(targets == 1, np.cumsum(targets), np.cumsum(1 - targets))
    is_holdout = index_in_class % _CALIBRATION_STRIDE == 0
    network = train_mlp(
        features[~is_holdout],
        targets[~is_holdout],
        sample_weights[~is_holdout],
        hidden_units,
        seed,
    )
    temperature = fit_temperature(
        network.logits(features[is_holdout]),
        targets[is_holdout],
        sample_weights[is_holdout],
    )
    return QualityModel(context_vectors, network, centre, scale, temperature)


def predict_quality(text: Column, model: QualityModel) -> Column:
    """Return the probability that a text is high quality.

    The score depends only on the text, so the names and values of other columns have no effect,
    duplicate rows get equal scores, and empty input gives empty output. Null and empty texts are
    scored as the zero vector. Texts are never truncated.
    """
    return map_texts(text, model.probabilities, "double")


def _collect_training_features(
    examples: DataFrame, context_vectors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Collect feature vectors and labels to the driver in a deterministic, content-based order."""

    def featurize(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * _NUM_FEATURES
        return pa.ListArray.from_arrays(
            offsets, pool_text_features(context_vectors, texts).ravel()
        )

    vector = map_texts(F.col("text"), featurize, "array<float>").alias("vector")
    table = examples.select("lot", "label", vector).toArrow().sort_by("lot")
    features = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_FEATURES)
    )
    return features.astype(np.float64), table["label"].to_numpy()


def _compute_feature_scales(features: np.ndarray) -> np.ndarray:
    """Return scales giving each feature group a total variance of 1, so wide ones don't dominate."""
    variances = features.var(axis=0)
    group_variances = [
        variances[start:stop].sum()
        for start, stop in pairwise(lengths_to_offsets(FEATURE_GROUP_SIZES))
    ]
    return np.repeat(np.sqrt(np.maximum(group_variances, 1e-4)), FEATURE_GROUP_SIZES)
