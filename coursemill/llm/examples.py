"""Build a size-limited sample of labelled texts for training a classifier."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.frames import checkpoint_to_scratch, deterministic_uniform


class SampleLimits(NamedTuple):
    """Per-label limits on the number of training texts and their total size in bytes."""

    texts: int = 8_000
    bytes: int = 64 << 20


class TrainingSample(NamedTuple):
    """Deduplicated texts, their count per label, and the fraction of label 1 before sampling.

    ``rows`` has ``id``, ``text``, ``label`` and ``lot``, a seeded hash of the text and label.
    """

    rows: DataFrame
    counts: tuple[int, ...]
    positive_share: float


def sample_examples(
    texts: DataFrame, labels: DataFrame, limits: SampleLimits, seed: int
) -> TrainingSample:
    """Sample ``texts`` (id, text), stratified by the binary ``labels`` (id, 0 or 1).

    Ids are sampled by hash before any text is read, so only sampled texts are shuffled. Labels
    other than 0 and 1, null ids, ids with conflicting labels and labels without a text row are
    ignored. Texts are deduplicated per label, keeping the smallest id. A null text counts as empty.
    """
    texts = texts.toDF("id", "text")
    labels = labels.toDF("id", "label")
    label = F.col("label").try_cast("double")
    mean_labels = (
        labels.where(label.isin(0, 1)).groupBy("id").agg(F.avg(label).alias("label"))
    )
    consistent_labels = mean_labels.where(label.isin(0, 1)).withColumn(
        "label", label.cast("int")
    )
    labelled = checkpoint_to_scratch(
        consistent_labels.join(texts.select("id").distinct(), "id"), "labelled"
    )
    num_negative, num_positive = labelled.agg(
        F.count_if(label == 0), F.count_if(label == 1)
    ).first()
    # Prefilter to about twice the required ids, regardless of the number of labelled rows.
    is_candidate = (
        F.col("lot") * F.when(label == 1, num_positive).otherwise(num_negative)
        < 2 * limits.texts + 50
    )
    candidates = labelled.withColumn(
        "lot", deterministic_uniform(seed, F.col("id"))
    ).where(is_candidate)
    sampled_ids = _take_per_label(candidates, limits.texts)

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    sampled = (
        texts.join(F.broadcast(sampled_ids), "id")
        .groupBy(text, "label")
        .agg(F.min("id").alias("id"))
    )
    sampling_columns = {
        "lot": F.xxhash64(F.lit(seed), "text", "label"),
        "bytes": F.octet_length("text"),
    }
    sampled = checkpoint_to_scratch(
        sampled.withColumns(sampling_columns).where(F.col("bytes") <= limits.bytes),
        "examples",
    )
    return TrainingSample(
        *_apply_sample_limits(sampled, limits),
        (
            num_positive / (num_negative + num_positive)
            if num_negative + num_positive
            else 0.5
        ),
    )


def _take_per_label(rows: DataFrame, count: int) -> DataFrame:
    negatives, positives = (
        rows.where(F.col("label") == label).orderBy("lot").limit(count)
        for label in (0, 1)
    )
    return negatives.union(positives)


def _apply_sample_limits(
    sampled: DataFrame, limits: SampleLimits
) -> tuple[DataFrame, tuple[int, ...]]:
    """Apply both limits per label in hash order. One sampled id may have several texts."""
    metadata = (
        _take_per_label(sampled.select("label", "lot", "bytes"), limits.texts)
        .toArrow()
        .sort_by("lot")
    )
    is_selected, counts = F.lit(False), []
    for label in (0, 1):
        label_rows = metadata.filter(pc.equal(metadata["label"], label))
        selected_hashes = label_rows["lot"].to_numpy()[
            np.cumsum(label_rows["bytes"].to_numpy()) <= limits.bytes
        ]
        counts.append(len(selected_hashes))
        if len(selected_hashes):
            is_selected |= (F.col("label") == label) & (
                F.col("lot") <= int(selected_hashes[-1])
            )
    return sampled.where(is_selected).select("id", "text", "label", "lot"), tuple(
        counts
    )
