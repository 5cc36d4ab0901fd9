"""Build a training mix from a raw corpus: filter, deduplicate, decontaminate and mix.

Each stage takes the previous stage's output and the corpus directory. The directory contains the
``benchmark`` table, plus the ``labels`` and ``documents`` tables used to train the classifiers.
Rows are evaluated on their own text, so any column may be null and duplicate rows and ids are
allowed. Other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm.decontamination import drop_contaminated
from coursemill.llm.frames import read_table, checkpoint_to_scratch
from coursemill.llm.mixing import build_mixed_dataset, assign_cyclic_weights, word_count
from coursemill.llm.quality import predict_quality
from coursemill.llm.queries import (
    SOURCE_WEIGHTS,
    THRESHOLD,
    train_corpus_quality_model,
    train_corpus_toxicity_model,
)
from coursemill.llm.simhash import drop_near_duplicates
from coursemill.llm.toxicity import predict_toxicity


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold. Keep all if no document is labelled."""
    return docs.where(
        predict_quality(F.col("text"), train_corpus_quality_model(spark, sf_dir))
        >= THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the k-NN classifier flags as toxic. Keep all if no example is toxic."""
    toxicity = predict_toxicity(
        F.col("text"), train_corpus_toxicity_model(spark, sf_dir), evidence=0
    )
    return docs.where(toxicity["score"] < THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping each group's smallest id. Texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering each copy in a new ``epoch`` column."""
    weights = assign_cyclic_weights(docs.select("source"), SOURCE_WEIGHTS)
    return build_mixed_dataset(docs, weights, word_count(F.col("text")))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to storage after each one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_scratch(stage(spark, docs, sf_dir), name)
    return docs
