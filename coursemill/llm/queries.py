"""Table-level queries for each corpus operator, using the same settings as the pipeline.

A corpus directory contains the ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``pages`` tables, each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm.decontamination import find_contamination
from coursemill.llm.frames import read_table, checkpoint_to_scratch
from coursemill.llm.language_model import score_texts
from coursemill.llm.licences import scan_licences
from coursemill.llm.main_text import extract_main_text
from coursemill.llm.mixing import mix_sources, assign_cyclic_weights, word_count
from coursemill.llm.neighbours import find_nearest_neighbours
from coursemill.llm.quality import QualityModel, fit_quality_model, predict_quality
from coursemill.llm.simhash import find_near_duplicate_groups
from coursemill.llm.toxicity import ToxicityModel, fit_toxicity_model, predict_toxicity
from coursemill.llm.warc import read_archives, write_archives
from coursemill.workspace import new_scratch_path


class HoldOut(NamedTuple):
    """A deterministic hold-out split based on the CRC-32 of ``doc_id`` cast to a string."""

    modulus: int
    remainder: int

    def contains(self) -> Column:
        """Return a predicate that is true for held-out rows and null where ``doc_id`` is null."""
        checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
        return checksum % self.modulus == self.remainder

    def training_labels(
        self, spark: SparkSession, corpus: str, column: str
    ) -> DataFrame:
        """Read ``doc_id`` and the given label column, excluding held-out rows."""
        return (
            read_table(spark, corpus, "labels")
            .where(~self.contains())
            .select("doc_id", column)
        )


LANGUAGE_MODEL_HOLD_OUT = HoldOut(7, 2)
TOXICITY_HOLD_OUT = HoldOut(4, 2)
QUALITY_HOLD_OUT = HoldOut(5, 0)

# Classifiers predict label 1 at or above this probability.
THRESHOLD = 0.3

SOURCE_WEIGHTS = (1, 2, 3)


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    is_held_out = LANGUAGE_MODEL_HOLD_OUT.contains()
    scores = score_texts(read_table(spark, corpus, "documents"), ~is_held_out)
    metric_columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scores.select("doc_id", is_held_out.alias("held_out"), *metric_columns)


def train_corpus_toxicity_model(spark: SparkSession, corpus: str) -> ToxicityModel:
    """Train a toxicity model on three quarters of the corpus's labelled documents."""
    labels = TOXICITY_HOLD_OUT.training_labels(spark, corpus, "toxic")
    return fit_toxicity_model(read_table(spark, corpus, "documents"), labels)


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's toxicity probability, with its cue words and nearest examples."""
    documents = read_table(spark, corpus, "documents")
    model = train_corpus_toxicity_model(spark, corpus)
    scored = documents.select(
        "doc_id", predict_toxicity(F.col("text"), model).alias("toxicity")
    )
    prediction_columns = _prediction_columns(TOXICITY_HOLD_OUT, F.col("toxicity.score"))
    return scored.select(*prediction_columns, "toxicity.cues", "toxicity.examples")


def train_corpus_quality_model(spark: SparkSession, corpus: str) -> QualityModel:
    """Train a quality model on four fifths of the corpus's labelled documents."""
    labels = QUALITY_HOLD_OUT.training_labels(spark, corpus, "quality")
    return fit_quality_model(read_table(spark, corpus, "documents"), labels)


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    documents = read_table(spark, corpus, "documents")
    model = train_corpus_quality_model(spark, corpus)
    scored = documents.select(
        "doc_id", predict_quality(F.col("text"), model).alias("quality")
    )
    return scored.select(*_prediction_columns(QUALITY_HOLD_OUT, F.col("quality")))


def _prediction_columns(hold_out: HoldOut, score: Column) -> list[Column]:
    predicted = (score >= THRESHOLD).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        hold_out.contains().alias("held_out"),
        score.alias("score"),
        predicted,
    ]


def embedding_neighbours(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, corpus, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, corpus, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def simhash_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, corpus, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_licences(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the licences detected in each document and the location of each match."""
    scanned = scan_licences(read_table(spark, corpus, "documents"))
    return scanned.select("doc_id", "licence", "dice", "licence_matches")


def archived_pages(
    spark: SparkSession, corpus: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new directory, then read them back with validation."""
    output = output or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, corpus, "pages"), output)
    fields = F.col("fields")
    return read_archives(spark, output).select(
        fields["warc-page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        fields["warc-refers-to-page-id"].cast("long").alias("refers_to"),
    )


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Summarise benchmark contamination per document: overlapping words and matched items."""
    documents, benchmark = (
        read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2, 3."""
    size = word_count(F.col("text")).alias("size")
    doc_sizes = checkpoint_to_scratch(
        read_table(spark, corpus, "documents").select("doc_id", "source", size), "sizes"
    )
    weights = assign_cyclic_weights(doc_sizes.select("source"), SOURCE_WEIGHTS)
    n_sampled_words = (F.col("mix.copies") * F.col("size")).alias("taken")
    mixed = mix_sources(doc_sizes, weights, F.col("size"))
    return mixed.select(
        "doc_id", "size", "mix.source_size", "mix.target", n_sampled_words, "mix.copies"
    )
