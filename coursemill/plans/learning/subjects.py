"""Cluster course names into subject areas to build a draft taxonomy for both sources."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.text import trim_to_null
from coursemill.operators.lookup import enrich
from coursemill.operators.stack import union_by_name
from coursemill.plans.learning.models import hash_tokens
from coursemill.plans.learning.terms import extract_name_terms, with_typos_corrected
from coursemill.schema import INT
from coursemill.sources.feeds import COURSE_FEEDS
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import materialize

# Number of hash buckets for word and character trigram features.
NUM_FEATURES = 2**13

# In Portuguese the leading word names the field of study, and the others qualify it.
LEADING_WORD_WEIGHT = 5


def course_subject_clusters(
    spark: SparkSession, raw: RawLocation, clusters: int = 64
) -> DataFrame:
    """Assign every active course from both sources to a subject area.

    Names are spell-corrected, vectorised as TF-IDF over words and character trigrams, and
    clustered by k-means with cosine distance. Each cluster is labelled with its most frequent
    leading word. Clusters with the same label form one ``subject``, so overestimating ``clusters``
    is harmless. Only courses without a name get nulls.
    """
    courses_df = materialize(_get_active_courses(RawZone(spark, raw)), "courses")
    names_df = materialize(
        with_typos_corrected(courses_df.groupBy("terms").count()), "names"
    )
    topics_df = names_df.groupBy("topic").agg(F.sum("count").alias("uses"))
    clustered_df = _cluster_topics(materialize(topics_df, "topics"), clusters)
    subjects_df = (
        clustered_df.groupBy("cluster_id", F.get("topic", 0).alias("word"))
        .agg(F.sum("uses").alias("uses"))
        .groupBy("cluster_id")
        .agg(F.min(F.struct(-F.col("uses"), "word"))["word"].alias("subject"))
    )
    taxonomy_df = enrich(
        names_df, enrich(clustered_df, subjects_df, ["cluster_id"]), ["topic"], "inner"
    )
    labelled_df = enrich(
        courses_df, taxonomy_df.select("terms", "cluster_id", "subject"), ["terms"]
    )
    return labelled_df.drop("terms")


def _get_active_courses(zone: RawZone) -> DataFrame:
    courses_df = union_by_name(
        zone.live(source.feed, source.name_column).select(
            F.lit(source.id).cast("bigint").alias("id_sistema_origem"),
            F.col(source.feed.key[0]).alias("cd_curso"),
            F.col(source.name_column).alias("ds_curso"),
        )
        for source in COURSE_FEEDS
    )
    # If a name has no words, such as "???", fall back to the whole name as a single term.
    terms = extract_name_terms("ds_curso")
    fallback = F.array_compact(F.array(trim_to_null("ds_curso")))
    return courses_df.withColumn(
        "terms", F.coalesce(F.nullif(terms, F.array()), fallback)
    )


def _extract_word_features(word: Column) -> Column:
    """Pad a word with boundary markers and return its character trigrams plus the padded word."""
    padded = F.concat(F.lit("<"), word, F.lit(">"))
    starts = F.sequence(F.lit(1), F.length(word))
    return F.array_append(
        F.transform(starts, lambda start: F.substring(padded, start, 3)), padded
    )


def _cluster_topics(topics_df: DataFrame, clusters: int) -> DataFrame:
    """Add ``cluster_id`` using k-means, weighting each topic by its course count."""
    if topics_df.isEmpty():
        return topics_df.withColumn("cluster_id", F.lit(None).cast(INT))
    boosted_terms = F.concat(
        F.array_repeat(F.get("topic", 0), LEADING_WORD_WEIGHT - 1), "topic"
    )
    tokens_df = topics_df.withColumn(
        "tokens", F.flatten(F.transform(boosted_terms, _extract_word_features))
    )
    # Add an empty document so that tokens present in every topic still get a non-zero IDF.
    empty_doc_df = topics_df.sparkSession.range(1).select(
        F.array().cast("array<string>").alias("tokens")
    )
    idf = IDF(inputCol="features", outputCol="weighted")
    idf = idf.fit(hash_tokens(union_by_name([tokens_df, empty_doc_df]), NUM_FEATURES))
    vectors_df = idf.transform(hash_tokens(tokens_df, NUM_FEATURES)).select(
        *topics_df.columns, "weighted"
    )
    vectors_df = materialize(vectors_df, "topic-vectors")
    model = KMeans(
        k=clusters,
        featuresCol="weighted",
        distanceMeasure="cosine",
        weightCol="uses",
        predictionCol="cluster_id",
        maxIter=10,
        seed=7,
    ).fit(vectors_df)
    return model.transform(vectors_df).drop("weighted")
