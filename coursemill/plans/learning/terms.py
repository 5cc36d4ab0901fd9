"""Extract and spell-correct the subject terms in course names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.columns import ColumnLike
from coursemill.functions.text import words
from coursemill.operators.lookup import enrich
from coursemill.operators.similarity import find_edit_distance_pairs
from coursemill.workspace import materialize

# Portuguese degree names and stop words, in lower case and without accents.
DEGREE_WORDS = (
    "bacharelado",
    "doutorado",
    "especializacao",
    "extensao",
    "licenciatura",
    "mestrado",
    "tecnico",
    "tecnologia",
)
STOP_WORDS = ("com", "da", "das", "de", "do", "dos", "e", "em", "para")

MAX_TYPOS = 2
_LETTERS_PER_TYPO = 3

# A word is treated as a typo if a similar word is at least this many times as frequent.
_TYPO_FREQUENCY_RATIO = 10


def extract_name_terms(name: ColumnLike) -> Column:
    """Return a name's words in order, removing stop words and a fuzzy-matched leading degree.

    The last word is always kept, so the result is empty only if the name has no words.
    """
    degrees = F.lit(list(DEGREE_WORDS))

    def filter_terms(name_words: Column) -> Column:
        def is_term(word: Column, position: Column) -> Column:
            is_degree = F.exists(
                degrees, lambda degree: F.levenshtein(word, degree, MAX_TYPOS) >= 0
            )
            is_excluded = word.isin(*STOP_WORDS) | ((position == 0) & is_degree)
            return ~is_excluded | (position == F.size(name_words) - 1)

        return F.filter(name_words, is_term)

    # Bind the word array to a lambda argument so it is evaluated once rather than once per word.
    return F.transform(F.array(words(name)), filter_terms)[0]


def with_typos_corrected(names_df: DataFrame) -> DataFrame:
    """Given distinct ``terms`` and their ``count``, add the spell-corrected terms as ``topic``.

    A rare word is replaced by its closest, much more frequent match. Unmatched words are kept.
    """
    names_df = names_df.withColumn("name", F.xxhash64("terms"))
    exploded_df = names_df.select(
        "name", "count", F.posexplode("terms").alias("place", "text")
    )
    word_counts_df = materialize(
        exploded_df.groupBy("text").agg(F.sum("count").alias("uses")), "word-uses"
    )
    frequent_df = word_counts_df.where(F.col("uses") >= _TYPO_FREQUENCY_RATIO).toDF(
        "other", "other_uses"
    )
    candidates_df = find_edit_distance_pairs(
        word_counts_df.select("text"), frequent_df.select("other")
    )
    corrections_df = (
        enrich(
            enrich(candidates_df, word_counts_df, ["text"], "inner"),
            frequent_df,
            ["other"],
            "inner",
        )
        .where(F.col("distance") * _LETTERS_PER_TYPO <= F.length("text"))
        .where(F.col("uses") * _TYPO_FREQUENCY_RATIO <= F.col("other_uses"))
        .groupBy("text")
        .agg(
            F.min(F.struct("distance", -F.col("other_uses"), "other")).other.alias(
                "meant"
            )
        )
    )
    indexed_word = F.struct("place", F.coalesce("meant", "text").alias("word"))
    topic = F.array_distinct(F.sort_array(F.collect_list(indexed_word)).word).alias(
        "topic"
    )
    topics_df = enrich(exploded_df, corrections_df, ["text"]).groupBy("name").agg(topic)
    return enrich(names_df, topics_df, ["name"], "inner", even=True).drop("name")
