"""Synthetic corpus helpers and edge-case rows that every operator must handle."""

import re
from pathlib import Path
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id long, text string"
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

# Nulls, blank texts, duplicate rows and IDs, and letters that require Unicode case mapping.
EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "a row without an id"),
    (None, None),
    (9004, "the very same row twice"),
    (9004, "the very same row twice"),
    (9004, "and another text under its id"),
    (9005, "ÉCOLE école İstanbul KELVIN K 😀 \x00 \x1c"),
    (-7, "one"),
]

# Invented placeholders for toxic words.
INSULTS = ["blorg", "snarf", "grumple", "dweeblet", "yuckster", "ökelpök"]

_SYLLABLES = [consonant + vowel for consonant in "dlmnprst" for vowel in "aeiou"]
VOCABULARY = [first + second for first in _SYLLABLES for second in _SYLLABLES]


def prose(dice, length):
    """Generate text with Zipf-distributed word frequencies to mimic natural language."""
    weights = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
    return " ".join(dice.choices(VOCABULARY, weights, k=length))


def junk(dice, length):
    """Generate low-quality text: all caps, excess symbols or a single repeated word."""
    words = prose(dice, length).split()
    variants = [f"{word.upper()}!!" for word in words], [f"{word}$$$" for word in words]
    return " ".join(dice.choice([*variants, words[:1] * length]))


def insulting(dice, length):
    """Generate prose containing three insults with varying case and punctuation."""
    insults = dice.choices(INSULTS, k=3)
    words = [
        *prose(dice, length).split(),
        insults[0],
        f"{insults[1].title()},",
        f"“{insults[2]}”",
    ]
    return " ".join(dice.sample(words, len(words)))


def generate_texts(count, seed=0):
    """Generate (doc_id, text) rows with prose of varying length."""
    rng = Random(seed)
    return [(doc_id, prose(rng, rng.randrange(1, 120))) for doc_id in range(count)]


def split_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    """Tokenize text into words, lowercasing ASCII letters only."""
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(pattern, lowercased)


def _to_arrow_table(rows, schema):
    schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows, schema=TEXTS_SCHEMA):
    """Create a DataFrame from the rows with at most two partitions."""
    return spark.createDataFrame(_to_arrow_table(rows, schema)).coalesce(2)


def add_conflicting_columns(df, column_names):
    """Add string columns whose names may collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})


def write_corpus(corpus_dir, **tables):
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            Path(corpus_dir) / f"{name}.parquet",
        )
    return str(corpus_dir)
