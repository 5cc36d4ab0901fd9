"""Text cleansing and normalization. "Space" means U+0020; other whitespace counts as content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursemill.functions.columns import ColumnLike, as_column

# Portuguese accented letters and their unaccented equivalents.
ACCENTED_LETTERS = "áàâãéêíóôõúüç"
BASE_LETTERS = "aaaaeeiooouuc"


def is_filled(text: ColumnLike) -> Column:
    """Return true unless the string is null, empty or only spaces."""
    return as_column(text).isNotNull() & (F.trim(text) != "")


def blank_to_null(text: ColumnLike) -> Column:
    """Replace blank strings with null, leaving other values untrimmed."""
    return F.when(is_filled(text), as_column(text))


def trim_to_null(text: ColumnLike) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def normalize_name(name: ColumnLike) -> Column:
    """Normalize case, accents and spacing, returning null if the result is empty."""
    normalized = F.translate(F.lower(name), ACCENTED_LETTERS, BASE_LETTERS)
    return trim_to_null(F.regexp_replace(normalized, " {2,}", " "))


def words(name: ColumnLike) -> Column:
    """Tokenize a name in any Unicode form into normalized words. Null yields an empty array."""
    without_marks = F.regexp_replace(
        F.coalesce(as_column(name), F.lit("")), r"\p{M}", ""
    )
    normalized = F.translate(F.lower(without_marks), ACCENTED_LETTERS, BASE_LETTERS)
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)
