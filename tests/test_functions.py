"""Tests for column expressions. All malformed values are synthetic."""

from datetime import date, datetime
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from coursemill.functions.codes import map_code
from coursemill.functions.columns import all_not_null
from coursemill.functions.keys import fill_null_key, published_key, surrogate_key
from coursemill.functions.numbers import months_to_semesters, to_integer, to_number
from coursemill.functions.text import blank_to_null, trim_to_null, normalize_name, words
from coursemill.functions.times import (
    timestamp_to_date,
    elapsed_seconds,
    parse_timestamp,
    parse_timestamp_with_fallback,
)
from coursemill.plans.learning.terms import extract_name_terms, with_typos_corrected
from tests.support.awkward import INVALID_TIMESTAMPS
from tests.support.compare import records


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's result for each value of the ``text`` column."""

    def assert_expression_results(expression, expected):
        df = spark.createDataFrame([(text,) for text in expected], "text string")
        actual = records(df.withColumn("value", expression))
        assert {row["text"]: row["value"] for row in actual} == expected

    return assert_expression_results


def digest(text):
    return md5(text.encode()).hexdigest()


@pytest.mark.usefixtures("foreign_time_zone")
def test_parses_timestamps_as_utc_with_fractional_seconds(check):
    expected = {
        "03/04/2024 05:06:07": datetime(2024, 3, 4, 5, 6, 7),
        "03/04/2024 05:06:07.1": datetime(2024, 3, 4, 5, 6, 7, 100_000),
        "02/29/2024 23:59:59.123": datetime(2024, 2, 29, 23, 59, 59, 123_000),
        "03/10/2024 02:30:00": datetime(2024, 3, 10, 2, 30),
        "12/31/1969 23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500_000),
        "12/31/9999 00:00:00": datetime(9999, 12, 31),
    }
    check(parse_timestamp("text"), expected)


def test_invalid_timestamps_parse_to_null(check):
    invalid_dates = [
        "02/29/2023 00:00:00",
        "00/01/2024 00:00:00",
        "01/01/0000 00:00:00",
    ]
    check(parse_timestamp("text"), dict.fromkeys(INVALID_TIMESTAMPS + invalid_dates))


def test_fallback_uses_first_matching_timestamp_format(check):
    expected = {
        "03/04/2024 05:06:07": 1,
        "2024-03-04 05:06:07": 2,
        "13/04/2024 05:06:07": 3,
        "03/04/2024": 4,
        "13/04/2024": None,
    }
    check(parse_timestamp_with_fallback("text")["format_no"], expected)


@pytest.mark.parametrize(
    "layout", ["MM/yyyy", "MM/dd/yyyy HH:mm", "yyyy-MM-dd'T'HH:mm:ss"]
)
def test_rejects_unsupported_timestamp_formats(layout):
    with pytest.raises(ValueError, match="layout"):
        parse_timestamp("text", layout)


@pytest.mark.usefixtures("foreign_time_zone")
def test_datetime_arithmetic_uses_utc_and_rounds_down(check):
    check(
        timestamp_to_date(parse_timestamp("text")),
        {"01/01/2024 00:30:00": date(2024, 1, 1)},
    )
    lag_seconds = elapsed_seconds(
        parse_timestamp("text"), F.timestamp_seconds(F.lit(10))
    )
    check(lag_seconds, {"01/01/1970 00:00:08.5": 1, "01/01/1970 00:00:10.5": -1})


def test_casts_only_well_formed_numbers(check):
    malformed = [
        "12,5",
        "48 meses",
        "1e3",
        "NaN",
        "12d",
        "6.",
        ".5",
        "7\n",
        "9" * 400,
        "",
        None,
    ]
    check(to_number("text"), {" +12.5 ": 12.5, "-1": -1.0} | dict.fromkeys(malformed))
    check(to_integer("text", "int"), {" 007": 7, "1.0": None, "2147483648": None})


def test_semesters_round_up(check):
    expected = {
        "24": 4.0,
        "23": 4.0,
        "12.5": 3.0,
        "-1": 0.0,
        "6" + "0" * 20: 1e20,
        None: None,
    }
    check(months_to_semesters(to_number("text")), expected)


def test_only_spaces_count_as_blank(check):
    check(trim_to_null("text"), {" a  b ": "a  b", "\t": "\t", "  ": None, None: None})
    check(blank_to_null("text"), {" a ": " a ", "": None, "  ": None})


def test_normalizes_and_tokenizes_names(check):
    check(
        normalize_name("text"),
        {" GESTÃO   Pública ": "gestao publica", "Ñ": "ñ", " ": None},
    )
    check(words("text"), {"Gestão - Pública": ["gestao", "publica"], None: []})


def test_name_terms_exclude_degrees_and_keep_short_words(check):
    expected = {
        "Bachareldo em Física de Tecnologia": ["fisica", "tecnologia"],
        None: [],
    }
    expected |= {"Física I": ["fisica", "i"], "Física II": ["fisica", "ii"]}
    check(extract_name_terms("text"), expected | {"Mestrado": ["mestrado"]})


def test_corrects_typos_of_common_words_and_preserves_rare_words(spark):
    corrections = {
        "fsica rara": "fisica rara",
        "musiac": "musica",
        "arte ante": "arte",
        "aula": "aula",
    }
    common_words = {word: word for word in ("musica", "fisica", "arte")}
    rows = [
        (name.split(), 10 if name in common_words else 1)
        for name in corrections | common_words
    ]
    topics = with_typos_corrected(
        spark.createDataFrame(rows, ["terms", "count"])
    ).collect()
    assert {
        " ".join(row.terms): " ".join(row.topic) for row in topics
    } == corrections | common_words


def test_published_key_skips_null_code_and_surrogate_key_propagates_it(check):
    check(
        published_key(2, "text"),
        {"é ": digest("2-é "), "": digest("2-"), None: digest("2")},
    )
    check(surrogate_key(2, "text"), {"é ": digest("2-é "), None: None})
    check(fill_null_key(surrogate_key(2, "text")), {None: "-2"})


def test_composite_surrogate_keys_do_not_collide(spark):
    codes_df = spark.createDataFrame(
        [("1-2", "3"), ("1", "2-3"), (None, "3")], "a string, b string"
    )
    keys_df = codes_df.select(surrogate_key(3, "a", "b"))
    first, second, incomplete = (row[0] for row in keys_df.collect())
    assert None not in (first, second) and first != second and incomplete is None


def test_null_and_unknown_codes_have_separate_defaults(check):
    check(map_code("text", {"a": "A"}), {"a": "A", "b": None, None: None})
    check(
        map_code("text", {"a": "A", None: "-"}, unknown="?"),
        {"a": "A", "b": "?", None: "-"},
    )
    check(map_code("text", {}), {"a": None})


def test_supports_special_characters_in_column_names(spark):
    assert spark.range(1).toDF("a `b`.c").where(all_not_null("a `b`.c")).count() == 1
