"""Tests for schema conformance, data profiling and dataset comparison."""

import pytest

from coursemill.operators.compare import multiset_difference, diff_snapshots
from coursemill.operators.conform import MissingColumnError, conform_to_schema
from coursemill.operators.profile import DataSet, profile_datasets
from coursemill.schema import DOUBLE, INT, LONG, STRING, build_schema
from tests.support.compare import assert_rows


def test_target_schema_sets_column_names_order_and_types(spark):
    df = spark.createDataFrame(
        [("1.5", "7", "a", "x"), ("1,5", "7.0", None, "x"), (None, None, "c", "x")],
        "Size string, number string, NAME string, unused string",
    )
    target_schema = build_schema(name=STRING, size=DOUBLE, absent=INT, number=LONG)
    conformed_df = conform_to_schema(df, target_schema, losses_into="lost")
    assert conformed_df.drop("lost").schema == target_schema
    expected = [
        ("a", 1.5, None, 7, None),
        (None, None, None, None, "number,size"),
        ("c", None, None, None, None),
    ]
    assert_rows(conformed_df, expected)


def test_missing_required_column_raises(spark):
    with pytest.raises(MissingColumnError, match="code"):
        conform_to_schema(spark.range(1), build_schema("code", id=LONG, code=STRING))


def test_profile_covers_all_columns_including_empty_datasets(spark):
    df = spark.createDataFrame(
        [(" ", 1), (" ", 1), ("", 1), (None, 1)], "A string, b int"
    )
    profile_df = profile_datasets(
        DataSet("pairs", "p", df, ["A", "b"]),
        DataSet("numbers", "n", df.select("b"), ["b"]),
        DataSet("nothing", "e", df.select("b").limit(0), ["b"]),
    )
    expected = [
        ("pairs", "a", 4, 1, 3, 1, "p"),
        ("pairs", "b", 4, 0, 0, 1, "p"),
        ("numbers", "b", 4, 0, 0, 3, "n"),
        ("nothing", "b", 0, 0, 0, 0, "e"),
    ]
    assert_rows(profile_df, expected)


def test_snapshot_diff_detects_inserts_updates_and_deletes(spark):
    schema = "key int, a string, b string"
    old_df = spark.createDataFrame(
        [(1, None, "x"), (2, None, "x"), (3, "gone", None)], schema
    )
    new_df = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (4, None, None)], schema
    )
    expected = [
        (2, "U", "", "x", "a"),
        (3, "D", "gone", None, None),
        (4, "I", None, None, None),
    ]
    assert_rows(diff_snapshots(old_df, new_df, ["key"]), expected)


def test_multiset_difference_detects_count_and_value_mismatches(spark):
    schema = "key int, value string, copies long"
    left_df = spark.createDataFrame([(1, None, 3), (None, "a", 1)], schema)
    right_df = spark.createDataFrame([(1, None, 1), (None, "b", 2)], schema)
    expected = [(1, 3, 1, 2, 0, True), (None, 1, 2, 1, 2, False)]
    assert_rows(multiset_difference(left_df, right_df, "key"), expected)
