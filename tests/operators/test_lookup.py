"""Tests for latest-record deduplication and lookup joins."""

from random import Random

import pytest
from pyspark.sql import functions as F

from coursemill.operators import skew
from coursemill.operators.latest import get_latest_per_key, get_latest_with_aggregates
from coursemill.operators.lookup import DuplicateKeyError, enrich, require_unique_keys
from coursemill.operators.skew import (
    PART_ROWS_SETTING,
    POSITION_COLUMN,
    JoinSide,
    find_hot_keys,
    positioned,
    presample_rows,
)
from coursemill.session import temporary_settings
from coursemill.workspace import materialize
from tests.support.compare import (
    assert_rows,
    largest_partition_share,
    count_row_occurrences,
    physical_plan,
)


@pytest.fixture
def versions(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        ("a", None, 10, "untimed"),
    ]
    rows += [
        ("b", None, 3, "first"),
        ("b", None, 4, "second"),
        ("b", None, 4, "second"),
    ]
    return spark.createDataFrame(
        rows, "key string, changed_at int, change_id int, value string"
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have key 0 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END AS key"
    df = spark.range(4_000, numPartitions=8).selectExpr("id AS change_id", key_expr)
    return positioned(materialize(df, "skewed"))


@pytest.fixture
def lookup(spark):
    return spark.range(2_000).selectExpr("nullif(id div 2, 7) AS key", "id AS value")


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_row_is_independent_of_partitioning(versions, partitions):
    latest_df = get_latest_per_key(versions.repartition(partitions), ["key"])
    assert_rows(latest_df, [("a", 2, 2, None), ("b", None, 4, "second")])


def test_aggregates_include_all_versions(versions):
    latest_df = get_latest_with_aggregates(versions, ["key"], rows=F.count("*"))
    assert_rows(latest_df, [("a", 2, 2, None, 4), ("b", None, 4, "second", 3)])


def test_window_group_limit_is_applied_before_shuffle(versions):
    pre_shuffle_plan = physical_plan(get_latest_per_key(versions, ["key"])).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_composite_keys_match_on_all_columns_and_never_on_null(spark):
    df = spark.createDataFrame(
        [("a", "1"), ("a", "2"), ("a", None)], "x string, y string"
    )
    lookup_df = spark.createDataFrame(
        [("a", "1", 5), ("a", None, 6)], "p string, q string, v int"
    )
    enriched_df = enrich(df, lookup_df, {"x": "p", "y": "q"})
    assert_rows(enriched_df, [("a", "1", 5), ("a", "2", None), ("a", None, None)])


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    (hot_keys,) = find_hot_keys(JoinSide(skewed, ["key"]))
    salted_df = enrich(skewed, lookup, ["key"], how, hot_keys)
    assert len(hot_keys.parts) == 2
    assert count_row_occurrences(salted_df) == count_row_occurrences(
        skewed.join(lookup, "key", how).select(*salted_df.columns)
    )


@pytest.mark.usefixtures("as_at_scale")
def test_salting_distributes_duplicate_rows_across_partitions(spark, skewed, lookup):
    skewed = skewed.drop("change_id")
    (hot_keys,) = find_hot_keys(JoinSide(skewed, ["key"]))
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert largest_partition_share(enrich(skewed, lookup, ["key"])) > 0.5
        assert (
            largest_partition_share(enrich(skewed, lookup, ["key"], hot=hot_keys)) < 0.2
        )


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_handles_hot_keys_on_both_sides(spark, how):
    df = spark.range(300).selectExpr(
        "id AS change_id", "nullif(greatest(id - 150, 0), 9) AS key"
    )
    lookup_df = spark.range(400).selectExpr(
        "if(id < 300, id % 2, id - 200) key", "id % 3 value"
    )
    hot_keys = find_hot_keys(JoinSide(df, ["key"]), JoinSide(lookup_df, ["key"]))
    # With only three distinct positions, most salt buckets for the lookup's hot keys are empty.
    join_inputs = df.withColumn(POSITION_COLUMN, df.change_id), lookup_df.withColumn(
        POSITION_COLUMN, lookup_df.value
    )
    salted_df = enrich(*join_inputs, ["key"], how, *hot_keys).drop(POSITION_COLUMN)
    assert [len(side_hot_keys.parts) for side_hot_keys in hot_keys] == [1, 2]
    assert count_row_occurrences(salted_df) == count_row_occurrences(
        df.join(lookup_df, "key", how).select(*salted_df.columns)
    )


@pytest.mark.usefixtures("as_at_scale")
def test_null_key_row_is_not_duplicated_when_null_is_hot_in_lookup(spark, skewed):
    null_key_df = spark.createDataFrame([(None,)], "key long")
    (hot_keys,) = find_hot_keys(JoinSide(skewed, ["key"]))
    assert_rows(
        enrich(null_key_df, skewed, ["key"], hot_in_lookup=hot_keys), [(None, None)]
    )


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("seed", range(3))
def test_salted_join_matches_unsalted_join_when_most_composite_keys_are_hot(
    spark, seed
):
    rng, codes = Random(seed), [None, "", "1", "2"]

    def create_join_input(value_column):
        rows = [
            (rng.choice(codes), rng.choice(codes), rng.randrange(3)) for _ in range(50)
        ]
        df = spark.createDataFrame(rows, f"a string, b string, {value_column} int")
        return positioned(materialize(df, value_column))

    left_df = create_join_input("ours")
    right_df = create_join_input("theirs")
    join_keys = ["a", "b"]
    with temporary_settings(spark, {PART_ROWS_SETTING: "1"}):
        hot_keys = find_hot_keys(
            JoinSide(left_df, join_keys), JoinSide(right_df, join_keys)
        )
    salted_df = enrich(left_df, right_df, join_keys, "left", *hot_keys).drop(
        POSITION_COLUMN
    )
    assert count_row_occurrences(salted_df) == count_row_occurrences(
        left_df.join(right_df, join_keys, "left").drop(POSITION_COLUMN)
    )


@pytest.mark.usefixtures("as_at_scale")
def test_single_row_fan_out_is_distributed_across_partitions(spark, skewed):
    single_row_df = spark.range(1).toDF("key")
    (hot_keys,) = find_hot_keys(JoinSide(skewed, ["key"]))
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            largest_partition_share(
                enrich(single_row_df, skewed, ["key"], hot_in_lookup=hot_keys)
            )
            < 0.2
        )


@pytest.mark.usefixtures("as_at_scale")
def test_aqe_splits_skewed_unsalted_join_between_aggregations(spark, skewed, lookup):
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, skew_join_settings):
        aggregated_lookup_df = lookup.groupBy("key").agg(F.max("value").alias("value"))
        totals_df = (
            enrich(skewed, aggregated_lookup_df, ["key"])
            .groupBy("key")
            .sum("change_id", "value")
        )
        totals_df.collect()
    assert "skew=true" in physical_plan(totals_df)


@pytest.mark.usefixtures("as_at_scale")
def test_presample_size_does_not_grow_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SAMPLE_ROWS", 1_000)
    for num_rows in (20_000, 200_000):
        df = materialize(
            spark.range(num_rows).selectExpr("if(id % 3 = 0, 0, id) AS key"), "rows"
        )
        assert 850 < presample_rows([df]).count() < 1_150
        (hot_keys,) = find_hot_keys(JoinSide(df, ["key"]))
        assert list(hot_keys.parts.values()) == [pytest.approx(333, abs=60)]


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize(("even", "shuffles"), [(False, 4), (True, 2)])
def test_unskewed_join_reuses_input_partitioning(lookup, even, shuffles):
    joined_df = enrich(
        lookup.groupBy("key").count(), lookup.groupBy("key").max(), ["key"], even=even
    )
    assert physical_plan(joined_df).count("Exchange") == shuffles


def test_duplicate_key_error_includes_lookup_name(lookup):
    with pytest.raises(DuplicateKeyError, match="prices"):
        require_unique_keys(lookup, ["key"], "prices")
    assert (
        require_unique_keys(lookup.where("key IS NULL"), ["key"], "prices").count() == 2
    )
