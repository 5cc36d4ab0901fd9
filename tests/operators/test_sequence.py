"""Test sliced windows and temporal joins against standard windows and joins."""

from datetime import datetime, timedelta
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coursemill.operators.as_of import interval_join
from coursemill.operators.sequence import (
    KeyOrder,
    next_non_null,
    previous_non_null,
    remaining_sum,
    running_max,
    running_sum,
)
from coursemill.operators.statistics import exact_medians
from coursemill.plans.history.coordinators import coordinator_timeline
from coursemill.session import temporary_settings
from tests.support.compare import (
    assert_matches_spec,
    assert_rows,
    largest_partition_share,
    count_row_occurrences,
)
from tests.support.zones import make_change, write_zone

pytestmark = pytest.mark.usefixtures("as_at_scale")


def reference_window(first=Window.unboundedPreceding, last=Window.unboundedFollowing):
    return Window.partitionBy("key").orderBy("step").rowsBetween(first, last)


@pytest.fixture
def steps(spark):
    """Return rows with hot keys 0 and null. Values are sparse, so many slices are all null."""
    return spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 200 END AS key",
        "id AS step",
        "if(pmod(hash(id), 7) = 0, pmod(hash(id, 1), 100), NULL) AS value",
    )


def test_sliced_aggregates_match_standard_windows(steps):
    key_order = KeyOrder.sampled(["key"], ["step"], steps)
    sliced_df = key_order.scan(
        steps,
        previous=previous_non_null("value"),
        following=next_non_null("value"),
        running_max=running_max("value"),
        running_sum=running_sum("value"),
        remaining_sum=remaining_sum("value"),
    )
    expected_df = steps.select(
        "*",
        F.last("value", ignorenulls=True).over(reference_window(last=-1)),
        F.first("value", ignorenulls=True).over(reference_window(first=1)),
        F.max("value").over(reference_window(last=0)),
        F.sum("value").over(reference_window(last=0)),
        F.sum("value").over(reference_window(first=0)),
    )
    assert key_order.most_cuts > 20
    assert count_row_occurrences(sliced_df) == count_row_occurrences(expected_df)


@pytest.mark.parametrize("copies", [1, 500])
def test_scan_distinct_removes_any_number_of_duplicates(steps, copies):
    duplicates_df = steps.where("step = 30").select(
        "*", F.explode(F.array_repeat(F.lit(0), copies))
    )
    df = steps.union(duplicates_df.drop("col"))
    key_order = KeyOrder.sampled(["key"], ["step"], df)
    expected_df = steps.select(
        "*", F.last("value", ignorenulls=True).over(reference_window(last=-1))
    )
    assert key_order.has_hot_copies == (copies > 1)
    assert count_row_occurrences(
        key_order.scan_distinct(df, before=previous_non_null("value"))
    ) == count_row_occurrences(expected_df)


def test_single_key_is_distributed_across_partitions(spark):
    df = spark.range(4_000).selectExpr("id div 4000 AS key", "id AS step")
    key_order = KeyOrder.sampled(["key"], ["step"], df)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            largest_partition_share(
                key_order.scan(df, before=previous_non_null("step"))
            )
            < 0.25
        )


def test_as_of_join_selects_latest_version_at_or_before_row_time(spark):
    rng = Random(1)
    keys = ["hot"] * 4 + ["a", "b", "c", None]
    times = [*range(40), None]
    rows = [
        (change_id, rng.choice(keys), rng.choice(times)) for change_id in range(300)
    ]
    versions = [
        (*row, rng.choice(["x", "y", "z", None])) for row in rng.sample(rows, 90)
    ]

    def get_value_as_of(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (t, n, v)
            for n, k, t, v in versions
            if k == key and t is not None and t <= time
        ]
        return max(candidates)[2] if candidates else None

    schema = "change_id int, key string, changed_at int"
    joined_df = interval_join(
        spark.createDataFrame(rows + rows[:20], schema),
        spark.createDataFrame(versions, f"{schema}, value string"),
        "key",
        "changed_at",
        take=["value"],
        row_id=["change_id"],
    )
    assert_rows(joined_df, [(*row, get_value_as_of(*row[1:])) for row in rows])


def test_interval_can_span_multiple_version_pages(spark, tmp_path):
    def format_timestamp(offset_hours):
        return (
            f"{datetime(2024, 1, 1) + timedelta(hours=offset_hours):%m/%d/%Y %H:%M:%S}"
        )

    name_changes = [
        make_change(n, format_timestamp(n), corcod="7", cornomechefe=f"name {n // 2}")
        for n in range(5, 200)
    ]
    assignments = [
        (0, "a", "7"),
        (150, "a", "8"),
        (64, "b", "7"),
        (66, "b", None),
        (70, "b", "7"),
    ]
    courses = [
        make_change(n, format_timestamp(n), curcod=course, corcod=code)
        for n, course, code in assignments
    ]
    zone = write_zone(tmp_path, coordinators=name_changes, courses=courses)
    assert_matches_spec(coordinator_timeline(spark, zone), zone, "coordinator_timeline")


def test_medians_are_exact(spark):
    rng = Random(2)
    group_sizes = {"one": 1, "two": 2, "odd": 301, None: 300}
    groups = {
        name: [float(rng.randrange(90)) for _ in range(n)]
        for name, n in group_sizes.items()
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "kind string, value double")
    expected = [(name, median(values)) for name, values in groups.items()]
    assert_rows(exact_medians(df, "kind", "value", "median"), expected)
