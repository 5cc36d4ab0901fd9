"""Test jobs that have no SQL spec against exact counts and brute-force implementations."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from coursemill.plans.matching.lineage import course_family_components
from coursemill.plans.monitoring import sketches
from coursemill.specs import build_sql_spec
from tests.support import brute_force
from tests.support.compare import assert_rows, run_sql
from tests.support.zones import make_change, read_table, write_zone


@pytest.fixture(params=["sample_zone", "awkward_zone", "empty_zone"])
def zone(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, abs=max(2, 0.05 * count))


def non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def test_approx_distinct_counts_are_within_five_percent(spark, zone):
    table_names = ("specialities", "unit_mappings", "ed_history")
    tables = {name: read_table(zone, name) for name in table_names}
    report = sketches.approx_distinct_profile(spark, zone).collect()
    assert len({row[:2] for row in report}) == len(report) == 32
    for table, column, non_null_count, estimate in report:
        values = non_null_values(tables[table], column)
        assert non_null_count == len(values)
        assert estimate == (approx_count(len(set(values))) if values else 0)


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, zone):
    lags = defaultdict(list)
    for table in ("specialities", "ed_courses", "ed_history"):
        for row in run_sql(
            zone, build_sql_spec(f"{table}_timed") + " WHERE changed_at IS NOT NULL"
        ):
            lag = (row["landed_at"] - row["changed_at"]) // timedelta(seconds=1)
            lags[table, row["landed_at"].date().replace(day=1)].append(lag)
    report = sketches.approx_landing_lag_quantiles(spark, zone).collect()
    assert len({row[:3] for row in report}) == len(report) == 4 * len(lags)
    for table, month, percentile, count, lag in report:
        sorted_lags = sorted(lags[table, month])
        min_rank = bisect_left(sorted_lags, lag) + 1
        max_rank = bisect_right(sorted_lags, lag)
        tolerance = 0.002 * count + 1
        assert count == len(sorted_lags) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, zone):
    report = sketches.approx_hot_keys(spark, zone).collect()
    for feed, columns in sketches.JOIN_KEYS.items():
        for column in columns:
            counts = Counter(non_null_values(read_table(zone, feed.name), column))
            hot_keys = {
                row.key_value: row for row in report if row.column_name == column
            }
            row_count = counts.total()
            assert {
                key for key, count in counts.items() if count >= 0.01 * row_count
            } <= set(hot_keys)
            for key, row in hot_keys.items():
                assert (
                    row.filled_count == row_count and counts[key] >= 0.005 * row_count
                )
                assert row.row_estimate == pytest.approx(
                    counts[key], abs=0.0025 * row_count
                )


def test_rolling_distinct_counts_are_within_five_percent(spark, zone):
    keys_by_day = defaultdict(list)
    for row in read_table(zone, "specialities"):
        keys_by_day[row["landed_at"].date()].append(row["espcod"])
    report = sketches.approx_rolling_changed_keys(spark, zone).collect()
    assert sorted(row[:2] for row in report) == [
        (d, n) for d in sorted(keys_by_day) for n in (1, 7, 30)
    ]
    for day, window_days, row_count, estimate in report:
        keys = [
            key
            for offset in range(window_days)
            for key in keys_by_day[day - timedelta(days=offset)]
        ]
        assert row_count == len(keys) and estimate == approx_count(
            len(set(keys) - {None})
        )


def test_rolling_windows_reuse_stored_sketches_for_earlier_days(spark, tmp_path):
    output = str(tmp_path / "summaries")
    first_day = [make_change(1, espcod="a"), make_change(2, espcod="b")]
    second_day = [make_change(3, landed="2024-01-02", espcod="a")]
    earlier_zone = write_zone(tmp_path / "earlier", specialities=first_day)
    later_zone = write_zone(tmp_path / "later", specialities=second_day)
    sketches.approx_rolling_changed_keys(spark, earlier_zone, output)
    report = sketches.approx_rolling_changed_keys(
        spark, later_zone, output, date(2024, 1, 2), [7]
    )
    assert_rows(report, [(date(2024, 1, 1), 7, 2, 2), (date(2024, 1, 2), 7, 3, 2)])


def test_course_families_match_connected_components(spark, zone):
    edges = []
    for row in read_table(zone, "specialities"):
        node, registry_code = ("speciality", row["espcod"]), row["espcodmec"] or ""
        neighbours = [node]
        if (row["curcod"] or "").strip(" "):
            neighbours.append(("course", row["curcod"]))
        if (
            re.fullmatch(r" *\+?[0-9]+ *", registry_code)
            and 0 < int(registry_code) < 2**63
        ):
            neighbours.append(("registry", int(registry_code)))
        edges += [
            (node, neighbour) for neighbour in neighbours if row["espcod"] is not None
        ]
    expected = []
    for component in brute_force.find_connected_components(edges):
        family = sorted(
            code for node_type, code in component if node_type == "speciality"
        )
        expected += [(code, family[0], len(family)) for code in family]
    assert_rows(course_family_components(spark, zone), expected)
