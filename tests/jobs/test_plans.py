"""Test the physical plan properties that job performance depends on."""

import re
from datetime import datetime

import pytest

from coursemill.jobs import JOBS
from coursemill.operators.skew import positioned
from coursemill.plans.dimensions.course import CourseLookups, build_course_changes
from coursemill.plans.dimensions.offer import offer_dimension
from coursemill.plans.history.snapshots import course_dim_as_of
from coursemill.plans.loads.upsert import get_latest_courses
from coursemill.session import temporary_settings
from coursemill.sources.code_maps import CodeMaps
from coursemill.sources.feeds import SPECIALITIES
from coursemill.sources.raw_zone import RawZone
from tests.support.compare import assert_rows, largest_partition_share, physical_plan
from tests.support.zones import make_change, write_zone


@pytest.fixture
def zone(spark, awkward_zone):
    return RawZone(spark, awkward_zone)


@pytest.mark.usefixtures("as_at_scale")
def test_dimension_builds_avoid_forced_broadcasts_and_python_udfs(zone):
    course_changes_df = build_course_changes(
        positioned(zone.changes(SPECIALITIES)), CourseLookups.all_versions(zone)
    )
    for df in (course_changes_df, offer_dimension(zone)):
        assert not re.search(
            "Broadcast|Cartesian|Python|SinglePartition", physical_plan(df)
        )


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize(
    "name",
    ["latest_tie_audit", "join_fanout_audit", "attribute_change_log", "catalogue_cube"],
)
def test_audits_avoid_cross_joins_and_single_partition_shuffles(
    spark, awkward_zone, name
):
    plan = physical_plan(JOBS[name](spark, awkward_zone))
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition", plan)


@pytest.mark.usefixtures("as_at_scale")
def test_hot_course_key_is_distributed_across_partitions(spark, tmp_path, monkeypatch):
    raw = write_zone(
        tmp_path,
        specialities=[
            make_change(n, espcod=str(n), espcampus="1", curcod="c")
            for n in range(2_000)
        ],
        courses=[make_change(1, curcod="c", corcod="k")],
        coordinators=[make_change(1, corcod="k", cornomechefe="Ana")],
    )
    zone = RawZone(spark, raw)
    # Broadcast the code maps to preserve the partitioning produced by the course join.
    monkeypatch.setattr(RawZone, "codes", CodeMaps(zone.codes.table.hint("broadcast")))
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        latest_df = get_latest_courses(
            zone.changes(SPECIALITIES), CourseLookups.current(zone)
        )
        for df in (latest_df, course_dim_as_of(spark, raw)):
            assert largest_partition_share(df) < 0.2
            assert_rows(df.select("ds_coordenador_curso"), [("Ana",)] * 2_000)


def test_scans_prune_unused_columns(zone):
    plan = physical_plan(zone.live(SPECIALITIES, "espcampus"))
    columns = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan).group(1)
    )
    assert set(columns) == {"change_id", "espcod", "espcampus", "tp_oper", "dt_atlz"}


def test_landing_time_filters_are_pushed_down(zone):
    plan = physical_plan(zone.landed_since(datetime(2024, 6, 1)).live(SPECIALITIES))
    assert "GreaterThanOrEqual(landed_at" in plan.partition("PushedFilters")[2]
