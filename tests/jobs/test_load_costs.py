"""Test the shuffle and write costs of batch loads when lookups are too large to broadcast."""

import pyarrow.parquet as pq
import pytest

from coursemill.operators.skew import positioned
from coursemill.plans.dimensions.course import CourseLookups, build_course_changes
from coursemill.plans.loads import batch
from coursemill.plans.loads.backfill import backfill_course_dimension
from coursemill.sinks.folders import publish_folder
from coursemill.sources.code_maps import CodeMaps
from coursemill.sources.feeds import SPECIALITIES
from coursemill.sources.landing import write_landing_batches
from coursemill.sources.raw_zone import RawZone
from tests.support.compare import (
    assert_matches_spec,
    largest_partition_share,
    count_shuffles_per_column,
)
from tests.support.zones import make_change, list_data_files, append_file, write_zone

pytestmark = pytest.mark.usefixtures("as_at_scale")


@pytest.fixture
def zone(spark, tmp_path, monkeypatch):
    """Create two months of data with a hot speciality key across courses, plus duplicate and missing keys."""
    course_codes = ["c", "d", "nameless", "unknown", None]
    speciality_codes = ["hot"] * 1_000 + ["twice", "unmapped", None] * 10
    changes = [
        make_change(
            n,
            landed=f"2024-0{n % 2 + 1}-01",
            espcod=code,
            espcampus="U",
            curcod=course_codes[n % 5],
        )
        for n, code in enumerate(speciality_codes)
    ]
    raw = write_zone(
        tmp_path / "raw",
        specialities=changes + changes[-7:],
        unit_mappings=[
            make_change(
                n,
                cd_unidade="U",
                cd_especialidade=code,
                ds_especialidade_mkt=f"name {n}",
            )
            for n, code in enumerate(["hot", "twice", "twice", "unused", None])
        ],
        courses=[
            make_change(n, curcod=code, corcod=str(n))
            for n, code in enumerate(course_codes[:3])
        ],
        coordinators=[
            make_change(n, corcod=str(n), cornomechefe=f"person {n}") for n in range(2)
        ],
    )
    zone = RawZone(spark, raw)
    # Code maps stay small enough to broadcast regardless of feed size.
    monkeypatch.setattr(RawZone, "codes", CodeMaps(zone.codes.table.hint("broadcast")))
    return zone


def backfill(spark, raw, output):
    write_landing_batches(RawZone(spark, raw).rows(SPECIALITIES), f"{output}/landing")
    backfill_course_dimension(spark, raw, f"{output}/landing", output)


@pytest.mark.parametrize("load", [backfill, batch.course_dim_batch_build])
def test_shuffles_each_batch_once_without_reshuffling_mappings(
    spark, zone, tmp_path, monkeypatch, load
):
    output, shuffles = str(tmp_path / "output"), []

    def count_shuffles_and_publish(df, path, **kwargs):
        if path.endswith("dimension"):
            counts = count_shuffles_per_column(df)
            shuffles.append((counts["espdesc"], counts["ds_especialidade_mkt"]))
        return publish_folder(df, path, **kwargs)

    monkeypatch.setattr(batch, "publish_folder", count_shuffles_and_publish)
    load(spark, zone.location, output)
    dimension_df = batch.read_course_dimension(spark, output)
    assert_matches_spec(dimension_df, zone.location, "course_dim_batch_build")
    assert shuffles == [(1, 0), (1, 0)]
    written_files = list_data_files(f"{output}/landing") | list_data_files(
        f"{output}/dimension"
    )
    footers = [
        footer for footer in map(pq.read_metadata, written_files) if footer.num_rows
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_single_load_shuffles_changes_once(zone):
    changes_df = positioned(zone.changes(SPECIALITIES))
    counts = count_shuffles_per_column(
        build_course_changes(changes_df, CourseLookups.current_coordinators(zone))
    )
    assert (counts["espdesc"], counts["ds_especialidade_mkt"]) == (1, 1)


def test_cached_mappings_avoid_hot_key_skew_and_are_unpersisted(zone):
    changes_df = positioned(zone.changes(SPECIALITIES))
    with CourseLookups.current_coordinators(zone).kept_for(
        changes_df, 128 << 20
    ) as lookups:
        assert lookups.kept_mappings.rows.storageLevel.useMemory
        assert largest_partition_share(build_course_changes(changes_df, lookups)) < 0.2
    assert not lookups.kept_mappings.rows.storageLevel.useMemory


def test_skewed_mappings_are_split_instead_of_cached(zone):
    versions = [
        make_change(n, cd_unidade="U", cd_especialidade="twice") for n in range(10, 210)
    ]
    append_file(zone.location, "unit_mappings", versions)
    with CourseLookups.current_coordinators(zone).kept_for(
        zone.rows(SPECIALITIES), 0
    ) as lookups:
        assert lookups.hot_mappings.parts and lookups.kept_mappings is None
