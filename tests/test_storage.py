"""Tests for Parquet scans, folder publishing, keyed tables and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coursemill.operators.conform import MissingColumnError
from coursemill.plans.ingest.landing import read_feed
from coursemill.schema import LONG, STRING, build_schema
from coursemill.session import temporary_settings
from coursemill.sinks import table as tables
from coursemill.sinks.folders import EmptyReplacementError, publish_folder
from coursemill.sinks.table import KeyedTable
from coursemill.sources import scan
from coursemill.sources.feeds import COURSES
from coursemill.sources.landing import (
    DAY_PARTITION_COLUMNS,
    write_landing_batches,
    read_batch,
)
from coursemill.sources.raw_zone import RawZone
from coursemill.workspace import SHARED_DIR_CONFIG_KEY, materialize, get_shared_dir
from tests.support.compare import assert_rows, physical_plan
from tests.support.zones import make_change, list_data_files, append_file

VERSIONS_SCHEMA = build_schema(key=STRING, version=LONG)


def inject_failure(df):
    """Return a DataFrame that raises an error when evaluated."""
    return df.where(F.raise_error("stopped for the test").isNull())


def test_read_feed_conforms_files_with_different_schemas(spark, tmp_path):
    first_path = append_file(
        tmp_path, "courses", [make_change(1, curcod="a")], without=["corcod"]
    )
    uppercase_columns = {
        "NOTE": ["x"],
        "DT_ATLZ": [""],
        "CORCOD": ["7"],
        "CURCOD": ["b"],
        "CHANGE_ID": [2],
    }
    pq.write_table(
        pa.table(uppercase_columns), Path(first_path).with_name("shouted.parquet")
    )
    df = read_feed(spark, str(tmp_path), "courses")
    assert df.schema == COURSES.schema
    assert_rows(
        df.select("change_id", "curcod", "corcod"), [(1, "a", None), (2, "b", "7")]
    )


@pytest.mark.parametrize("few_files", [0, scan.FEW_FILES])
@pytest.mark.parametrize(
    ("column", "rows"), [("espcod", 1), ("dt_atlz", 1), ("espcod", 0)]
)
def test_read_feed_rejects_missing_required_column_but_allows_nulls(
    spark, tmp_path, monkeypatch, few_files, column, rows
):
    monkeypatch.setattr(scan, "FEW_FILES", few_files)
    append_file(tmp_path, "specialities", [make_change(1, time=None)])
    append_file(tmp_path, "specialities", [])
    assert read_feed(spark, str(tmp_path), "specialities").count() == 1
    path = append_file(
        tmp_path, "specialities", [make_change(2, espcod="a")] * rows, without=[column]
    )
    with pytest.raises(MissingColumnError, match=f"{path}.* {column}"):
        read_feed(spark, str(tmp_path), "specialities")


def test_read_batch_does_not_scan_other_batches(spark, tmp_path):
    changes = [make_change(1, landed="2024-02-29"), make_change(2, landed="2023-12-31")]
    path = append_file(tmp_path, "courses", changes)
    raw_df = RawZone(spark, {"courses": path}).rows(COURSES)
    december, february = write_landing_batches(
        raw_df, f"{tmp_path}/landing", DAY_PARTITION_COLUMNS
    )
    # Add a corrupt file so that any scan that opens it fails.
    (tmp_path / "landing/year=2023/month=12/day=31/broken.parquet").write_text(
        "not parquet"
    )
    batch_df = read_batch(spark, COURSES, february.path, DAY_PARTITION_COLUMNS)
    assert (december.execution_id, february.execution_id) == (202312, 202402)
    assert_rows(
        batch_df.select("change_id", *DAY_PARTITION_COLUMNS), [(1, 2024, 2, 29)]
    )


def test_publish_overwrites_single_partition_only_on_successful_nonempty_load(
    spark, tmp_path
):
    target = str(tmp_path)
    publish_folder(spark.range(2), target, day=1)
    publish_folder(spark.range(2), target, day=2)
    other_partition_files = list_data_files(tmp_path / "day=1")
    assert_rows(publish_folder(spark.range(5, 6), target, day=2).rows, [(5, 2)])
    with pytest.raises(Exception, match="stopped for the test"):
        publish_folder(inject_failure(spark.range(9)), target, day=2)
    with pytest.raises(EmptyReplacementError):
        publish_folder(spark.range(0), target, day=2)
    assert_rows(spark.read.parquet(target), [(0, 1), (1, 1), (5, 2)])
    assert list_data_files(tmp_path / "day=1") == other_partition_files


def test_empty_or_failed_initial_load_can_be_retried(spark, tmp_path):
    with pytest.raises(Exception, match="stopped for the test"):
        publish_folder(inject_failure(spark.range(9)), str(tmp_path), day=1)
    for count in (0, 0, 3):
        assert (
            publish_folder(spark.range(count), str(tmp_path), day=1).rows.count()
            == count
        )


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, ["key"], order=["version"])


def test_upsert_keeps_latest_version_per_key(spark, table):
    assert not table.exists() and table.read().isEmpty()
    table.upsert(spark.createDataFrame([("a", 2), ("b", None)], VERSIONS_SCHEMA))
    table.upsert(spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], VERSIONS_SCHEMA))
    assert_rows(table.read(), [("a", 2), ("b", 1), ("c", 1)])
    assert_rows(
        table.read(matching=spark.createDataFrame([("a",)], "key string")), [("a", 2)]
    )


def test_uncommitted_write_is_not_visible(spark, table, monkeypatch):
    def interrupt_commit(*_):
        raise InterruptedError

    table.upsert(spark.createDataFrame([("a", 1)], VERSIONS_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables.files, "touch", interrupt_commit)
        table.upsert(spark.createDataFrame([("a", 9)], VERSIONS_SCHEMA))
    assert_rows(table.read(), [("a", 1)])
    table.upsert(spark.createDataFrame([("a", 2)], VERSIONS_SCHEMA))
    assert_rows(table.read(), [("a", 2)])


def test_upserts_over_folder_limit_are_compacted_into_snapshot(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_FOLDERS", 2)
    for row in [("a", 1), ("b", 1), ("a", 2)]:
        table.upsert(spark.createDataFrame([row], VERSIONS_SCHEMA))
    assert_rows(table.read(), [("a", 2), ("b", 1)])
    assert len(table.obsolete_folders()) == 2


def test_small_upserts_do_not_rewrite_snapshot(spark, table, tmp_path):
    table.upsert(
        spark.range(20_000).selectExpr("md5(string(id)) AS key", "0L AS version")
    )
    for version in range(1, 41):
        table.upsert(
            spark.sql(f"SELECT md5('{version % 25}') AS key, {version}L AS version")
        )
    (snapshot,) = tmp_path.glob("*-snapshot")
    assert not any(
        folder.endswith(snapshot.name) for folder in table.obsolete_folders()
    )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 16
    assert table.read().count() == 20_000
    assert_rows(table.read().where("version > 0").select("version"), zip(range(16, 41)))


@pytest.mark.parametrize(("wanted", "is_pushed"), [(25, True), (600, False)])
def test_indexed_table_pushes_down_filter_for_small_key_sets(
    spark, tmp_path, wanted, is_pushed
):
    table = KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, ["key"], indexed=True)
    table.upsert(spark.range(1_000).selectExpr("string(id) AS key", "id AS version"))
    matched_df = table.read(
        matching=spark.range(wanted).selectExpr("string(id) AS key")
    )
    assert_rows(matched_df.select("version"), zip(range(wanted)))
    assert ("PushedFilters: [Or(" in physical_plan(matched_df)) == is_pushed


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(get_shared_dir(spark) in path for path in materialized_df.inputFiles())


def test_get_shared_dir_raises_when_unconfigured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_settings_restores_previous_config(spark):
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.made.up": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.made.up", None) is None
