"""Test that streaming results are consistent across micro-batches, restarts and replays."""

from concurrent.futures import ThreadPoolExecutor
from random import Random
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from coursemill.jobs import JOBS
from coursemill.plans.dimensions.course import CourseLookups
from coursemill.session import temporary_settings
from coursemill.streaming.mappings import join_within_time_bounds
from coursemill.streaming.runner import TriggerConfig
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_matches_spec,
    assert_rows,
    largest_partition_share,
)
from tests.support.zones import make_change, append_file, write_zone

# Streaming source tables for each job.
STREAMED_TABLES = {
    "stream_deduplicate_changes": ["ed_history"],
    "stream_change_windows": ["specialities"],
    "stream_mapping_join": ["specialities", "unit_mappings"],
    "stream_course_dim_build": ["specialities"],
    "stream_current_upsert": ["specialities", "ed_courses"],
    "stream_coordinator_lookup": ["courses", "coordinators"],
    "stream_offer_discovery": ["ed_modules", "ed_history"],
    "stream_quality_monitor": ["specialities"],
}


def stop_before_commit(patch):
    """Patch foreachBatch to fail after writing a micro-batch but before the checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("stopped for the test")

        return original_foreach_batch(writer, write_and_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=2)
    feeds = {table: tables.pop(table) for table in STREAMED_TABLES[name]}
    feeds = {table: Random(3).sample(rows, len(rows)) for table, rows in feeds.items()}
    initial_rows = {table: rows[: len(rows) // 2] for table, rows in feeds.items()}
    zone = write_zone(tmp_path / "raw", **tables, **initial_rows)
    output = str(tmp_path / "output")
    JOBS[name](spark, zone, output)

    for table, rows in feeds.items():
        redelivered = initial_rows[table][::9]
        append_file(zone, table, rows[len(rows) // 2 : -9] + redelivered)
    with monkeypatch.context() as patch:
        stop_before_commit(patch)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            JOBS[name](spark, zone, output)

    for table, rows in feeds.items():
        append_file(zone, table, rows[-12:])
    assert_matches_spec(
        JOBS[name](spark, zone, output, TriggerConfig(files_per_batch=1)), zone, name
    )


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    zone = write_zone(tmp_path / "raw", specialities=[make_change(1, espcod="a")])
    job = JOBS["stream_current_upsert"]
    trigger = TriggerConfig(every="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, zone, str(tmp_path / "output"), trigger)
        while not spark.streams.active and not future.done():
            sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            append_file(zone, "specialities", [make_change(2, espcod="a", tp_oper="D")])
            query.processAllAvailable()
            query.stop()
    assert_rows(future.result().select("change_id", "is_deleted"), [(2, True)])


@pytest.mark.parametrize(
    ("name", "shown", "expected"),
    [
        ("stream_deduplicate_changes", ["change_id"], [(1,), (2,), (3,)]),
        ("stream_change_windows", ["insert_count", "late_count"], [(1, 2)]),
        (
            "stream_mapping_join",
            ["change_id", "mapping_change_id"],
            [(1, 1), (2, 2), (3, 3)],
        ),
    ],
)
def test_record_arriving_46_days_late_is_counted_exactly_once(
    spark, tmp_path, name, shown, expected
):
    zone = write_zone(tmp_path / "raw")
    output = str(tmp_path / "output")
    key = {"espcod": "a", "cd_especialidade": "a", "espcampus": "U", "cd_unidade": "U"}
    first_row, newest_row, late_row = (
        make_change(change_id, landed=day, tp_oper="I", **key)
        for change_id, day in enumerate(
            ["2024-02-01", "2024-02-16", "2024-01-01"], start=1
        )
    )
    for rows in ([first_row, newest_row], [late_row, late_row], [late_row, first_row]):
        for table in STREAMED_TABLES[name]:
            append_file(zone, table, rows)
        result_df = JOBS[name](spark, zone, output)
    assert_rows(result_df.select(*shown), expected)


@pytest.mark.usefixtures("as_at_scale")
def test_interval_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(800).selectExpr(
        "id AS change_id", "timestamp_seconds(0) AS landed_at"
    )
    inserts_df = df.selectExpr("*", "'U' AS espcampus", "'a' AS espcod")
    mapping_exprs = (
        "'U' AS cd_unidade",
        "'a' AS cd_especialidade",
        "'' AS ds_especialidade_mkt",
    )
    joined_df = join_within_time_bounds(
        inserts_df, df.where("change_id < 2").selectExpr("*", *mapping_exprs)
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert joined_df.count() == 1_600 and largest_partition_share(joined_df) < 0.25


def test_missing_key_column_fails_build_but_not_quality_monitor(spark, tmp_path):
    zone = write_zone(tmp_path / "raw")
    append_file(zone, "specialities", [make_change(1)], without=["espcod"])
    with pytest.raises(
        StreamingQueryException, match="lacks the required column espcod"
    ):
        JOBS["stream_course_dim_build"](spark, zone, str(tmp_path / "output"))
    assert not list(tmp_path.glob("output/dimension/*/*/*.parquet"))
    assert_rows(
        JOBS["stream_quality_monitor"](spark, zone).select("missing_key_count"), [(1,)]
    )


def test_lookups_are_refreshed_only_when_their_feeds_change(
    spark, tmp_path, monkeypatch
):
    zone = write_zone(
        tmp_path / "raw", courses=[make_change(1, curcod="c", corcod="k")]
    )
    for change_id in range(2):
        append_file(
            zone, "specialities", [make_change(change_id, espcod="a", curcod="c")]
        )
    original_stored = CourseLookups.stored
    stored_lookups = []

    def store_then_append_coordinator(lookups):
        stored_lookups.append(original_stored(lookups))
        if len(stored_lookups) == 1:
            append_file(
                zone, "coordinators", [make_change(1, corcod="k", cornomechefe="Ana")]
            )
        return stored_lookups[-1]

    monkeypatch.setattr(CourseLookups, "stored", store_then_append_coordinator)
    result_df = JOBS["stream_course_dim_build"](
        spark, zone, pace=TriggerConfig(files_per_batch=1)
    )
    assert len(stored_lookups) == 2
    assert (
        result_df.count() == 2
        and result_df.where("ds_coordenador_curso = 'Ana'").count() >= 1
    )
