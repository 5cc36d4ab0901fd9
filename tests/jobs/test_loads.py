"""Test the output of loads that are rerun, applied out of order, rejected or interrupted."""

from datetime import UTC, date, datetime

import pytest

from coursemill.operators.conform import MissingColumnError
from coursemill.operators.lookup import DuplicateKeyError
from coursemill.plans.dimensions.course import (
    COURSE_DIMENSION_SCHEMA,
    FULL_TARGET_SCHEMA,
    course_dim_full_build,
)
from coursemill.plans.dimensions.definition import read_entity
from coursemill.plans.dimensions.entities import load_course_entity
from coursemill.plans.dimensions.offer import read_offer_inputs
from coursemill.plans.dimensions.shared import course_dim_all_sources
from coursemill.plans.history.late_lookups import late_lookup_repair
from coursemill.plans.history.versions import AssignmentHistory, merge_assignment_batch
from coursemill.plans.ingest.compaction import change_log_compaction
from coursemill.plans.ingest.enrichment import guarded_lookup_enrichment
from coursemill.plans.loads.backfill import Backfill, backfill_course_dimension
from coursemill.plans.loads.batch import load_course_batch, read_course_dimension
from coursemill.plans.loads.gate import course_dim_gated_publish
from coursemill.plans.loads.refresh import offer_dim_incremental_refresh
from coursemill.plans.loads.republish import publish_landing_days
from coursemill.plans.loads.restatement import (
    apply_dictionary_release,
    publish_coded_changes,
)
from coursemill.plans.loads.upsert import CurrentCoursesTable, merge_course_batch
from coursemill.sources.feeds import SPECIALITIES
from coursemill.sources.landing import write_landing_batches
from coursemill.sources.raw_zone import RawZone
from tests.support.compare import (
    assert_matches_spec,
    assert_rows,
    count_row_occurrences,
    records,
)
from tests.support.zones import make_change, list_data_files, append_file, write_zone


def on(day):
    return f"01/{day:02d}/2024 00:00:00"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def zone(tmp_path):
    """Create a raw zone with two specialities landed in different months, and two offers."""
    return write_zone(
        tmp_path / "raw",
        specialities=[
            make_change(
                1, landed="2024-01-31", espcod="a", espcampus="U1", tp_oper="I"
            ),
            make_change(
                2, landed="2024-02-01", espcod="b", espcampus="U1", tp_oper="I"
            ),
        ],
        unit_mappings=[make_change(1, cd_unidade="U1", cd_especialidade="b")] * 2,
        code_maps=[{"map_name": "camcod", "raw_code": "U1", "std_code": "10"}],
        ed_courses=[
            make_change(1, ecur_cd="a", tpcs_cd="t"),
            make_change(2, ecur_cd="b", tpcs_cd="u"),
        ],
        ed_course_types=[make_change(1, tpcs_cd="t"), make_change(2, tpcs_cd="u")],
        ed_modules=[
            make_change(1, modu_cd="m", ecur_cd="a"),
            make_change(2, modu_cd="n", ecur_cd="b"),
        ],
        ed_history=[
            make_change(1, modu_cd="m", tpof_cd="o"),
            make_change(2, modu_cd="n", tpof_cd="o"),
        ],
        ed_offer_types=[make_change(1, tpof_cd="o")],
    )


def test_full_build_rerun_result_matches_stored_output(spark, zone, output):
    course_dim_full_build(spark, zone, output, datetime(2024, 7, 1, 3))
    result_df = course_dim_full_build(spark, zone, output, datetime(2024, 7, 1, 9))
    stored_df = (
        spark.read.schema(FULL_TARGET_SCHEMA)
        .parquet(output)
        .select(*FULL_TARGET_SCHEMA.names)
    )
    assert result_df.schema == FULL_TARGET_SCHEMA.toNullable()
    assert result_df.count() == 3 and count_row_occurrences(
        stored_df
    ) == count_row_occurrences(result_df)


def test_batch_is_appended_and_validated(spark, zone, output):
    load_course_batch(spark, zone, f"{zone}/specialities.parquet", 1, output)
    batch_path = append_file(zone, "specialities", [make_change(3, espcod=" ")] * 2)
    load_course_batch(spark, zone, batch_path, 2, output)
    dimension_df = read_course_dimension(spark, output)
    assert_rows(dimension_df.groupBy("id_execucao").count(), [(1, 3), (2, 2)])
    reports_df = spark.read.parquet(f"{output}/validation/id_execucao=2")
    finding_df = reports_df.where("column_name = 'espcod'").drop("column_name")
    assert_rows(
        finding_df, [("specialities", 2, 0, 2, 1, batch_path, "load_course_batch")]
    )
    assert reports_df.select("dataset").distinct().count() == 3


def test_batch_missing_required_column_is_rejected_before_writing(spark, zone, output):
    batch_path = append_file(zone, "specialities", [make_change(3)], without=["espcod"])
    with pytest.raises(MissingColumnError):
        load_course_batch(spark, zone, batch_path, 1, output)
    with pytest.raises(MissingColumnError):
        merge_course_batch(spark, zone, batch_path, output)
    assert not list_data_files(output)


def test_reloading_one_source_preserves_other_source_partition(spark, zone, output):
    course_dim_all_sources(spark, zone, output)
    offer_files = list_data_files(f"{output}/id_sistema_origem=3")
    append_file(zone, "specialities", [make_change(3, espcod="c")])
    target_df = course_dim_all_sources(spark, zone, output, ["specialities"])
    assert_rows(target_df.groupBy("id_sistema_origem").count(), [(2, 4), (3, 2)])
    assert target_df.select("id_curso").distinct().count() == 5
    assert list_data_files(f"{output}/id_sistema_origem=3") == offer_files


def test_republish_overwrites_only_selected_day_partitions(spark, zone, output):
    publish_landing_days(spark, zone, output, 1)
    january_partition = f"{output}/id_sistema_origem=2/year=2024/month=1/day=31"
    files_before = list_data_files(january_partition)
    for _ in range(2):
        publish_landing_days(spark, zone, output, 2, date(2024, 2, 1), date(2024, 2, 1))
    assert files_before and list_data_files(january_partition) == files_before
    assert_rows(
        spark.read.parquet(output).select("change_id", "id_execucao"), [(1, 1), (2, 2)]
    )


def test_backfill_resumes_from_uncommitted_batch(spark, zone, output, tmp_path):
    landing_path = str(tmp_path / "landing")
    january_batch, february_batch = write_landing_batches(
        RawZone(spark, zone).rows(SPECIALITIES), landing_path
    )
    interrupted_run = Backfill(spark, zone, landing_path, output)
    interrupted_run.record(interrupted_run.write(january_batch))
    interrupted_run.write(february_batch)
    committed_partition = f"{output}/dimension/id_sistema_origem=2/id_execucao=202401"
    files_before = list_data_files(committed_partition)

    ledger_df = backfill_course_dimension(spark, zone, landing_path, output)
    assert_rows(ledger_df.drop("last_dt_oper"), [(202401, 1, 1, 1), (202402, 1, 2, 1)])
    assert files_before and list_data_files(committed_partition) == files_before
    assert_matches_spec(
        read_course_dimension(spark, output), zone, "course_dim_batch_build"
    )


def test_late_arriving_change_does_not_overwrite_or_undelete_course(
    spark, zone, output
):
    newer = [
        make_change(5, on(9), espcod="a", tp_oper="D"),
        make_change(6, on(9), espcod="b", espdesc="new"),
    ]
    older = [
        make_change(7, on(8), espcod="a"),
        make_change(8, on(8), espcod="b", espdesc="old"),
    ]
    first_path, late_path = (
        append_file(zone, "specialities", rows) for rows in (newer, older)
    )
    for batch_path in (first_path, late_path, late_path):
        merge_course_batch(spark, zone, batch_path, output)
    assert_rows(
        CurrentCoursesTable(spark, output).read().select("cd_curso", "ds_curso"),
        [("b", "new")],
    )


def test_late_arriving_assignment_splits_closed_scd2_version(spark, zone, output):
    on_time_batch = [(1, "a", "x"), (3, "a", "x"), (4, "a", "z"), (5, "b", "x")]
    history = AssignmentHistory(spark, output)
    for batch in (on_time_batch, [(2, "a", "y")], [(2, "a", "y")]):
        rows = [
            make_change(day, on(day), curcod=course, corcod=code)
            for day, course, code in batch
        ]
        merge_assignment_batch(spark, append_file(zone, "courses", rows), output)
    versions_df = history.read().selectExpr(
        "curcod || corcod", "day(valid_from)", "day(valid_to)"
    )
    expected = [
        ("ax", 1, 2),
        ("ay", 2, 3),
        ("ax", 3, 4),
        ("az", 4, None),
        ("bx", 5, None),
    ]
    assert_rows(versions_df, expected)
    assert history.versions.written().where("curcod = 'b'").count() == 1


def test_refresh_writes_only_changed_rows_and_is_idempotent(spark, zone, output):
    append_file(
        zone,
        "ed_course_types",
        [make_change(3, on(2), "2024-06-25", tpcs_cd="t", tpcs_ds="new")],
    )
    first_df = offer_dim_incremental_refresh(spark, zone, output)
    assert_rows(
        first_df.select("cd_curso", "outcome"), [("a", "updated"), ("b", "unchanged")]
    )
    assert spark.read.parquet(f"{output}/*-changes").count() == 1
    files_before = list_data_files(output)
    second_df = offer_dim_incremental_refresh(spark, zone, output)
    assert count_row_occurrences(second_df.drop("outcome")) == count_row_occurrences(
        first_df.drop("outcome")
    )
    assert list_data_files(output) == files_before


def test_rejected_load_is_quarantined_and_not_published(spark, zone, output):
    course_dim_gated_publish(spark, zone, output, execution_id=1)
    files_before = list_data_files(f"{output}/accepted")
    append_file(
        zone, "specialities", [make_change(3, time="soon", espcod="c", tp_oper="u")]
    )
    check_results_df = course_dim_gated_publish(spark, zone, output, execution_id=2)
    assert_rows(check_results_df.select("load_passed"), [(False,)] * 3)
    assert files_before and list_data_files(f"{output}/accepted") == files_before
    quarantine_df = spark.read.parquet(f"{output}/quarantine/2/*")
    assert_rows(
        quarantine_df.select("dt_atlz", "reasons"), [("soon", "bad_time,bad_operation")]
    )


def test_strict_enrichment_error_identifies_lookup_with_duplicate_key(spark, zone):
    with pytest.raises(DuplicateKeyError, match="unit_mappings"):
        guarded_lookup_enrichment(spark, zone, strict=True)


def test_pending_record_is_released_when_late_lookup_arrives(spark, zone, output):
    append_file(zone, "ed_history", [make_change(3, modu_cd="new", tpof_cd="o")])
    pending_df = late_lookup_repair(spark, zone, output)
    assert_rows(pending_df, [(3, "new", "o", "pending", None, None)])
    append_file(
        zone,
        "ed_modules",
        [make_change(3, landed="2024-01-02", modu_cd="new", ecur_cd="a")],
    )
    released_df = late_lookup_repair(spark, zone, output, since=datetime(2024, 1, 2))
    assert_rows(released_df, [(3, "new", "o", "released", "a", 86_400)])


def test_compaction_is_idempotent(spark, awkward_zone, output):
    files_before = list_data_files(awkward_zone)
    compacted_df = change_log_compaction(spark, awkward_zone, output)
    assert count_row_occurrences(
        change_log_compaction(spark, {"specialities": output})
    ) == count_row_occurrences(compacted_df)
    assert spark.read.parquet(output).columns == [
        *SPECIALITIES.schema.names,
        "year",
        "month",
    ]
    assert list_data_files(awkward_zone) == files_before


def test_published_build_defaults_run_time_to_current_time(spark, zone, output):
    start_time = datetime.now(UTC).replace(tzinfo=None)
    (run_time,) = {
        row["dt_atlz"] for row in records(course_dim_full_build(spark, zone, output))
    }
    assert start_time <= run_time <= datetime.now(UTC).replace(tzinfo=None)


def test_entity_loads_share_target_and_are_validated_after_writing(
    spark, zone, output, tmp_path
):
    batch_path = append_file(
        tmp_path / "landed", "specialities", [make_change(5, espcod="z")] * 2
    )
    run_time = datetime(2024, 7, 1, 3)
    load_course_entity(spark, zone, "offers", 8, output)
    report_df = load_course_entity(
        spark, zone, "specialities", 7, output, batch_path, run_time
    )
    findings_df = report_df.select(
        "dataset", "row_count", "surplus_key_rows"
    ).distinct()
    duplicate_findings = [
        ("specialities", 2, 1),
        ("unit_mappings", 2, 1),
        ("result", 2, 1),
    ]
    assert_rows(
        findings_df, [*duplicate_findings, ("courses", 0, 0), ("coordinators", 0, 0)]
    )
    rows = records(read_entity(spark, output, COURSE_DIMENSION_SCHEMA))
    runs = sorted(
        (row["id_execucao"], row["cd_curso"], row["dt_atlz"] > run_time) for row in rows
    )
    assert runs == [(7, "z", False), (7, "z", False), (8, "a", True), (8, "b", True)]
    assert list_data_files(
        f"{output}/dimension/id_sistema_origem=2/year=2024/month=7/day=1"
    )


def test_refresh_aggregates_history_only_for_affected_modules(spark, zone):
    *_, history_df = read_offer_inputs(
        RawZone(spark, zone), spark.sql("SELECT 'b' AS ecur_cd")
    )
    assert_rows(history_df.select("modu_cd"), [("n",)])


def test_dictionary_release_rewrites_only_affected_partitions_and_is_idempotent(
    spark, zone, output
):
    append_file(
        zone,
        "specialities",
        [make_change(3, landed="2024-02-01", espcampus="U1", espturno="T")],
    )
    publish_coded_changes(spark, zone, output, 1)
    unaffected_files = list_data_files(f"{output}/landing_day=2024-01-31")

    def apply_release(execution_id, *entries):
        rows = [
            dict(zip(("map_name", "raw_code", "std_code"), entry)) for entry in entries
        ]
        path = append_file(f"{output}-releases", "code_maps", rows)
        restated_df = apply_dictionary_release(spark, path, output, execution_id)
        return restated_df.select(
            "change_id", "cd_unidade", "restated_columns", "id_execucao"
        )

    entries = ("turno", "T", "NOTURNO"), ("camcod", "U1", "10")
    expected = [
        (1, "10", None, 1),
        (2, "10", None, 1),
        (3, "10", "ds_turno_padronizado", 2),
    ]
    assert_rows(apply_release(2, *entries), expected)
    written_files = list_data_files(output)
    assert_rows(apply_release(3, *entries), expected)
    assert (
        list_data_files(output) == written_files
        and unaffected_files.items() <= written_files.items()
    )
    assert_rows(
        apply_release(4, ("camcod", "U1", None)),
        [(n, None, "cd_unidade", 4) for n in (1, 2, 3)],
    )
