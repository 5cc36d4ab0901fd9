"""Hand-computed test cases for branches and boundaries that random data does not cover."""

from datetime import datetime

from coursemill.jobs import JOBS
from tests.support.compare import assert_rows
from tests.support.zones import make_change, write_zone


def on(day):
    return f"01/{day:02d}/2024 00:00:00"


def run_job_on_tables(name, spark, zone_dir, **tables):
    return JOBS[name](spark, write_zone(zone_dir, **tables))


def test_completeness_counts_gaps_across_bitmap_words_and_lists_empty_feeds(
    spark, tmp_path
):
    courses = [make_change(change_id) for change_id in (61, 63, 63, 63, 64, 66, 130)]
    report = run_job_on_tables(
        "feed_completeness_report", spark, tmp_path, courses=courses
    )
    assert report.count() == 9
    actual = report.where("table_name IN ('courses', 'coordinators')")
    assert_rows(
        actual, [("courses", 61, 130, 5, 2, 65), ("coordinators", None, None, 0, 0, 0)]
    )


def test_volumes_are_normal_up_to_exactly_three_times_the_baseline(spark, tmp_path):
    cases = {
        "specialities": (19, "spike"),
        "unit_mappings": (18, "normal"),
        "courses": (2, "normal"),
        "coordinators": (1, "drop"),
        "ed_courses": (0, "silent"),
    }
    tables = {
        table: [
            make_change(0, landed=f"2024-01-{day:02d}")
            for day, count in enumerate(
                [1, 2, 5, 6, 7, 30, 90, day_8_count, 1], start=1
            )
            for _ in range(count)
        ]
        for table, (day_8_count, _) in cases.items()
    }
    report = run_job_on_tables("landing_volume_anomalies", spark, tmp_path, **tables)
    expected = [(table, count, 6, status) for table, (count, status) in cases.items()]
    assert_rows(
        report.where("landing_day = '2024-01-08'").drop("landing_day"), expected
    )


def test_quality_monitor_alerts_only_above_25_percent_invalid_rows(spark, tmp_path):
    counts_by_day = {"2024-01-01": (1, 3), "2024-01-02": (2, 5), "2024-01-03": (0, 1)}
    rows = [
        make_change(0, landed=day, espcod=code)
        for day, (invalid_count, valid_count) in counts_by_day.items()
        for code in [" "] * invalid_count + ["a"] * valid_count
    ]
    report = run_job_on_tables(
        "stream_quality_monitor", spark, tmp_path, specialities=rows
    )
    actual = report.select("bad_row_count", "row_count", "alert")
    assert_rows(actual, [(1, 4, False), (2, 7, True), (0, 1, False)])


def test_reconciliation_distinguishes_duplicates_from_value_mismatches(spark, tmp_path):
    names = [
        ("once", "Ana"),
        *[("twice", "Bia")] * 2,
        ("renamed", "Cris"),
        ("renamed", "Dani"),
    ]
    codes = ["once", "twice", "renamed"]
    report = run_job_on_tables(
        "build_reconciliation",
        spark,
        tmp_path,
        specialities=[
            make_change(n, espcod=code, curcod=code) for n, code in enumerate(codes)
        ],
        courses=[
            make_change(n, curcod=code, corcod=code) for n, code in enumerate(codes)
        ],
        coordinators=[
            make_change(n, corcod=c, cornomechefe=name)
            for n, (c, name) in enumerate(names)
        ],
    )
    expected = [
        ("once", 1, 1, 0, 0, "equal"),
        ("twice", 2, 1, 1, 0, "copies_differ"),
        ("renamed", 2, 1, 1, 0, "values_differ"),
    ]
    assert_rows(report, expected)


def test_successor_chains_resolve_final_course_or_detect_cycle(spark, tmp_path):
    rows = [
        make_change(day, on(day), espcod=path, curcod=course)
        for path in ("abcd", "xyzy")
        for day, course in enumerate(path, start=1 if path == "abcd" else 5)
    ]
    expected_acyclic = [
        ("a", "b", "d", 3, False),
        ("b", "c", "d", 2, False),
        ("c", "d", "d", 1, False),
    ]
    expected_cyclic = [(*edge, None, None, True) for edge in ("xy", "yz", "zy")]
    chains = run_job_on_tables(
        "course_successor_chains", spark, tmp_path, specialities=rows
    )
    assert_rows(chains, expected_acyclic + expected_cyclic)


def test_detects_padding_in_either_composite_key_column(spark, tmp_path):
    child_keys = [
        ("U1", "7"),
        ("U1", "007"),
        ("U1", "007"),
        (" U1", "7"),
        ("U2", "07"),
        ("U3", "8"),
    ]
    parent_keys = [("U1", "7"), ("U3", "08"), ("U3", "8 ")]
    report = run_job_on_tables(
        "padded_key_suggestions",
        spark,
        tmp_path,
        specialities=[
            make_change(0, espcampus=unit, espcod=code) for unit, code in child_keys
        ],
        unit_mappings=[
            make_change(0, cd_unidade=unit, cd_especialidade=code)
            for unit, code in parent_keys
        ],
    )
    expected = [("U1", "007", 2, 1, "U1", "7"), (" U1", "7", 1, 1, "U1", "7")]
    ambiguous = ("U3", "8", 1, 2, None, None)
    assert_rows(report.drop("child_table", "parent_table"), [*expected, ambiguous])


def test_offer_timestamp_is_latest_across_all_five_tables(spark, tmp_path):
    table_names = [
        "ed_courses",
        "ed_course_types",
        "ed_modules",
        "ed_history",
        "ed_offer_types",
    ]
    keys = ("ecur_cd", "tpcs_cd", "modu_cd", "tpof_cd")
    tables = {
        table: [
            make_change(
                n, on(10 + n if code == table else 1), **dict.fromkeys(keys, code)
            )
            for n, code in enumerate(table_names)
        ]
        for table in table_names
    }
    offers = run_job_on_tables("offer_dim_build", spark, tmp_path, **tables).select(
        "cd_curso", "dt_oper"
    )
    assert_rows(
        offers,
        [(code, datetime(2024, 1, 10 + n)) for n, code in enumerate(table_names)],
    )


OFFER_TABLES = {
    "ed_course_types": [make_change(1, tpcs_cd="t", tpcs_ds="Livre")],
    "ed_offer_types": [make_change(1, tpof_cd="o", tpof_ds="EaD")],
}


def test_offer_uses_latest_matching_course_row_and_breaks_ties_by_change_id(
    spark, tmp_path
):
    versions = [
        (9, 1, "t", "old"),
        (3, 5, "t", "wins"),
        (2, 5, "t", "ties"),
        (4, 9, "?", "orphan"),
    ]
    offers = run_job_on_tables(
        "offer_dim_build",
        spark,
        tmp_path,
        ed_courses=[
            make_change(
                change_id, on(day), ecur_cd="c", tpcs_cd=course_type, ecur_nm=name
            )
            for change_id, day, course_type, name in versions
        ],
        ed_modules=[make_change(1, modu_cd="m", ecur_cd="c")],
        ed_history=[make_change(1, modu_cd="m", tpof_cd="o")],
        **OFFER_TABLES,
    )
    actual = offers.select(
        "ds_curso", "ds_tipo_curso", "ds_modalidade", "id_unidade", "dt_oper"
    )
    assert_rows(actual, [("wins", "Livre", "EaD", "-2", datetime(2024, 1, 5))])


def test_fact_resolves_module_course_as_of_event_time(spark, tmp_path):
    course_assignments = [(2, "a"), (5, "b"), (8, None)]
    history = [
        (on(1), "o"),
        (on(4), "o"),
        (on(5), "o"),
        (on(6), "?"),
        (on(9), "o"),
        ("junk", "o"),
    ]
    facts = run_job_on_tables(
        "offer_fact_load",
        spark,
        tmp_path,
        ed_courses=[
            make_change(n, ecur_cd=code, tpcs_cd="t") for n, code in enumerate("ab")
        ],
        ed_modules=[
            make_change(day, on(day), modu_cd="m", ecur_cd=code)
            for day, code in course_assignments
        ],
        ed_history=[
            make_change(n, t, modu_cd="m", tpof_cd=o)
            for n, (t, o) in enumerate(history)
        ]
        * 2,
        **OFFER_TABLES,
    )
    expected = [
        (0, None, "no_course", True),
        (1, "a", "resolved", False),
        (2, "b", "resolved", False),
        (3, "b", "not_in_dimension", True),
        (4, None, "no_course", True),
        (5, None, "no_time", True),
    ]
    actual = facts.selectExpr("change_id", "cd_curso", "key_status", "id_curso = '-2'")
    assert_rows(actual, expected)
