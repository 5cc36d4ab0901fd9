"""Evaluate models on holdout rows and synthetic ground truth. Course names are fictional."""

from collections import Counter
from hashlib import md5
from random import Random
from statistics import mean, median, mode

import pytest

from coursemill.plans.learning.imputation import (
    course_type_imputation,
    duration_imputation,
)
from coursemill.plans.learning.linkage import learned_cross_source_linkage
from coursemill.plans.learning.match_model import MatchModel
from coursemill.plans.learning.models import TokenClassifier
from coursemill.plans.learning.shifts import suggest_shift_codes
from coursemill.plans.learning.subjects import course_subject_clusters
from coursemill.specs import build_sql_spec
from tests.support.compare import assert_rows, run_sql
from tests.support.zones import make_change, write_zone


def is_held_out(code):
    return md5(f"2-{code}".encode()).hexdigest()[0] in "0123"


def labels(zone, label_expr):
    """Return the label of each live speciality by code, and the list of training labels."""
    live_sql = build_sql_spec("specialities_live")
    rows = run_sql(zone, f"SELECT espcod, {label_expr} AS label FROM ({live_sql})")
    labels_by_code = {row["espcod"]: row["label"] for row in rows}
    return labels_by_code, [
        value
        for code, value in labels_by_code.items()
        if value and not is_held_out(code)
    ]


def assert_predicts_expected_rows(result, labels_by_code):
    expected_codes = {
        code
        for code, value in labels_by_code.items()
        if value is None or is_held_out(code)
    }
    assert Counter(row[:3] for row in result) == Counter(
        (code, labels_by_code[code] is not None, labels_by_code[code])
        for code in expected_codes
    )


def random_word(rng):
    return "".join(rng.choices("bcdfglmnprstvaeiou", k=12))


@pytest.mark.parametrize("zone_name", ["sample_zone", "awkward_zone"])
def test_course_type_imputation_beats_majority_class_baseline(
    spark, request, zone_name
):
    zone = request.getfixturevalue(zone_name)
    labels_by_code, train_labels = labels(
        zone, "CASE WHEN trim(esptipo, ' ') <> '' THEN esptipo END"
    )
    result = course_type_imputation(spark, zone).collect()
    assert_predicts_expected_rows(result, labels_by_code)
    assert {row.predicted_type for row in result} <= set(train_labels)
    if zone_name == "sample_zone":
        held_out = [row for row in result if row.held_out]
        majority_class = mode(train_labels)
        baseline = mean(row.known_type == majority_class for row in held_out)
        assert (
            mean(row.known_type == row.predicted_type for row in held_out)
            >= baseline + 0.35
        )


@pytest.mark.parametrize("zone_name", ["sample_zone", "awkward_zone"])
def test_duration_imputation_beats_median_baseline(spark, request, zone_name):
    zone = request.getfixturevalue(zone_name)
    labels_by_code, train_labels = labels(
        zone, "CASE WHEN months BETWEEN 1 AND 120 THEN months END"
    )
    result = duration_imputation(spark, zone).collect()
    assert_predicts_expected_rows(result, labels_by_code)
    assert all(1 <= row.predicted_months <= 120 for row in result)
    if zone_name == "sample_zone":
        held_out = [row for row in result if row.held_out]
        median_months = median(train_labels)
        mae = mean(abs(row.known_months - row.predicted_months) for row in held_out)
        assert mae <= 0.6 * mean(
            abs(row.known_months - median_months) for row in held_out
        )


@pytest.mark.parametrize("taught", [None, "12"])
def test_holdout_labels_do_not_leak_into_training(spark, tmp_path, taught):
    labels_by_code = {n: "99" if is_held_out(n) else taught for n in range(20)}
    rows = [
        make_change(n, espcod=str(n), esptipo=label, espduracao=label)
        for n, label in labels_by_code.items()
    ]
    zone = write_zone(tmp_path, specialities=rows)
    types_df = course_type_imputation(spark, zone).select("predicted_type").distinct()
    assert_rows(types_df, [(taught,)])
    months_df = duration_imputation(spark, zone).select("predicted_months").distinct()
    assert_rows(months_df, [(taught and float(taught),)])


def test_course_type_imputation_learns_400_separable_classes(spark, tmp_path):
    rows = [
        make_change(
            n,
            espcod=str(n),
            esptipo=f"type {n % 400}",
            espdesc=f"Curso de tema{n % 400}",
        )
        for n in range(4_000)
    ]
    result = course_type_imputation(
        spark, write_zone(tmp_path, specialities=rows)
    ).collect()
    assert len(result) > 300 and all(
        row.predicted_type == row.known_type for row in result
    )


def test_out_of_vocabulary_row_falls_back_to_majority_class_prior(spark):
    data = [
        (1, ["x"], "a"),
        (2, ["y"], "b"),
        (3, ["z"], "b"),
        (4, [], "b"),
        (5, ["new"], None),
    ]
    data = spark.createDataFrame(data, "id int, tokens array<string>, known string")
    predictions_df = TokenClassifier.fit(data, "known").likeliest(data, "id", "id")
    assert_rows(predictions_df.where("id = 5"), [(5, 0.75, "b")])


def test_infers_unmapped_shift_codes_from_display_names(spark, tmp_path):
    shift_names = {
        "M": "Manhã",
        "N": "Noite",
        "T1": "Manhã",
        "T3": "Noite",
        " ": "Noite",
    }
    rows = [
        make_change(
            n,
            espcod=str(n),
            espturno=code,
            espdescexibicao=f"Artes - {shift_names[code]}",
        )
        for n, code in enumerate([*shift_names] * 3)
    ]
    entries = [
        {"map_name": "turno", "raw_code": code, "std_code": shift_names[code]}
        for code in "MN"
    ]
    zone = write_zone(tmp_path, specialities=rows, code_maps=entries)
    output = f"{tmp_path}/out"
    suggest_shift_codes(spark, zone, output)
    high_confidence_df = spark.read.parquet(output).where(
        "confidence BETWEEN 0.9 AND 1"
    )
    assert_rows(
        high_confidence_df.drop("confidence"), [("T1", 3, "Manhã"), ("T3", 3, "Noite")]
    )


def test_subject_clustering_ignores_degree_spelling_and_source(spark, tmp_path):
    rng = Random(1)
    fields = {
        "Física": "fisica",
        "MÚSICA": "musica",
        "Direito": "direito",
        "Gestão": "gestao",
    }
    subjects = {
        "Bachareldo em Fsica Rural": "fisica",
        "Dirieto": "direito",
        "Xadrez": "xadrez",
    }
    for field in [*fields] * 25:
        degree = rng.choice(["", "Técnico em "])
        suffix = rng.choice(["", "Rural", "Digital"])
        subjects[f"{degree}{field} de {random_word(rng)} {suffix}"] = fields[field]
    rows = [
        make_change(n, espcod=s, espdesc=s, ecur_cd=s, ecur_nm=s)
        for n, s in enumerate(subjects)
    ]
    zone = write_zone(tmp_path, specialities=rows[::2], ed_courses=rows[1::2])
    clusters_df = course_subject_clusters(spark, zone)
    assert_rows(clusters_df.select("ds_curso", "subject"), subjects.items())


def test_subject_clustering_assigns_all_named_courses_including_rare_names(
    spark, tmp_path
):
    rng = Random(4)
    names = [random_word(rng) for _ in range(1_500)] * 10 + [
        "TI",
        "Mestrado",
        "???",
        " ",
        None,
    ]
    rows = [make_change(n, espcod=str(n), espdesc=name) for n, name in enumerate(names)]
    clusters_df = course_subject_clusters(
        spark, write_zone(tmp_path, specialities=rows)
    )
    assert clusters_df.count() == len(names)
    unassigned_df = clusters_df.where("subject IS NULL OR cluster_id IS NULL")
    assert_rows(unassigned_df.select("ds_curso"), [(" ",), (None,)])


def test_match_model_recovers_true_probabilities(spark):
    rng, rows = Random(2), []
    u_probs = {"a": 0.2, "b": 0.1, "c": 0.3, "noise": 0.5}
    m_probs = [0.95, 0.8, 0.9, 0.5]
    for distance, match_rate in [(0, 0.9), (1, 0.5), (2, 0.1)] * 4_000:
        agreement_rates = m_probs if rng.random() < match_rate else u_probs.values()
        rows.append((distance, *(rng.random() < rate for rate in agreement_rates)))
    candidates_df = spark.createDataFrame(rows, ["distance", *u_probs]).selectExpr(
        "*", "1 AS pairs"
    )
    model = MatchModel.fit(candidates_df, u_probs)
    assert model.match_share == pytest.approx([0.9, 0.5, 0.1], abs=0.04)
    assert list(model.agree_if_match.values()) == pytest.approx(m_probs, abs=0.04)


def test_linkage_finds_matches_despite_typos_and_name_collisions(spark, tmp_path):
    rng = Random(3)
    course_types = ["Curta", "Longa", "Livre", "Mista"]
    shifts = ["M", "T", "N"]
    specialities = []
    courses = []
    expected_matches = {}
    for i in range(90):
        code, name = str(i), f"Artes de {random_word(rng)}"
        for role, offset in (("twin", 0), ("namesake", 1)):
            course_type = course_types[i % 4 - offset]
            shift = shifts[i % 3 - offset]
            attributes = {"espdesc": name, "esptipo": course_type, "espturno": shift}
            specialities.append(
                make_change(len(specialities), espcod=role + code, **attributes)
            )
        transposed_name = name.replace("Artes", "Atres")
        noisy_name = rng.choice(
            [name.upper(), name[:-1], transposed_name, random_word(rng)]
        )
        attributes = {"tpcs_cd": course_types[i % 4], "ecur_tp_turno": shifts[i % 3]}
        courses.append(
            make_change(i, ecur_cd=code, ecur_nm=noisy_name, modu_cd="m", **attributes)
        )
        expected_matches[code] = f"twin{code}" if " " in noisy_name else None
    # A same-type typo outranks an exact name of another type; a short token disambiguates courses.
    candidates = {
        "Química": "Longa",
        "Qumica": "Curta",
        "Física I": "Curta",
        "Física II": "Curta",
    }
    for name, course_type in candidates.items():
        specialities.append(
            make_change(
                len(specialities), espcod=name, espdesc=name, esptipo=course_type
            )
        )
    for name, match_code in {"Química": "Qumica", "Física II": "Física II"}.items():
        courses += [
            make_change(
                len(courses), ecur_cd=name, ecur_nm=name, modu_cd="m", tpcs_cd="Curta"
            )
        ]
        expected_matches[name] = match_code
    zone = write_zone(
        tmp_path,
        specialities=specialities,
        ed_courses=courses,
        ed_modules=courses,
        ed_history=[make_change(1, modu_cd="m", tpof_cd="o")],
        ed_offer_types=[make_change(1, tpof_cd="o")],
        ed_course_types=[
            make_change(n, tpcs_cd=label, tpcs_ds=label)
            for n, label in enumerate(course_types)
        ],
        code_maps=[
            {"map_name": "turno", "raw_code": code, "std_code": code} for code in shifts
        ],
    )
    links_df = learned_cross_source_linkage(spark, zone).select(
        "ecur_cd", "espcod", "is_link"
    )
    assert_rows(
        links_df,
        [
            (code, match_code, match_code is not None)
            for code, match_code in expected_matches.items()
        ],
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("zone_name", ["awkward_zone", "empty_zone"])
@pytest.mark.parametrize(
    ("job", "key"),
    [
        (course_type_imputation, ["espcod"]),
        (duration_imputation, ["espcod"]),
        (suggest_shift_codes, ["raw_code"]),
        (course_subject_clusters, ["id_sistema_origem", "cd_curso"]),
        (learned_cross_source_linkage, ["ecur_cd", "tpof_cd"]),
    ],
)
def test_models_return_unique_keys_on_edge_case_and_empty_input(
    spark, request, zone_name, job, key
):
    keys = job(spark, request.getfixturevalue(zone_name)).select(*key).collect()
    assert len(set(keys)) == len(keys) and bool(keys) == (zone_name == "awkward_zone")
