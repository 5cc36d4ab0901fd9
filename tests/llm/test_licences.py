"""Check licence matching against known cases and a brute-force search of all templates."""

import re
from random import Random
from textwrap import wrap

import pytest

from coursemill.llm.licence_texts import TEMPLATES, LICENCE_TEXTS
from coursemill.llm.licences import scan_licences
from tests.llm.support import EDGE_CASE_TEXTS, create_df, prose, add_conflicting_columns
from tests.support.compare import assert_rows, physical_plan


def collect_licence_matches(spark, *texts, **options):
    scanned_df = scan_licences(create_df(spark, enumerate(texts)), **options)
    return [list(map(tuple, row.licence_matches)) for row in scanned_df.collect()]


def test_every_template_is_its_own_best_match(spark):
    matches_per_text = collect_licence_matches(spark, *(text for _, text in TEMPLATES))
    assert [match[:2] for (match,) in matches_per_text] == [
        (name, 1.0) for name, _ in TEMPLATES
    ]


@pytest.mark.parametrize("min_dice", [0.3, 0.8])
def test_pruned_search_matches_brute_force(spark, min_dice):
    def extract_bigrams(text):
        words = re.findall(r"[a-z0-9]+(?:\.[0-9]+)*", text.lower())
        return set(zip(words, words[1:]))

    rng, texts = Random(0), []
    for _, template in [*LICENCE_TEXTS.items()] * 4 + rng.sample(TEMPLATES, 30):
        drop_rate = rng.random() / 4
        sampled_words = [
            word.rstrip(".") for word in template.split() if rng.random() > drop_rate
        ]
        texts.append(
            " ".join(
                [*sampled_words, prose(rng, rng.randrange(1 + len(sampled_words) // 2))]
            )
        )
    template_bigrams = [extract_bigrams(text) for _, text in TEMPLATES]
    expected = []
    for bigrams in map(extract_bigrams, texts):
        best_dice = max(
            2 * len(bigrams & other) / (len(bigrams) + len(other))
            for other in template_bigrams
        )
        expected.append([pytest.approx(best_dice)] if best_dice >= min_dice else [])
    matches_per_text = collect_licence_matches(spark, *texts, min_dice=min_dice)
    assert [[match[1] for match in matches] for matches in matches_per_text] == expected
    assert sum(map(bool, expected)) > 10


def test_finds_comment_header_and_notice_in_long_text(spark):
    header = [f" * {line}" for line in wrap(LICENCE_TEXTS["Apache-2.0"], 72)]
    header.insert(3, " *")
    body = [prose(Random(seed), 30) for seed in range(50)] * 200
    lines = [
        "/* Made-up Widget",
        *header,
        " */",
        *body,
        "RELEASED under the MIT licence!",
    ]
    (matches,) = collect_licence_matches(spark, "\r\n".join(lines))
    assert matches == [
        ("Apache-2.0", 1.0, 2, 1 + len(header)),
        ("MIT", 1.0, len(lines), len(lines)),
    ]


def test_distinguishes_versions_and_adjacent_notices(spark):
    gpl = "This work is licensed under the GNU General Public License, version {}."
    (matches,) = collect_licence_matches(
        spark, f"{gpl.format(2)}\nLicensed under CC BY-NC 4.0.\n{gpl.format(3)}"
    )
    assert matches == [
        ("GPL-2.0", 1.0, 1, 1),
        ("GPL-3.0", 1.0, 3, 3),
        ("CC-BY-NC-4.0", 1.0, 2, 2),
    ]


def test_finds_notice_in_middle_of_paragraph(spark):
    before = prose(Random(1), 80)
    after = prose(Random(2), 80)
    notice = "Copyright 2020 Made-up Inc. All rights reserved."
    header = " ".join(LICENCE_TEXTS["MPL-2.0"].split())
    (matches,) = collect_licence_matches(
        spark, f"{before}. {notice} {after}\n{before}! {header} {after}"
    )
    assert matches == [
        ("MPL-2.0", 1.0, 2, 2),
        ("LicenseRef-All-Rights-Reserved", 1.0, 1, 1),
    ]


def test_inserted_sentence_does_not_split_match(spark):
    edited_text = " ".join(LICENCE_TEXTS["MIT"].split()).replace(
        "The above", "Have a nice day. The above"
    )
    ((licence, dice, *line_range),) = collect_licence_matches(
        spark, f"{prose(Random(3), 500)}\n{edited_text}"
    )[0]
    assert (licence, line_range) == ("MIT", [2, 2]) and 0.95 < dice < 1


def test_breaks_ties_by_licence_name(spark):
    templates = [("b", "free for all"), ("a", "Free, for all!"), ("no bigram", "free")]
    assert collect_licence_matches(spark, "free for all", templates=templates) == [
        [("a", 1.0, 1, 1)]
    ]


def test_preserves_edge_case_rows_without_shuffle(spark):
    scanned_df = scan_licences(
        add_conflicting_columns(create_df(spark, EDGE_CASE_TEXTS), "dice size")
    )
    expected = [(doc_id, None, None, 0, "extra") for doc_id, _ in EDGE_CASE_TEXTS]
    result_df = scanned_df.selectExpr(
        "doc_id", "licence", "dice", "size(licence_matches)", "size"
    )
    assert_rows(result_df, expected)
    assert not re.search("Exchange|Join|Python|Arrow", physical_plan(scanned_df))
    assert collect_licence_matches(spark) == []
