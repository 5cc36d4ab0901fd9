"""Check SimHash fingerprints, pigeonring search and near-duplicate groups against brute force."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from coursemill.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.plain_simhash import (
    hamming_distance,
    groups_by_brute_force,
    to_signed_int64,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    prose,
    generate_texts,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows, physical_plan


@pytest.mark.parametrize(
    ("max_distance", "segments", "chain_length"),
    [(2, 4, 3), (0, 4, 3), (3, 4, 2), (4, 3, 1)],
)
def test_finds_each_pair_within_max_distance_exactly_once(
    spark, max_distance, segments, chain_length
):
    rng = Random(max_distance)
    fingerprints = {0, -1}
    for centre in (0, rng.getrandbits(64), rng.getrandbits(64)):
        bit_flips = (rng.sample(range(64), rng.randrange(4)) for _ in range(150))
        fingerprints |= {
            to_signed_int64(centre ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "value long"
    )
    pairs = find_hamming_pairs(
        fingerprints_df, max_distance, segments, chain_length
    ).collect()
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert Counter(tuple(sorted(pair)) for pair in pairs) == Counter(expected)


def test_does_not_broadcast_probes_of_small_table(spark):
    assert "Broadcast" not in physical_plan(
        find_hamming_pairs(spark.range(1_000), max_distance=2)
    )


@pytest.mark.usefixtures("as_at_scale")
def test_groups_near_duplicates_transitively(spark):
    rng = Random(5)
    words, revisions = prose(rng, 1_500).split(), []
    for i in range(25):
        words[rng.randrange(len(words))] = f"edit{i}"
        revisions.append((200 - i, " ".join(words)))
    duplicates = enumerate(["Copied   TEXT", "copied text"] * 20, start=300)
    rows = [
        *generate_texts(20),
        *EDGE_CASE_TEXTS,
        *revisions,
        *duplicates,
        (400, prose(rng, 40_000)),
    ]
    expected = list(groups_by_brute_force(rows))
    fingerprints_by_group = {}
    for _, fingerprint, group in expected:
        fingerprints_by_group.setdefault(group, []).append(fingerprint)
    pairs = (
        pair
        for fingerprints in fingerprints_by_group.values()
        for pair in combinations(fingerprints, 2)
    )
    assert max(hamming_distance(*pair) for pair in pairs) > 2
    documents_df = add_conflicting_columns(
        create_df(spark, rows), "key id node fingerprint component_id"
    )
    assert_rows(find_near_duplicate_groups(documents_df), expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = [
        (None, "a b c"),
        (7, "A B C"),
        (3, "a  b c"),
        (3, "a  b c"),
        (3, "other words"),
    ]
    rows += [(None, "alone without an id"), (9, None), (8, " ")]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(create_df(spark, rows), "component_id")
    )
    expected = [
        (3, "a  b c"),
        (3, "other words"),
        (None, "alone without an id"),
        (8, " "),
    ]
    assert_rows(deduplicated_df, [(*row, "extra") for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_df(spark, [])).collect() == []
