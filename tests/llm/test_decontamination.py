"""Test benchmark contamination detection against brute-force and hand-computed results."""

from random import Random

import pytest

from coursemill.llm.decontamination import (
    WORD_PATTERN,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    create_df,
    prose,
    add_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


def create_benchmark_df(spark, items):
    return add_conflicting_columns(
        create_df(spark, items, SCHEMAS["benchmark"]), "words window start"
    )


def brute_force_overlap(text, items):
    words = split_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item, WORD_PATTERN)) for item_id, item in items
    ):
        window_size = min(len(item_words), 10)
        windows = {
            tuple(item_words[n : n + window_size])
            for n in range(len(item_words) - window_size + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + window_size]) in windows:
                matched_positions.update(range(start, start + window_size))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), tuple(sorted(matched_item_ids - {None}))


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("filter_rows", [1, 10_000])
def test_matches_brute_force_on_small_vocabulary(spark, filter_rows):
    rng = Random(0)

    def generate_text(length):
        return "".join(
            rng.choice("aAb") + rng.choice([" ", ", ", "_\n"]) for _ in range(length)
        )

    items = [
        (item_id, generate_text(length))
        for item_id, length in enumerate([4, 5, 7, 9, 10, 11, 25])
    ]
    items += [
        (6, generate_text(12)),
        (7, items[4][1]),
        (8, None),
        (9, "?!"),
        (None, "row"),
        (10, "ÉCOLE"),
    ]
    rows = [
        (doc_id, generate_text(rng.randrange(40))) for doc_id in range(80)
    ] + EDGE_CASE_TEXTS
    documents_df = add_conflicting_columns(
        create_df(spark, rows), "row words position shingle n_hit"
    )
    options = {"filter_rows": filter_rows}
    result_rows = find_contamination(
        documents_df, create_benchmark_df(spark, items), **options
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in result_rows
    ]
    expected = [(doc_id, *brute_force_overlap(text, items)) for doc_id, text in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {item_id for row in actual for item_id in row[3]} >= {0, 1, 2, 6, 10}


def test_finds_spans_throughout_long_document(spark):
    text = (
        f"{BENCHMARK_ITEM.upper()}. {prose(Random(1), 200_000)} "
        + f"{BENCHMARK_ITEM} gap " * 5_000
        + BENCHMARK_ITEM[4:]
    )
    (row,) = find_contamination(
        create_df(spark, [(1, text)]), create_benchmark_df(spark, [(5, BENCHMARK_ITEM)])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (265_023, 60_023, [5])
    assert len(row.spans) == 5_002
    assert (tuple(row.spans[0]), tuple(row.spans[-1])) == ((1, 12), (265_013, 265_023))


def test_lower_containment_threshold_matches_edited_window(spark):
    edited_text = BENCHMARK_ITEM.replace("six", "several")
    documents_df = create_df(
        spark, [(1, edited_text), (2, edited_text.replace("ten", "many"))]
    )
    options = {"window_words": 12, "shingle_words": 2, "min_containment": 0.8}
    result_df = find_contamination(
        documents_df, create_benchmark_df(spark, [(5, BENCHMARK_ITEM)]), **options
    )
    assert_rows(result_df.select("doc_id", "n_hit"), [(1, 12), (2, 0)])


def test_drops_contaminated_rows_by_text_not_doc_id(spark):
    clean_rows = [
        (1, "same id, but clean"),
        (None, BENCHMARK_ITEM[:44]),
        (2, None),
        (2, None),
    ]
    documents_df = add_conflicting_columns(
        create_df(spark, [(1, BENCHMARK_ITEM), (None, BENCHMARK_ITEM), *clean_rows]),
        "row text_hash",
    )
    decontaminated_df = drop_contaminated(
        documents_df, create_benchmark_df(spark, [(5, BENCHMARK_ITEM)])
    )
    assert_rows(decontaminated_df, [(*row, "extra", "extra") for row in clean_rows])


def test_handles_empty_benchmark_or_documents(spark):
    result_df = find_contamination(
        create_df(spark, [(1, BENCHMARK_ITEM)]), create_benchmark_df(spark, [])
    )
    assert_rows(result_df.select("doc_id", "n_words", "n_hit"), [(1, 12, 0)])
    assert (
        find_contamination(
            create_df(spark, []), create_benchmark_df(spark, [(5, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
