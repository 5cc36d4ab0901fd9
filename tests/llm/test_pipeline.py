"""Check that each pipeline stage removes exactly the bad documents injected for it."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from coursemill.llm.frames import read_table, checkpoint_to_scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    insulting,
    junk,
    prose,
    add_conflicting_columns,
    write_corpus,
)
from tests.support.compare import count_row_occurrences

CONFLICTING_COLUMNS = (
    "id label score key row words size weight target copies mix component_id"
)


def as_documents(texts):
    return [
        (doc_id, text, None, ["a", "b", None][n % 3])
        for n, (doc_id, text) in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a corpus and, for each filter stage, the documents it must remove, keyed by ID."""
    rng = Random(0)
    benchmark_text = prose(Random(1), 25)
    texts = {doc_id: prose(rng, rng.randrange(60, 140)) for doc_id in range(300)}
    bad_docs = {
        "quality": {doc_id: junk(rng, 80) for doc_id in range(300, 360)},
        "toxicity": {doc_id: insulting(rng, 90) for doc_id in range(360, 420)},
        "near_duplicates": {
            420: texts[0],
            421: texts[1].replace(" ", "\n", 3),
            422: texts[1],
        },
        "decontamination": {423: f"{prose(rng, 50)} {benchmark_text}"},
    }
    for stage_docs in bad_docs.values():
        texts |= stage_docs
    labels = [
        (n, int(n not in bad_docs["quality"]), int(n in bad_docs["toxicity"]))
        for n in texts
    ]
    tables = {
        "documents": as_documents(texts.items()),
        "labels": labels,
        "benchmark": [(1, benchmark_text)],
    }
    return write_corpus(tmp_path_factory.mktemp("planted"), **tables), bad_docs


def test_each_stage_removes_expected_documents_and_preserves_columns(spark, planted):
    corpus, bad_docs = planted
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    df = add_conflicting_columns(
        read_table(spark, corpus, "documents"), CONFLICTING_COLUMNS
    )
    assert [name for name, _ in filter_stages] == list(bad_docs)
    for name, stage in filter_stages:
        input_rows, df = count_row_occurrences(df), checkpoint_to_scratch(
            stage(spark, df, corpus), name
        )
        assert count_row_occurrences(df) == Counter(
            row for row in input_rows if row[0] not in bad_docs[name]
        )
    sampled_sizes = Counter()
    for row in mix_stage(spark, df, corpus).collect():
        sampled_sizes[row.source] += len(row.text.split())
    total_words = sum(len(row.text.split()) for row in df.collect())
    assert sampled_sizes == pytest.approx(
        {"a": total_words / 6, "b": total_words / 3, None: total_words / 2}, abs=70
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    texts = [*EDGE_CASE_TEXTS, (1, prose(Random(2), 100_000))]
    corpus = write_corpus(tmp_path, documents=[(*row, None, None) for row in texts])
    df = add_conflicting_columns(
        read_table(spark, corpus, "documents"), CONFLICTING_COLUMNS
    )
    expected = count_row_occurrences(df)
    if name == "near_duplicates":
        expected = Counter(
            row for row in expected if row[0] == 9001 or (row[1] or "").strip()
        )
    assert count_row_occurrences(stage(spark, df, corpus).drop("epoch")) == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert result_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
    assert result_df.isEmpty()
