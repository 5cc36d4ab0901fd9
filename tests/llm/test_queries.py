"""Tests for the full-table queries on the generated corpus."""

import re
from collections import Counter
from html import unescape
from statistics import mean
from zlib import crc32

import numpy as np
import pytest

from coursemill.cli import main
from coursemill.llm import queries, reference_sql
from coursemill.llm.__main__ import JOBS
from tests.llm.plain_simhash import groups_by_brute_force
from tests.llm.support import EDGE_CASE_TEXTS, split_words, write_corpus
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.zones import read_table

QUERY_SQL_PAIRS = [
    (queries.archived_pages, reference_sql.ARCHIVED_PAGES_SQL),
    (queries.benchmark_overlap, reference_sql.BENCHMARK_OVERLAP_SQL),
]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=EDGE_CASE_TEXTS,
        benchmark=[(10, "very same ROW"), (9, "twice"), (None, "one"), (1, None)],
        pages=[(page_id, None, text) for page_id, text in EDGE_CASE_TEXTS],
    )


@pytest.mark.parametrize("corpus_name", ["sample_zone", "odd_corpus"])
@pytest.mark.parametrize(
    ("query", "statement"), QUERY_SQL_PAIRS, ids=["archives", "overlap"]
)
def test_query_matches_reference_sql(spark, request, corpus_name, query, statement):
    corpus = request.getfixturevalue(corpus_name)
    assert_matches_sql(query(spark, corpus), corpus, statement)


def assert_holdout_rows(rows, corpus, modulus, remainder):
    doc_ids = sorted(document["doc_id"] for document in read_table(corpus, "documents"))
    expected = [
        (doc_id, crc32(str(doc_id).encode()) % modulus == remainder)
        for doc_id in doc_ids
    ]
    assert sorted(row[:2] for row in rows) == expected


@pytest.mark.parametrize(
    ("query", "column", "fold", "accuracy"),
    [
        (queries.quality_scores, "quality", (5, 0), 0.98),
        (queries.toxicity_scores, "toxic", (4, 2), 0.93),
    ],
)
def test_holdout_accuracy_meets_threshold(
    spark, sample_zone, query, column, fold, accuracy
):
    labels = {row["doc_id"]: row[column] for row in read_table(sample_zone, "labels")}
    rows = query(spark, sample_zone).collect()
    assert_holdout_rows(rows, sample_zone, *fold)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    holdout_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert mean(row.predicted == labels[row.doc_id] for row in holdout_rows) >= accuracy
    training_rows = (
        queries.HoldOut(*fold).training_labels(spark, sample_zone, column).collect()
    )
    assert {row.doc_id for row in training_rows} == set(labels) - {
        row.doc_id for row in holdout_rows
    }


def test_language_model_outperforms_unigram_baseline_on_holdout(spark, sample_zone):
    rows = queries.language_model_scores(spark, sample_zone).collect()
    assert_holdout_rows(rows, sample_zone, 7, 2)
    assert {row.train_tokens for row in rows} == {
        sum(row[2] for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_neighbour_recall_is_at_least_90_percent(spark, sample_zone):
    embeddings = read_table(sample_zone, "embeddings")
    ids, vectors = (
        np.array([row[name] for row in embeddings]) for name in ("vec_id", "embedding")
    )
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    nearest_ids = ids[np.argsort(-dot_products, kind="stable")[:, :20]]
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(ids, nearest_ids)
        if query_id % 20 == 0
        for vec_id in row
    }
    neighbours = queries.embedding_neighbours(spark, sample_zone).collect()
    assert len(neighbours) == len(expected)
    assert mean((row.query_id, row.vec_id) in expected for row in neighbours) >= 0.9


def test_page_texts_match_generated_article_blocks(spark, sample_zone):
    def extract_article_text(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        text_blocks = (
            unescape(block.replace("<b>", "").replace("<br>", " ")) for block in blocks
        )
        return "\n\n".join(
            " ".join(block.split()) for block in text_blocks if block.strip()
        )

    texts = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_table(sample_zone, "pages")
    }
    result_df = queries.page_texts(spark, sample_zone).select(
        "page_id", "text", "n_chars"
    )
    assert_rows(
        result_df, [(page_id, text, len(text)) for page_id, text in texts.items()]
    )


def test_simhash_groups_match_brute_force(spark, sample_zone):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table(sample_zone, "documents")
    ]
    groups = groups_by_brute_force(rows)
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group)
        for doc_id, fingerprint, group in groups
    ]
    assert_rows(queries.simhash_groups(spark, sample_zone), expected)


def test_source_mix_uses_cyclic_weights_and_approximates_targets(spark, sample_zone):
    documents = {row["doc_id"]: row for row in read_table(sample_zone, "documents")}
    sizes = {doc_id: len(split_words(row["text"])) for doc_id, row in documents.items()}
    sources = sorted({row["source"] for row in documents.values()})
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    words_per_weight = sum(sizes.values()) / sum(weights.values())
    sampled_sizes = Counter()
    for row in queries.source_mix(spark, sample_zone).collect():
        source = documents[row.doc_id]["source"]
        assert (row.size, row.target) == (
            sizes[row.doc_id],
            pytest.approx(words_per_weight * weights[source]),
        )
        sampled_sizes[source] += row.taken
    targets = {source: words_per_weight * weight for source, weight in weights.items()}
    assert sampled_sizes == pytest.approx(targets, abs=max(sizes.values()) / 2)


def test_licence_command_finds_exactly_the_generated_notices(
    spark, sample_zone, tmp_path
):
    licence_by_notice = {
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }
    expected = [
        (
            row["doc_id"],
            next(
                filter(None, map(licence_by_notice.get, row["text"].split("\n"))), None
            ),
        )
        for row in read_table(sample_zone, "documents")
    ]
    output_path = str(tmp_path / "licences")
    main(
        ["document_licences", "--corpus", sample_zone, "--save-result", output_path],
        JOBS,
    )
    assert_rows(spark.read.parquet(output_path).select("doc_id", "licence"), expected)
