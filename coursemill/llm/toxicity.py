"""Score texts for toxicity with a distance-weighted k-nearest-neighbour classifier.

Toxic words make up a small fraction of a toxic text, so neighbours over the full vocabulary share
its language and topic but not its label. Feature selection is therefore applied first (Yang and
Pedersen, "A comparative study on feature selection in text categorization", 1997): each word or
stem associated with toxicity in the training examples becomes a cue. A word maps to the strongest
cue among itself and its stems, which merges inflections. All other words share one
out-of-vocabulary term.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from coursemill.llm.block_max import BlockMaxIndex, SparseRows
from coursemill.llm.calibration import compute_class_weights, fit_logistic, sigmoid
from coursemill.llm.examples import TrainingSample, SampleLimits, sample_examples
from coursemill.llm.words import (
    TokenizedTexts,
    encode_words,
    flatten_non_empty,
    map_texts,
    split_batches,
)

# Prefix lengths used to truncate words into stems.
STEM_LENGTHS = range(4, 9)

# Keeps the inverse-distance weight finite for a neighbour at distance 0.
_DISTANCE_FLOOR = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, with a logistic calibration from votes to probabilities."""

    cues: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: pa.Array
    id_type: str
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = -np.inf

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Return the toxic fraction of the given examples, weighted by inverse distance."""
        weights = 1 / (1 - cosines + _DISTANCE_FLOOR)
        return float(weights @ self.labels[rows] / weights.sum()) if len(rows) else 0.0


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_size: SampleLimits = SampleLimits(),
    min_evidence: float = 10.83,
    min_lift: float = 4.0,
    neighbours: int = 25,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on a sample of the documents in ``labels`` (id, 1 if toxic and 0 otherwise).

    A word or stem is a cue if it is at least ``min_lift`` times as frequent in toxic examples as in
    clean ones and its likelihood-ratio statistic reaches ``min_evidence`` (by default p < 0.001).
    Cues and postings are built from the sample, so ``sample_size`` bounds the model size. Document
    frequencies are computed over all documents. Calibration uses leave-one-out votes.

    See `sample_examples` for label edge cases. Every text scores 0 if no examples are toxic, and 1
    if all of them are.
    """
    texts = documents.select(id_column, _to_valid_utf8(F.col(text_column))).toDF(
        "id", "text"
    )
    examples = sample_examples(texts, labels, sample_size, seed)
    cues = _select_cues(examples, min_evidence, min_lift)
    idf = _compute_idf(texts, cues)
    vector = map_texts(
        F.col("text"),
        partial(_compute_tfidf_lists, cues, idf),
        "array<struct<term long, weight double>>",
    )
    table = examples.rows.select("id", "label", "lot", vector.alias("vector")).toArrow()
    # Examples with the same term count have similar weights, so sorting keeps block maxima tight.
    table = table.append_column("terms", pc.list_value_length(table["vector"]))
    table = table.sort_by([("terms", "ascending"), ("lot", "ascending")])
    entries = table["vector"].combine_chunks().flatten()
    vectors = SparseRows(
        lengths_to_offsets(table["terms"].to_numpy()),
        *(field.to_numpy() for field in entries.flatten()),
    )
    model = ToxicityModel(
        cues,
        idf,
        BlockMaxIndex(vectors, len(idf)),
        table["id"].combine_chunks(),
        examples.rows.schema["id"].dataType.simpleString(),
        table["label"].to_numpy(),
        neighbours,
    )
    return _calibrate_model(model, vectors, examples.positive_share)


def predict_toxicity(text: Column, model: ToxicityModel, evidence: int = 3) -> Column:
    """Return a struct of a text's toxicity probability (``score``), ``cues`` and ``examples``.

    ``cues`` lists the text's distinct words that match a cue, sorted. ``examples`` lists the top
    ``evidence`` voting neighbours, each with ``id``, ``label`` and ``cosine``. Ties are broken by
    position in the index, which is deterministic across runs.

    The result depends only on the text: other columns' names and values are irrelevant, duplicate
    rows get identical results, and empty input produces empty output. Null and empty texts have no
    neighbours and are scored as a vote of 0. Texts are never truncated.
    """
    return_type = (
        "score double, cues array<string>,"
        f" examples array<struct<id {model.id_type}, label int, cosine double>>"
    )
    return map_texts(
        _to_valid_utf8(text), partial(_score_batch, model, evidence), return_type
    )


def _to_valid_utf8(text: Column) -> Column:
    return F.make_valid_utf8(text.cast("string"))


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens, processing each distinct raw word once."""
    raw_words = encode_words(texts)
    tokens = pc.split_pattern_regex(
        pc.utf8_lower(raw_words.vocabulary), r"[^\pL\pM\pN]+"
    )
    tokens, vocab_token_counts = flatten_non_empty(tokens)
    encoded = tokens.dictionary_encode()
    token_counts = vocab_token_counts[raw_words.ids]
    ids = encoded.indices.to_numpy()[
        concat_ranges(
            lengths_to_offsets(vocab_token_counts)[raw_words.ids], token_counts
        )
    ]
    return TokenizedTexts(
        encoded.dictionary,
        ids,
        np.diff(
            lengths_to_offsets(token_counts)[lengths_to_offsets(raw_words.lengths)]
        ),
    )


def _expand_with_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by one block of stems for each length in `STEM_LENGTHS`."""
    stems = (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS)
    wildcard, separator = (pa.scalar(value, words.type) for value in ("*", ""))
    return pa.concat_arrays(
        [words, *(pc.binary_join_element_wise(s, wildcard, separator) for s in stems)]
    )


def _select_cues(
    examples: TrainingSample, min_evidence: float, min_lift: float
) -> pa.Array:
    """Select cues by descending G-statistic. Ties put stems before words, then sort lexically."""
    n_clean, n_toxic = examples.counts
    if not (n_clean and n_toxic):
        return pa.array([], pa.string())
    partial_counts = examples.rows.mapInArrow(
        _count_by_label, "form string, clean long, toxic long"
    )
    counts = partial_counts.groupBy("form").sum().toDF(*partial_counts.columns)
    clean, toxic = F.col("clean"), F.col("toxic")
    g_statistic = 2 * (
        _binomial_log_likelihood(toxic, n_toxic)
        + _binomial_log_likelihood(clean, n_clean)
        - _binomial_log_likelihood(toxic + clean, n_toxic + n_clean)
    )
    is_cue = (toxic / n_toxic >= min_lift * clean / n_clean) & (
        g_statistic >= min_evidence
    )
    sort_keys = {
        "weakness": -g_statistic,
        "is_word": ~F.col("form").endswith("*"),
        "form": F.col("form"),
    }
    cues = counts.where(is_cue).withColumns(sort_keys).select(*sort_keys).toArrow()
    return cues.sort_by([(name, "ascending") for name in sort_keys])[
        "form"
    ].combine_chunks()


def _binomial_log_likelihood(successes: Column, trials: int) -> Column:
    """Compute the log-likelihood of a binomial count at its maximum-likelihood rate."""
    success_term, failure_term = (
        F.when(n > 0, n * F.log(n / trials)).otherwise(0)
        for n in (successes, trials - successes)
    )
    return success_term + failure_term


def _count_by_label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of the clean and toxic texts that contain each word or stem."""
    for batch in split_batches(batches):
        words = _tokenize(batch["text"])
        forms = _expand_with_stems(words.vocabulary).dictionary_encode()
        form_ids = forms.indices.to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
        n_forms = len(forms)
        rows, ids, _ = _count_term_frequencies(
            words.lengths * len(form_ids), form_ids.T[words.ids].ravel(), n_forms
        )
        flat_indices = 2 * ids + batch["label"].to_numpy()[rows]
        clean, toxic = (
            np.bincount(flat_indices, minlength=2 * len(forms.dictionary))
            .reshape(-1, 2)
            .T
        )
        yield pa.record_batch(
            {"form": forms.dictionary, "clean": clean, "toxic": toxic}
        )


def _count_term_frequencies(
    lengths: np.ndarray, term_ids: np.ndarray, n_terms: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, term id and count of each distinct (text, term) pair, sorted."""
    pairs, counts = np.unique(
        lengths_to_segment_ids(lengths).astype(np.int64) * n_terms + term_ids,
        return_counts=True,
    )
    return *np.divmod(pairs, max(n_terms, 1)), counts


def _tokenize_with_term_ids(
    cues: pa.Array, texts: pa.Array
) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize texts and map each token to its strongest cue's index, or ``len(cues)`` if none."""
    words = _tokenize(texts)
    ranks = (
        pc.index_in(_expand_with_stems(words.vocabulary), cues)
        .fill_null(len(cues))
        .to_numpy()
    )
    return words, ranks.reshape(1 + len(STEM_LENGTHS), -1).min(axis=0)[words.ids]


def _compute_idf(texts: DataFrame, cues: pa.Array) -> np.ndarray:
    def emit_document_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, terms = _tokenize_with_term_ids(cues, batch["text"])
            yield pa.record_batch(
                {
                    "term": _count_term_frequencies(
                        words.lengths, terms, len(cues) + 1
                    )[1]
                }
            )

    doc_frequencies = np.zeros(len(cues) + 1)
    terms = texts.select("text").mapInArrow(emit_document_terms, "term long")
    for term, count in terms.groupBy("term").count().collect():
        doc_frequencies[term] = count
    return 1 + np.log((1 + texts.count()) / (1 + doc_frequencies))


def _compute_tfidf_vectors(
    idf: np.ndarray, words: TokenizedTexts, terms: np.ndarray
) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with weights ``(1 + ln tf) * idf``."""
    rows, terms, counts = _count_term_frequencies(words.lengths, terms, len(idf))
    weights = (1 + np.log(counts)) * idf[terms]
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    return SparseRows(
        lengths_to_offsets(np.bincount(rows, minlength=len(words.lengths))),
        terms,
        weights,
    )


def _compute_tfidf_lists(cues: pa.Array, idf: np.ndarray, texts: pa.Array) -> pa.Array:
    vectors = _compute_tfidf_vectors(idf, *_tokenize_with_term_ids(cues, texts))
    entries = pa.StructArray.from_arrays(
        [vectors.terms, vectors.weights], ["term", "weight"]
    )
    return pa.ListArray.from_arrays(vectors.bounds, entries)


def _find_nearest_examples(
    index: BlockMaxIndex, vectors: SparseRows, k: int
) -> list[tuple[np.ndarray, ...]]:
    """Find the ``k`` nearest examples for each vector, caching results for identical vectors."""
    cache, results = {}, []
    for row in range(len(vectors.bounds) - 1):
        terms, weights = vectors.row(row)
        key = terms.tobytes() + weights.tobytes()
        if key not in cache:
            cache[key] = index.nearest(terms, weights, k)
        results.append(cache[key])
    return results


def _calibrate_model(
    model: ToxicityModel, vectors: SparseRows, toxic_share: float
) -> ToxicityModel:
    if not model.labels.any():
        return model
    if model.labels.all():
        return replace(model, intercept=np.inf)
    votes = np.zeros(len(model.labels))
    for query_row, (rows, cosines) in enumerate(
        _find_nearest_examples(model.index, vectors, model.neighbours + 1)
    ):
        non_self_indices = np.flatnonzero(rows != query_row)[: model.neighbours]
        votes[query_row] = model.vote(rows[non_self_indices], cosines[non_self_indices])
    slope, intercept = fit_logistic(
        votes, model.labels, compute_class_weights(model.labels, toxic_share)
    )
    return replace(model, slope=slope, intercept=intercept)


def _score_batch(model: ToxicityModel, evidence: int, texts: pa.Array) -> pa.Array:
    words, terms = _tokenize_with_term_ids(model.cues, texts)
    knn_results = _find_nearest_examples(
        model.index, _compute_tfidf_vectors(model.idf, words, terms), model.neighbours
    )
    votes = np.array([model.vote(*result) for result in knn_results])
    rows, cosines = (
        np.concatenate([values[:evidence] for values in arrays])
        for arrays in zip(*knn_results)
    )
    top_examples = pa.StructArray.from_arrays(
        [model.example_ids.take(rows), model.labels[rows], cosines],
        ["id", "label", "cosine"],
    )
    example_offsets = lengths_to_offsets(
        np.array([min(len(neighbours), evidence) for neighbours, _ in knn_results])
    )
    return pa.StructArray.from_arrays(
        [
            sigmoid(model.slope * votes + model.intercept),
            _distinct_words(words, terms < len(model.cues)),
            pa.ListArray.from_arrays(example_offsets, top_examples),
        ],
        ["score", "cues", "examples"],
    )


def _distinct_words(words: TokenizedTexts, mask: np.ndarray) -> pa.Array:
    """Return the sorted, distinct words selected by ``mask`` for each text."""
    lengths = np.diff(lengths_to_offsets(mask)[lengths_to_offsets(words.lengths)])
    selected = words.vocabulary.take(words.ids[mask])
    sorted_vocab = selected.unique().sort()
    rows, word_ids, _ = _count_term_frequencies(
        lengths, pc.index_in(selected, sorted_vocab).to_numpy(), len(sorted_vocab)
    )
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(lengths)))
    return pa.ListArray.from_arrays(offsets, sorted_vocab.take(word_ids))
