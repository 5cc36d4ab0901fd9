"""Detect licences in texts by the Dice coefficient over word bigrams, using native Spark functions.

A licence is usually a small part of a text, so matching runs on passages: each sentence, each line,
each run of licence-like sentences, and the whole text. For sets of sizes ``a`` and ``b`` the
coefficient is at most ``2 min(a, b) / (a + b)``, which prunes most templates by size alone. The
templates are literals in the query plan, so the scan is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm.frames import with_derived_columns
from coursemill.llm.licence_texts import TEMPLATES

# Matches letters and digits in lowercased text. Version numbers such as 2.0 stay a single token.
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.[0-9]++){0,3}"

# A period followed by a number, as in "v. 2.0", is not a sentence boundary.
_SENTENCE_END_PATTERN = r"[.!?]\s++(?![0-9]|$)"


def scan_licences(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    min_dice: float = 0.8,
    text_column: str = "text",
) -> DataFrame:
    """Match texts against ``templates`` (licence, text) and add matches that reach ``min_dice``.

    Matching ignores case, punctuation, line wrapping and the "licence"/"license" spelling.
    ``licence_matches`` lists each passage's best ``licence`` with its ``dice``, ``first_line`` and
    ``last_line`` (1-based), best match first; the ``licence`` and ``dice`` columns hold the top
    match. When passages overlap, only the one matching the larger template is kept. Ties are broken
    by larger template, then earlier passage, then licence name.

    If nothing matches, as with null and empty texts, the list is empty and the other two columns
    are null. Texts are never truncated. Only the text column is read, and existing columns with the
    output names are replaced. Duplicate rows are preserved, and empty input gives empty output.
    """
    if not templates or not 0 < min_dice <= 1:
        raise ValueError(
            "There must be a template, and the coefficient must lie in (0, 1]"
        )
    catalogue, template_bigrams = _compile_templates(documents.sparkSession, templates)

    def build_passage(words: Column, first: Column, last: Column) -> Column:
        return _evaluate_once(
            F.array_distinct(_hash_bigrams(words)),
            lambda bigrams: F.struct(
                first.alias("first"),
                last.alias("last"),
                F.size(bigrams).alias("size"),
                F.filter(bigrams, lambda bigram: bigram.isin(template_bigrams)).alias(
                    "shared"
                ),
            ),
        )

    def can_match(passage: Column) -> Column:
        """Check the Dice upper bound given by the passage's overlap with all templates combined."""
        shared_count = F.size(passage["shared"])
        return (
            _dice_coefficient(shared_count, passage["size"], shared_count) >= min_dice
        )

    def find_matches(sentences: Column) -> Column:
        def span_to_passage(span: Column) -> Column:
            first, last = span["first"], span["last"]
            words = F.flatten(F.slice(sentences, first + 1, last - first + 1)["words"])
            return build_passage(words, first, last)

        def add_multi_sentence_passages(passages: Column) -> Column:
            return F.concat(
                passages,
                F.transform(
                    _find_multi_sentence_spans(passages, sentences), span_to_passage
                ),
            )

        sentence_passages = F.transform(
            sentences, lambda sentence, i: build_passage(sentence["words"], i, i)
        )
        candidates = F.filter(
            _evaluate_once(sentence_passages, add_multi_sentence_passages), can_match
        )
        best_matches = F.transform(
            candidates,
            lambda passage: _find_best_template(passage, catalogue, min_dice),
        )
        resolved_matches = _evaluate_once(
            F.sort_array(F.array_compact(best_matches)), _resolve_overlapping_matches
        )
        return F.transform(
            resolved_matches, lambda match: _with_line_range(match, sentences)
        )

    def build_output_columns(matches: Column) -> dict[str, Column]:
        best_match = F.get(matches, 0)
        return {
            "licence": best_match["licence"],
            "dice": best_match["dice"],
            "licence_matches": matches,
        }

    return with_derived_columns(
        documents,
        _evaluate_once(_split_sentences(F.col(text_column)), find_matches),
        build_output_columns,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``func`` references it, even inside other lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _normalize_text(text: Column) -> Column:
    lowercased = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    return F.replace(lowercased, F.lit("licenc"), F.lit("licens"))


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _split_sentences(text: Column) -> Column:
    """Return each sentence's ``words`` and ``line`` number. A line break also ends a sentence."""

    def split_line(line: Column, line_index: Column) -> Column:
        return F.transform(
            F.split(line, _SENTENCE_END_PATTERN),
            lambda sentence: F.struct(
                _tokenize(sentence).alias("words"), (line_index + 1).alias("line")
            ),
        )

    return F.flatten(F.transform(F.split(_normalize_text(text), "\n"), split_line))


def _hash_bigrams(words: Column) -> Column:
    """Return a 64-bit hash of each pair of adjacent words."""

    def hash_pairs(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        return F.transform(
            next_tokens, lambda next_token, i: F.xxhash64(F.get(tokens, i), next_token)
        )

    return _evaluate_once(words, hash_pairs)


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[Column, list[int]]:
    """Return a literal array of (``licence``, ``bigrams``) structs and all distinct bigrams."""
    licences, texts = (F.lit(list(values)) for values in zip(*templates))
    bigram_sets = F.transform(
        texts,
        lambda text: F.array_distinct(_hash_bigrams(_tokenize(_normalize_text(text)))),
    )
    (bigram_sets,) = spark.range(1).select(bigram_sets).first()
    literals = (
        f"array({', '.join(f'{bigram}L' for bigram in bigram_set)})"
        for bigram_set in bigram_sets
    )
    bigrams = F.expr(f"array({', '.join(literals)})").cast("array<array<long>>")
    catalogue = F.arrays_zip(licences.alias("licence"), bigrams.alias("bigrams"))
    return catalogue, sorted(
        {bigram for bigram_set in bigram_sets for bigram in bigram_set}
    )


def _find_multi_sentence_spans(sentence_passages: Column, sentences: Column) -> Column:
    """Return ``first``/``last`` sentence indices for the text, each line and each licence-like run.

    In a licence-like run, at least half of each sentence's bigrams occur in the templates.
    Sentences with fewer than two words are skipped and do not break a run.
    """

    def build_span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"))

    def find_runs(passages: Column, key_func: Callable[[Column], Column]) -> Column:
        def find_boundaries(offset: int) -> Column:
            def is_boundary(passage: Column, i: Column) -> Column:
                return key_func(passage) != F.coalesce(
                    key_func(F.get(passages, i + offset)), F.lit(0)
                )

            return F.filter(passages, is_boundary)["first"]

        return F.zip_with(find_boundaries(-1), find_boundaries(1), build_span)

    def flag_licence_like(passage: Column) -> Column:
        return F.when(2 * F.size(passage["shared"]) >= passage["size"], 1)

    line_spans = find_runs(
        sentence_passages, lambda passage: F.get(sentences, passage["first"])["line"]
    )
    passages_with_bigrams = F.filter(
        sentence_passages, lambda passage: passage["size"] > 0
    )
    full_span = F.array(build_span(F.lit(0), F.size(sentence_passages) - 1))
    spans = F.concat(
        full_span,
        line_spans,
        _evaluate_once(
            passages_with_bigrams,
            lambda passages: find_runs(passages, flag_licence_like),
        ),
    )
    return F.filter(spans, lambda span: span["first"] < span["last"])


def _dice_coefficient(
    intersection_size: Column, left_size: Column, right_size: Column
) -> Column:
    return F.try_divide(2 * intersection_size, left_size + right_size)


def _find_best_template(passage: Column, catalogue: Column, min_dice: float) -> Column:
    """Return the passage's best match, or null. Better matches sort first in ascending order."""
    passage_size = passage["size"]

    def can_reach_threshold(template: Column) -> Column:
        template_size = F.size(template["bigrams"])
        return (
            _dice_coefficient(
                F.least(template_size, F.size(passage["shared"])),
                passage_size,
                template_size,
            )
            >= min_dice
        )

    def score_template(template: Column) -> Column:
        template_size = F.size(template["bigrams"])
        intersection_size = F.size(
            F.array_intersect(template["bigrams"], passage["shared"])
        )
        return F.struct(
            (-_dice_coefficient(intersection_size, passage_size, template_size)).alias(
                "minus_dice"
            ),
            (-template_size).alias("minus_size"),
            passage["first"].alias("first"),
            passage["last"].alias("last"),
            template["licence"].alias("licence"),
        )

    scored_matches = F.transform(
        F.filter(catalogue, can_reach_threshold), score_template
    )
    return F.array_min(
        F.filter(scored_matches, lambda match: -match["minus_dice"] >= min_dice)
    )


def _resolve_overlapping_matches(matches: Column) -> Column:
    """Deduplicate sorted matches and resolve overlaps in favour of the larger template.

    Ties are broken by higher Dice coefficient, then shorter passage.
    """

    def span_length(match: Column) -> Column:
        return match["last"] - match["first"]

    def sort_key(match: Column) -> Column:
        return F.array(match["minus_size"], match["minus_dice"], span_length(match))

    def overlaps(left: Column, right: Column) -> Column:
        return (left["first"] <= right["last"]) & (right["first"] <= left["last"])

    def should_keep(match: Column, multi_sentence_matches: Column) -> Column:
        candidates = F.when(span_length(match) > 0, matches).otherwise(
            multi_sentence_matches
        )
        return ~F.exists(
            candidates,
            lambda other: overlaps(match, other) & (sort_key(other) < sort_key(match)),
        )

    distinct_matches = F.filter(
        matches, lambda match, i: ~match.eqNullSafe(F.get(matches, i - 1))
    )
    return _evaluate_once(
        F.filter(matches, lambda match: span_length(match) > 0),
        lambda multi_sentence_matches: F.filter(
            distinct_matches, lambda match: should_keep(match, multi_sentence_matches)
        ),
    )


def _with_line_range(match: Column, sentences: Column) -> Column:
    line_fields = (
        sentences[match[bound]]["line"].alias(f"{bound}_line")
        for bound in ("first", "last")
    )
    return F.struct(
        match["licence"].alias("licence"),
        (-match["minus_dice"]).alias("dice"),
        *line_fields,
    )
