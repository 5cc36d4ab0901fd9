"""Detect benchmark contamination with a prefix-filtered set join, using native Spark functions.

Each window of a benchmark item is a set of word shingles with their offsets. A document span that
matches ``k`` of a window's ``n`` shingles must match at least one of any ``n - k + 1`` of them, so
only that many are joined, choosing the rarest in the corpus. A phrase shared by a third of the
corpus therefore generates no candidates unless a window has nothing rarer. Candidates are filtered
to positions where the whole window fits in the document, then verified word by word.

The corpus is scanned once and full texts are never shuffled: a shingle that passes a Bloom filter
of the benchmark's shingles is kept with only a few words of context. Joins are salted, so an item
that has leaked into a large fraction of the corpus is verified across many tasks.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.llm.bloom import (
    FILTER_ROWS,
    apply_to_bloom_candidates,
    with_bloom_membership,
)
from coursemill.llm.frames import salted_join, temp_column_name, checkpoint_to_scratch

# Applied after lowercasing: matches a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shingle_words: int = 5,
    min_containment: float = 1.0,
    filter_rows: int = FILTER_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the windows of ``benchmark`` (``item_id``, ``text``) that occur in each document.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches a span of equal length that has at least ``min_containment`` of its shingles at the
    same offsets; 1 requires an exact match. Text is tokenized with `WORD_PATTERN` after lowercasing
    A-Z. A benchmark too large for ``filter_rows`` lets more Bloom filter false positives into the
    join, but never changes the result.

    Returns one row per input row: the id, ``text_hash`` (XXH64), ``n_words``, ``n_hit`` (words
    covered by any match), ``spans`` (the 1-based ``first`` and ``last`` positions of each run of
    matched words) and the sorted ``item_ids``.

    Null and empty texts have no words: such documents are clean, and such items match nothing.
    Document ids may be null or duplicated; each row is evaluated on its own text. Duplicate item
    ids are listed once. An item with a null id still matches but is not listed. An empty benchmark
    leaves all documents clean, and an empty corpus returns no rows. Other columns are ignored.
    """
    if not (1 <= shingle_words <= window_words and 0 < min_containment <= 1):
        raise ValueError(
            "Shingles must fit into a window, and containment must lie in (0, 1]"
        )
    item_windows = checkpoint_to_scratch(
        _build_item_windows(benchmark, window_words), "item-windows"
    )
    shingles = checkpoint_to_scratch(
        _build_window_shingles(item_windows, shingle_words, min_containment), "shingles"
    )
    tokenized = documents.select(
        _build_row_key(id_column, text_column), _tokenize(text_column)
    )
    postings = _build_postings(
        tokenized, shingles, window_words, shingle_words, filter_rows
    )
    postings = checkpoint_to_scratch(postings, "postings")
    candidates = postings.where(F.col("shingle").isNotNull())
    occurrences = _find_window_occurrences(
        candidates,
        checkpoint_to_scratch(
            _select_prefix_shingles(shingles, candidates), "prefixes"
        ),
    )
    summary = _summarize_contamination(
        checkpoint_to_scratch(occurrences, "occurrences"), item_windows
    )
    results = (
        postings.where("opens_row")
        .select("row", "n_words")
        .join(summary, "row", "left")
    )
    return results.select(
        F.col("row.id").alias(id_column),
        "row.text_hash",
        F.col("n_words").cast("long"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: float,
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all columns."""
    contamination = find_contamination(
        documents, benchmark, id_column=id_column, text_column=text_column, **options
    )
    key_column = temp_column_name("row")
    row_key = F.struct(F.col(id_column).alias("id"), "text_hash").alias(key_column)
    contaminated_keys = checkpoint_to_scratch(
        contamination.where("n_hit > 0").select(row_key).distinct(), "contaminated"
    )
    keyed = documents.withColumn(key_column, _build_row_key(id_column, text_column))
    return apply_to_bloom_candidates(
        keyed,
        key_column,
        contaminated_keys,
        lambda df: df.join(contaminated_keys, key_column, "anti"),
    ).drop(key_column)


def _build_row_key(id_column: str, text_column: str) -> Column:
    text_hash = F.xxhash64(F.col(text_column).cast("string")).alias("text_hash")
    return F.struct(F.col(id_column).alias("id"), text_hash).alias("row")


def _tokenize(text_column: str) -> Column:
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words")


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct sliding windows of each item as space-separated strings."""
    items = benchmark.select("item_id", _tokenize("text")).where(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    window = F.array_join(F.slice("words", "start", window_words), " ").alias("window")
    return (
        items.withColumn("start", F.explode(starts))
        .select("item_id", window)
        .distinct()
    )


def _build_window_shingles(
    windows: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return one shingle per distinct window and offset, with allowed mismatches in ``spare``."""
    words = F.split("window", " ")
    sized_windows = (
        windows.select("window").distinct().withColumn("length", F.size(words))
    )
    sized_windows = sized_windows.withColumn(
        "width", F.least("length", F.lit(shingle_words))
    )
    num_shingles = F.col("length") - F.col("width") + 1
    min_matches = F.ceil(num_shingles * F.lit(min_containment).cast("decimal(10, 9)"))
    return (
        sized_windows.withColumn("spare", num_shingles - min_matches)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), num_shingles - 1)))
        .withColumn("shingle", F.xxhash64(F.slice(words, F.col("offset") + 1, "width")))
    )


def _build_postings(
    tokenized: DataFrame,
    shingles: DataFrame,
    window_words: int,
    shingle_words: int,
    filter_rows: int,
) -> DataFrame:
    """Return postings that pass the Bloom filter, and one ``opens_row`` marker per document."""
    (widths,) = shingles.agg(F.collect_set("width")).first()
    widths = sorted(widths) or [shingle_words]
    position = F.col("position")
    width = F.col("width")
    max_offset = window_words - shingle_words
    context_start = F.greatest(position - max_offset, F.lit(1))
    all_positions = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)))
    postings = tokenized.withColumn("position", F.explode_outer(all_positions))
    postings = postings.withColumn("width", F.explode(F.lit(widths))).select(
        "row",
        F.size("words").alias("n_words"),
        ((position == 1) & (width == widths[0])).alias("opens_row"),
        position,
        F.xxhash64(F.slice("words", position, width)).alias("shingle"),
        context_start.alias("context_start"),
        F.concat_ws(
            " ", F.slice("words", context_start, max_offset + window_words)
        ).alias("context"),
    )
    flagged = with_bloom_membership(
        postings, "shingle", shingles.select("shingle"), "passes", filter_rows
    )
    masked_columns = {
        name: F.when(F.col("passes"), F.col(name)) for name in ("shingle", "context")
    }
    return (
        flagged.where("passes OR opens_row").withColumns(masked_columns).drop("passes")
    )


def _select_prefix_shingles(shingles: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each window's ``spare + 1`` rarest shingles, then drop those not in the corpus."""
    frequencies = postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    window_spec = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    ranked = shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", F.row_number().over(window_spec)
    )
    return ranked.where("rank <= spare + 1 AND frequency > 0").drop("rank", "frequency")


def _find_window_occurrences(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return verified window matches as ``row``, ``window``, ``start`` and ``length``."""
    start = F.col("position") - F.col("offset")
    length = F.col("length")
    width = F.col("width")
    is_long_enough = F.col("n_words") >= length
    is_in_bounds = start.between(1, F.col("n_words") - length + 1)
    slice_start = F.greatest(start - F.col("context_start") + 1, F.lit(1))
    span_tokens = F.slice(F.split("context", " "), slice_start, length)
    window_tokens = F.split("window", " ")
    mismatches = F.filter(
        F.sequence(F.lit(1), length - width + 1),
        lambda pos: F.slice(span_tokens, pos, width)
        != F.slice(window_tokens, pos, width),
    )
    is_match = (span_tokens == window_tokens) | (
        (F.col("spare") > 0) & (F.size(mismatches) <= F.col("spare"))
    )
    candidates = salted_join(postings, prefixes, "shingle", F.struct("row", "position"))
    verified = candidates.where(is_long_enough & is_in_bounds & is_match)
    return verified.select("row", "window", start.alias("start"), "length").distinct()


def _summarize_contamination(
    occurrences: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Aggregate matches per document. Its word count and the benchmark size bound the arrays."""
    covered_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    positions = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list(covered_positions)))
    )
    hits = occurrences.groupBy("row").agg(positions.alias("hit"))
    hit_positions = F.col("hit")
    span_starts = F.filter(
        hit_positions, lambda pos, i: ~F.get(hit_positions, i - 1).eqNullSafe(pos - 1)
    )
    span_ends = F.filter(
        hit_positions, lambda pos, i: ~F.get(hit_positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = F.zip_with(
        span_starts, span_ends, lambda a, b: F.struct(a.alias("first"), b.alias("last"))
    )
    item_matches = salted_join(
        occurrences, item_windows, "window", F.struct("row", "start")
    )
    items = item_matches.groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return hits.select(
        "row", F.size(hit_positions).alias("n_hit"), spans.alias("spans")
    ).join(items, "row")
