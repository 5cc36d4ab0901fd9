"""Extract the main text of web pages using a per-host consensus on its DOM path.

Scoring a page in isolation is unreliable: a long teaser may outscore a short article. Pages on the
same host share a few templates, so each page votes for the path (tags and classes) of its
highest-scoring container. A second pass then extracts text using each host's winning paths.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.llm.frames import (
    temp_column_name,
    checkpoint_to_scratch,
    with_derived_columns,
    with_key_summary,
)
from coursemill.llm.page_outline import Container, Outline
from coursemill.llm.words import compute_text_slices

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]{1,45}\]|[^/?#:\s]{1,255})"

_EXTRACTION_TYPE = pa.struct(
    {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
)


def extract_main_text(
    pages: DataFrame,
    *,
    min_votes: int = 2,
    min_share: float = 0.2,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add each page's main ``text``, its DOM ``path``, and a ``by_consensus`` flag.

    A consensus path needs at least ``min_votes`` votes and ``min_share`` of its host's votes. Each
    page uses the most-voted consensus path where it has text, falling back to its own best
    container. Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are
    removed wherever they appear. Character references are decoded, whitespace within a block is
    collapsed, and blocks are separated by a blank line.

    Null, empty and boilerplate-only pages get an empty text and a null path. Pages are parsed in
    full regardless of length or malformed markup. A page whose URL is null or has no host is scored
    in isolation. Container ties go to the innermost, then the first; path ties are broken by hash.
    Duplicate rows each vote and are preserved, and empty input gives empty output. Existing columns
    with the output names are replaced.
    """
    url = F.col(url_column).cast("string")
    host = F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))
    html = F.make_valid_utf8(F.coalesce(F.col(html_column).cast("string"), F.lit("")))
    page_votes = pages.select(
        host.alias("key"), F.arrow_udf(_compute_path_votes, "long")(html).alias("path")
    )
    vote_counts = checkpoint_to_scratch(
        page_votes.groupBy("key", "path").agg(F.count("*").alias("votes")), "path-votes"
    )
    consensus_paths = checkpoint_to_scratch(
        _select_consensus_paths(vote_counts.dropna(), min_votes, min_share),
        "host-paths",
    )
    paths_column = temp_column_name("paths")
    pages_with_paths = with_key_summary(
        pages,
        host,
        consensus_paths,
        lambda summary: {paths_column: summary["paths"]},
        url,
    )
    extract_udf = F.arrow_udf(
        _extract_batch, "text string, path string, by_consensus boolean"
    )

    def unpack_fields(extraction: Column) -> dict[str, Column]:
        return {name: extraction[name] for name in _EXTRACTION_TYPE.names}

    return with_derived_columns(
        pages_with_paths, extract_udf(html, paths_column), unpack_fields
    ).drop(paths_column)


def _select_consensus_paths(
    vote_counts: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return each host's consensus ``paths`` (at most 1 / min_share), by descending vote count."""
    if not 0 < min_share <= 1:
        raise ValueError("The share of votes must lie in (0, 1]")
    rank_window = Window.partitionBy("key").orderBy(F.desc("votes"), "path")
    ranked_paths = vote_counts.withColumn("rank", F.row_number().over(rank_window))
    host_totals = vote_counts.groupBy("key").agg(F.sum("votes").alias("n_rows"))
    meets_threshold = F.col("votes") >= F.greatest(
        F.lit(min_votes), min_share * F.col("n_rows")
    )
    consensus_paths = (
        ranked_paths.where(F.col("rank") <= int(1 / min_share))
        .join(host_totals, "key")
        .where(meets_threshold)
    )
    sorted_paths = F.sort_array(F.collect_list(F.struct("rank", "path")))
    return consensus_paths.groupBy("key", "n_rows").agg(
        sorted_paths["path"].alias("paths")
    )


def _select_best_container(containers: Sequence[Container]) -> Container | None:
    best = None
    for container in containers:
        score_diff = container.score() - (best.score() if best else 0)
        if score_diff > 0 or (
            best and score_diff == 0 and container.first == best.first
        ):
            best = container
    return best


def _compute_path_votes(pages: pa.Array) -> pa.Array:
    best_containers = (
        _select_best_container(Outline(html.as_py()).containers) for html in pages
    )
    return pa.array(
        [container and container.path_hash for container in best_containers], pa.int64()
    )


def _extract_batch(pages: pa.Array, winners: pa.Array) -> pa.Array:
    chunks = (
        list(
            map(
                _extract_page_text,
                pages[row_slice].to_pylist(),
                winners[row_slice].to_pylist(),
            )
        )
        for row_slice in compute_text_slices(pages)
    )
    return pa.concat_arrays([pa.array(chunk, _EXTRACTION_TYPE) for chunk in chunks])


def _extract_page_text(
    html: str, winners: Sequence[int] | None
) -> tuple[str, str | None, bool]:
    outline = Outline(html)
    candidates = (
        _select_best_container(
            [
                container
                for container in outline.containers
                if container.path_hash == path_hash
            ]
        )
        for path_hash in winners or ()
    )
    consensus_container = next(filter(None, candidates), None)
    selected = consensus_container or _select_best_container(outline.containers)
    if selected is None:
        return "", None, False
    return (
        "\n\n".join(outline.blocks_of(selected)),
        selected.path(),
        consensus_container is not None,
    )
