"""Approximate nearest neighbour search by inner product, using LSH forests.

Rows are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew.
Each shard builds a forest, each query block is searched against every shard, and the results are
merged into a top k per query. The candidate budget is calibrated against brute-force search on a
sample of the queries.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coursemill.llm.forest import PrefixRanges, LSHForest
from coursemill.llm.frames import group_by_partition_id, checkpoint_to_scratch

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "entries": pa.int64(),
    }
)


class _SearchConfig(NamedTuple):
    """Index parameters and the number of neighbours to return."""

    shards: int
    trees: int
    seed: int
    k: int


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    target_recall: float = 0.95,
    sample_queries: int = 200,
    trees: int = 64,
    shard_rows: int = 32_768,
    block_queries: int = 16_384,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's top ``k`` ``vectors`` by inner product, excluding self-matches.

    Every row is indexed. The candidate budget is calibrated to reach ``target_recall`` on a sample
    of ``sample_queries`` queries. Returns ``query_id``, ``rank`` (1-based; ties go to the smaller
    id), ``vec_id``, the exact ``score`` in double precision, and the measured ``sampled_recall``.
    If a query has fewer than ``k`` other rows, all of them are returned.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or have a null or
    non-finite component. Rows are deduplicated by id, keeping the greatest vector. Only vectors of
    the same dimension are compared. If either input is empty, the result is empty. Other columns
    are ignored.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError("k must be positive, and the recall must lie in (0, 1]")
    corpus = checkpoint_to_scratch(
        _prepare_vectors(vectors, id_column, vector_column), "vectors"
    )
    queries = checkpoint_to_scratch(
        _prepare_vectors(queries, id_column, vector_column), "queries"
    )
    config = _SearchConfig(max(1, ceil(corpus.count() / shard_rows)), trees, seed, k)
    query_sample = queries.orderBy(F.xxhash64(F.lit(seed), "id")).limit(sample_queries)
    ground_truth = _search_shards(corpus, query_sample, config, 1, _search_brute_force)
    entries_needed = np.sort(
        ground_truth.select("entries").toArrow()["entries"].to_numpy()
    )
    entries = (
        int(entries_needed[ceil(target_recall * len(entries_needed)) - 1])
        if len(entries_needed)
        else 1
    )
    recall = float(np.mean(entries_needed <= entries)) if len(entries_needed) else 1.0
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        ceil(queries.count() / block_queries), ceil(parallelism / config.shards)
    )
    neighbours = _search_shards(
        corpus, queries, config, num_blocks, partial(_search_forest, entries)
    )
    sampled_recall = F.lit(recall).alias("sampled_recall")
    return neighbours.select("query_id", "rank", "vec_id", "score", sampled_recall)


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return df.where(is_valid).groupBy("id").agg(F.max("vector").alias("vector"))


class _Shard:
    """Vectors of the same dimension, sorted by id, with their LSH forest index."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, config: _SearchConfig
    ) -> None:
        self.ids, self.vectors = ids, vectors
        self.rough_vectors = _scale_to_float32(vectors)
        self.forest = LSHForest(vectors, config.trees, config.seed)

    def best(
        self, indices: np.ndarray, query: _Query, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of the ascending ``indices`` with scores, excluding self-matches."""
        indices = self._contenders(
            indices[self.ids[indices] != query.id], _scale_to_float32(query.vector), k
        )
        # Unlike a matrix product, einsum rounds identical rows the same way regardless of position.
        scores = np.einsum("ij,j->i", self.vectors.take(indices, axis=0), query.vector)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return indices[top_k], scores[top_k]

    def _contenders(
        self, indices: np.ndarray, query_float32: np.ndarray, k: int
    ) -> np.ndarray:
        """Prefilter in float32, keeping rows that could be in the top ``k`` given rounding error."""
        if len(indices) <= k:
            return indices
        scores = self.rough_vectors.take(indices, axis=0) @ query_float32
        error_bound = (
            (len(query_float32) + 2)
            * np.finfo(np.float32).eps
            * np.abs(query_float32).sum()
        )
        return indices[scores >= np.partition(scores, -k)[-k] - 2 * error_bound]


def _scale_to_float32(values: np.ndarray) -> np.ndarray:
    """Scale all values by a common factor into [-1, 1] and cast to float32."""
    return (values / np.abs(values).max()).astype(np.float32)


class _Query(NamedTuple):
    id: int
    vector: np.ndarray
    descent: PrefixRanges


_SearchFunction = Callable[
    [_Shard, _Query, int], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def _search_brute_force(shard: _Shard, query: _Query, k: int) -> tuple[np.ndarray, ...]:
    indices, scores = shard.best(np.arange(len(shard.ids)), query, k)
    return indices, scores, shard.forest.entries_needed(query.descent, indices)


def _search_forest(
    entries: int, shard: _Shard, query: _Query, k: int
) -> tuple[np.ndarray, ...]:
    indices, scores = shard.best(
        shard.forest.ascend(query.descent, entries, k + 1), query, k
    )
    return indices, scores, np.full(len(indices), entries)


def _search_shards(
    corpus: DataFrame,
    queries: DataFrame,
    config: _SearchConfig,
    num_blocks: int,
    search_func: _SearchFunction,
) -> DataFrame:
    """Search each (shard, query block) cell and return the top k results per query."""

    def hash_partition_id(num_partitions: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")

    def explode_partition_ids(num_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

    corpus_shards = corpus.withColumns(
        {"shard": hash_partition_id(config.shards), "is_query": F.lit(False)}
    )
    query_blocks = queries.withColumns(
        {"block": hash_partition_id(num_blocks), "is_query": F.lit(True)}
    )
    cells = corpus_shards.withColumn(
        "block", explode_partition_ids(num_blocks)
    ).unionByName(
        query_blocks.withColumn("shard", explode_partition_ids(config.shards))
    )
    cells = cells.withColumn("cell", F.col("shard") * num_blocks + F.col("block"))
    candidates = group_by_partition_id(
        cells, "cell", config.shards * num_blocks
    ).applyInArrow(
        lambda cell: _search_cell(config, search_func, cell),
        from_arrow_schema(_RESULT_SCHEMA),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).where(F.col("rank") <= config.k)


def _search_cell(
    config: _SearchConfig, search_func: _SearchFunction, cell: pa.Table
) -> pa.Table:
    cell, batches = cell.sort_by("id"), []
    dims = pc.list_value_length(cell["vector"]).to_numpy()
    is_query = cell["is_query"].to_numpy()
    for dim in np.intersect1d(dims[is_query], dims[~is_query]):
        ids, vectors = _to_matrix(cell.filter((dims == dim) & ~is_query))
        query_ids, query_vectors = _to_matrix(cell.filter((dims == dim) & is_query))
        shard = _Shard(ids, vectors, config)
        queries = map(
            _Query, query_ids, query_vectors, shard.forest.descend(query_vectors)
        )
        results = [search_func(shard, query, config.k) for query in queries]
        indices, scores, entries = map(np.concatenate, zip(*results))
        result_query_ids = np.repeat(query_ids, [len(result[0]) for result in results])
        batches.append(
            pa.record_batch(
                [result_query_ids, ids[indices], scores, entries], _RESULT_SCHEMA
            )
        )
    return pa.Table.from_batches(batches, _RESULT_SCHEMA)


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return table["id"].to_numpy(), values.reshape(len(table), -1)
