"""Detect and salt hot keys, which have too many rows for a single task.

Sampling only affects partitioning. Results do not depend on which rows are sampled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.columns import quoted
from coursemill.operators.stack import union_by_name

# At most one row in this many is sampled, so a hot key's salt buckets are at least this large.
PART_ROWS_SETTING = "spark.coursemill.skew.partRows"
DEFAULT_PART_ROWS = 20_000

MAX_SAMPLE_ROWS = 16_384
HOT_KEY_MIN_SAMPLES = 3

# Any key beyond this limit has under 0.4% of the rows and is left to adaptive query execution.
MAX_SALTED_KEYS = 256

# Column used to assign the rows of a hot key to salt buckets.
POSITION_COLUMN = "_position"


def bounded_sample(dfs: Sequence[DataFrame]) -> DataFrame:
    """Return a uniform sample of at most `MAX_SAMPLE_ROWS` rows across all DataFrames."""
    return presample_rows(dfs).orderBy(F.rand(seed=2)).limit(MAX_SAMPLE_ROWS)


def presample_rows(dfs: Sequence[DataFrame]) -> DataFrame:
    """Sample at a rate of one row per salt bucket, capped at roughly `MAX_SAMPLE_ROWS` rows.

    Each DataFrame is sampled before the union so that Spark computes only the sampled rows. The
    rows are counted first, unless even one row per stored byte would stay within the cap.
    """
    rows_per_bucket = int(
        dfs[0].sparkSession.conf.get(PART_ROWS_SETTING, str(DEFAULT_PART_ROWS))
    )
    if sum(map(stored_bytes, dfs)) > rows_per_bucket * MAX_SAMPLE_ROWS:
        total_rows = union_by_name(df.select() for df in dfs).count()
        rows_per_bucket = max(rows_per_bucket, total_rows / MAX_SAMPLE_ROWS)
    return union_by_name(df.sample(1 / rows_per_bucket, seed=1) for df in dfs)


def stored_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's sources. Spark treats unknown sizes as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def positioned(scanned: DataFrame) -> DataFrame:
    """Add `POSITION_COLUMN` to rows read directly from Parquet so that they can be salted.

    Unlike a random number, a row's position in its file is deterministic across task retries.
    Unlike a content hash, it differs between duplicate rows.
    """
    return scanned.withColumn(
        POSITION_COLUMN, F.expr("hash(_metadata.file_name, _metadata.row_index)")
    )


def add_position_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Add `POSITION_COLUMN` by hashing keys that identify each row, e.g. after deduplication."""
    return rows.withColumn(POSITION_COLUMN, F.expr(f"hash({quoted(*keys)})"))


def repartition_if_few_splits(rows: DataFrame) -> DataFrame:
    """Repartition `positioned` rows with too few input splits, before expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = 2 * rows.rdd.getNumPartitions() < parallelism
    return (
        rows.repartition(parallelism, POSITION_COLUMN) if is_underpartitioned else rows
    )


class JoinSide(NamedTuple):
    """One side of a join and its join keys."""

    rows: DataFrame
    keys: Iterable[str]


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a join side, as a mapping from key hash to number of salt buckets."""

    parts: Mapping[int, int]

    def contains(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.expr(self._is_hot(keys))

    def row_salt(self, keys: Sequence[str], position_col: str) -> Column:
        """Return the salt value of each row."""
        return F.expr(f"pmod({position_col}, {self._part_count(keys)})")

    def all_salts(self, keys: Sequence[str]) -> Column:
        """Return all salt values of a key, for replicating rows on the other side of the join."""
        return F.expr(f"sequence(0, {self._part_count(keys)} - 1)")

    def _is_hot(self, keys: Sequence[str]) -> str:
        return f"{_key_hash_expr(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in self.parts)})"

    def _part_count(self, keys: Sequence[str]) -> str:
        """Build SQL for a key's bucket count. The IN check lets non-hot keys skip the map scan."""
        map_entries = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in self.parts.items()
        )
        return (
            f"if({self._is_hot(keys)}, map({map_entries})[{_key_hash_expr(keys)}], 1)"
        )


NO_HOT_KEYS = HotKeys({})


def find_hot_keys(*sides: JoinSide) -> list[HotKeys]:
    """Return the hot keys of each side, using a single job that samples only the join keys."""
    hash_exprs_by_df = defaultdict(list)
    for index, side in enumerate(sides):
        hash_exprs_by_df[side.rows].append(
            f"{_key_hash_expr(side.keys)} AS side_{index}"
        )
    key_hash_dfs = [df.selectExpr(*exprs) for df, exprs in hash_exprs_by_df.items()]
    sample = bounded_sample(key_hash_dfs).collect()
    hot_keys = []
    for index, side in enumerate(sides):
        counts = Counter(row[f"side_{index}"] for row in sample)
        del counts[None]
        top_keys = counts.most_common(MAX_SALTED_KEYS)
        bucket_counts = {
            key_hash: count
            for key_hash, count in top_keys
            if count >= HOT_KEY_MIN_SAMPLES
        }
        hot_keys.append(HotKeys(bucket_counts))
    return hot_keys


def _key_hash_expr(keys: Iterable[str]) -> str:
    """Build SQL that hashes the key columns. Null flags are included as Spark's hash skips nulls."""
    hash_args = (f"string({quoted(key)}), {quoted(key)} IS NULL" for key in keys)
    return f"xxhash64({', '.join(hash_args)})"
