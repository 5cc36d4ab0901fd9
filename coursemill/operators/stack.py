"""Union DataFrames so that they can be processed in a single job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_source_labels(dfs: Mapping[str, DataFrame], label_col: str) -> list[DataFrame]:
    """Prepend a column to each DataFrame that holds its name."""
    return [df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()]


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like `union_by_name`, with a leading column that names each row's source DataFrame."""
    return union_by_name(add_source_labels(dfs, label_col))
