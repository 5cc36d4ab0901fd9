"""Profile datasets for data quality validation."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null, quoted
from coursemill.operators.stack import union_with_labels


class DataSet(NamedTuple):
    """A dataset that a load read or wrote, with its path and expected unique key.

    If `observe_profile_metrics` collected metrics during the write, only the key columns are read
    again. Columns added after the observation, such as partition columns, count as fully populated.
    """

    name: str
    path: str
    rows: DataFrame
    keys: Sequence[str]
    observation: Observation | None = None


def observe_profile_metrics(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an attached observation that profiles its columns during the write."""
    observation = Observation()
    map_entries = ", ".join(
        f"'{name}', {expr}" for name, expr in _build_profile_aggregates(df).items()
    )
    return (
        df.observe(observation, F.expr(f"to_json(map({map_entries})) AS counts")),
        observation,
    )


def profile_datasets(*datasets: DataSet) -> DataFrame:
    """Return one row per ``dataset`` and ``column_name``, including for empty datasets.

    ``null_count`` and ``blank_count`` describe the column. ``path``, ``row_count`` and
    ``surplus_key_rows`` (rows with a fully non-null key, minus distinct keys) describe the dataset.
    Counts are pre-aggregated within each task, so only the keys are shuffled, all in one stage.
    """
    counts = union_with_labels(
        {ds.name: _compute_column_counts(ds) for ds in datasets}, "dataset"
    )
    keys = union_with_labels(
        {ds.name: _select_non_null_keys(ds) for ds in datasets}, "dataset"
    )
    duplicate_counts = (
        keys.groupBy(*keys.columns)
        .count()
        .groupBy("dataset")
        .agg(F.expr("sum(count - 1) AS surplus"))
    )
    return counts.join(duplicate_counts, "dataset", "left").selectExpr(
        "dataset",
        "inline(findings)",
        "coalesce(surplus, 0) AS surplus_key_rows",
        "path",
    )


def _build_profile_aggregates(df: DataFrame) -> dict[str, str]:
    """Return one SQL aggregate expression per profile metric, keyed by metric name."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    null_counts = {
        f"null {name}": f"count_if({quoted(name)} IS NULL)" for name in df.columns
    }
    blank_counts = {
        f"blank {name}": f"count_if(trim({quoted(name)}) = '')"
        for name in string_columns
    }
    return {"rows": "count(*)", **null_counts, **blank_counts}


def _compute_column_counts(dataset: DataSet) -> DataFrame:
    source, counts = dataset.rows, _build_profile_aggregates(dataset.rows)
    # Spark reports no observed metrics if it can tell in advance that the DataFrame is empty.
    if dataset.observation and (observed_json := dataset.observation.get.get("counts")):
        source, counts = source.sparkSession.range(1, numPartitions=1), json.loads(
            observed_json
        )
    column_metrics = (f"""struct(
            '{name.lower()}' AS column_name,
            bigint({counts["rows"]}) AS row_count,
            bigint({counts.get(f"null {name}", 0)}) AS null_count,
            bigint({counts.get(f"blank {name}", 0)}) AS blank_count
        )""" for name in dataset.rows.columns)
    metrics_df = source.selectExpr(f"array({', '.join(column_metrics)}) AS findings")
    return metrics_df.withColumn("path", F.lit(dataset.path))


def _select_non_null_keys(dataset: DataSet) -> DataFrame:
    key_exprs = (
        f"string({quoted(key)}) AS key_{index}"
        for index, key in enumerate(dataset.keys)
    )
    return dataset.rows.where(all_not_null(*dataset.keys)).selectExpr(*key_exprs)
