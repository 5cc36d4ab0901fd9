"""Compare results with each other and with DuckDB queries over the same files."""

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from coursemill.specs import build_sql_spec


def _normalise_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def records(df):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    rows = df.toArrow().to_pylist()
    return [
        {name: _normalise_value(value) for name, value in row.items()} for row in rows
    ]


def count_row_occurrences(df):
    """Count the occurrences of each distinct row."""
    return Counter(tuple(row.values()) for row in records(df))


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected tuples, in any order."""
    actual_counts = count_row_occurrences(df)
    expected_counts = Counter(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"


def run_sql(zone, query):
    """Run a DuckDB query over a zone's tables and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for path in Path(zone).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        result = connection.sql(query)
        columns = result.columns
        return [
            dict(zip(columns, map(_normalise_value, row))) for row in result.fetchall()
        ]


def assert_matches_sql(df, zone, query):
    """Assert that the DataFrame has the same columns and rows as the query result."""
    expected = run_sql(zone, query)
    assert not expected or df.columns == list(expected[0])
    assert_rows(df, (tuple(row.values()) for row in expected))


def assert_matches_spec(df, zone, job_name):
    """Assert that the DataFrame matches the result of the job's SQL spec."""
    assert_matches_sql(df, zone, build_sql_spec(job_name))


def largest_partition_share(df):
    """Return the fraction of a DataFrame's rows that are in its largest partition."""
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    return max(Counter(row.task for row in rows).values()) / len(rows)


def physical_plan(df):
    """Return the physical plan as text (the initial plan if the query has not run yet)."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles_per_column(df):
    """Count the shuffles each column passes through in the initial physical plan."""
    counts = Counter()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            counts.update(set(node.schema().fieldNames()))
        children = node.children()
        stack.extend(children.apply(index) for index in range(children.size()))
    return counts
