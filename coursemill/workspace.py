"""Scratch directories on the cluster's shared storage.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. They survive executor
loss, truncate the lineage of iterative jobs, and give the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from coursemill import files
from coursemill.session import run_concurrently

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Writer options for files that other jobs read. A row group cannot be split across tasks, and
# these rows compress so well that a default-sized row group would hold millions of them.
SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.row.count.limit": "100000"}

# Scratch tables are read once or twice; disabling dictionary encoding makes writes a third faster.
_SCRATCH_OPTIONS = {**SPLITTABLE_PARQUET_OPTIONS, "parquet.enable.dictionary": "false"}

_scratch_dirs: dict[tuple[str, str], str] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which must be configured outside local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is valid for the lifetime of the Spark application."""
    shared_dir = get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _scratch_dirs:
        _scratch_dirs[cache_key] = files.create_temp_directory(
            spark, shared_dir, "coursemill"
        )
    return f"{_scratch_dirs[cache_key]}/{label}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(**_SCRATCH_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(**dataframes: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently, using each keyword as the label."""
    spark = next(iter(dataframes.values())).sparkSession
    tasks = (partial(materialize, df, label) for label, df in dataframes.items())
    return run_concurrently(spark, *tasks)
