"""Parquet scans that use a declared schema to handle schema drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from coursemill import files
from coursemill.functions.columns import quoted
from coursemill.operators.conform import MissingColumnError
from coursemill.schema import STRING, build_schema

# Up to this many files, reading footers on the driver is faster than launching a Spark job.
FEW_FILES = 32

# Upper bound on the size of a Parquet file with no rows, which contains only a footer.
_MAX_FOOTER_BYTES = 1 << 20

# A random SQL literal that will not collide with real data.
_MISSING_COLUMN_SENTINEL = f"'~absent-{uuid4().hex}'"


def scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    root: str | None = None,
    may_be_absent: bool = False,
) -> DataFrame:
    """Read Parquet files with exactly the declared columns, in the declared order.

    Columns are matched by name, ignoring case and order; those missing from a file read as null.
    If ``root`` is given, it is used as the base path to preserve partition columns above ``path``.
    If ``may_be_absent`` is true, a nonexistent path returns an empty DataFrame.
    """
    if may_be_absent and not files.exists(spark, path):
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(schema)
    if root:
        reader = reader.option("basePath", root)
    return reader.parquet(path).selectExpr(*map(quoted, schema.names))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given columns."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
    )


def require_columns(spark: SparkSession, required: Mapping[str, Sequence[str]]) -> None:
    """Raise `MissingColumnError` if any file is missing a string column required for its path.

    Columns are checked against the Parquet footer. For paths with many files, a Spark job first
    narrows down which files to check.
    """
    for path, names in required.items():
        listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        if len(listing._jdf.inputFiles()) <= FEW_FILES:
            files_to_check = listing.inputFiles()
        else:
            files_to_check = (
                row.file
                for row in _find_suspect_files(listing, path, names).toLocalIterator()
            )
        for file in files_to_check:
            file_cols = {
                name.lower()
                for name in files.read_parquet_column_names(spark, file) or names
            }
            if missing_cols := ", ".join(
                name for name in names if name.lower() not in file_cols
            ):
                raise MissingColumnError(
                    f"{file} lacks the required column {missing_cols}"
                )


def with_missing_column_defaults(
    schema: StructType, names: Sequence[str]
) -> StructType:
    """Return the schema with a sentinel default on the named string columns.

    Spark reads the default instead of null when a file is missing the column. In files that have
    it, Parquet statistics and dictionaries let a filter on the sentinel skip most of the data.
    """
    sentinel_fields = {
        name: StructField(
            name, STRING, metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINEL}
        )
        for name in names
    }
    return StructType([sentinel_fields.get(field.name, field) for field in schema])


def fail_on_missing_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Fail the query at runtime if a row has the sentinel from `with_missing_column_defaults`."""
    error_clauses = (
        f"WHEN {quoted(name)} = {_MISSING_COLUMN_SENTINEL}"
        f" THEN raise_error(_metadata.file_path || ' lacks the required column {name}')"
        for name in names
    )
    return rows.where(f"CASE {' '.join(error_clauses)} ELSE true END")


def _find_suspect_files(
    listing: DataFrame, path: str, names: Sequence[str]
) -> DataFrame:
    """Return each ``file`` that yields the missing-column sentinel or has no rows to check."""
    schema = with_missing_column_defaults(
        build_schema(**dict.fromkeys(names, STRING)), names
    )
    rows = listing.sparkSession.read.schema(schema).parquet(
        path, recursiveFileLookup=True
    )

    def get_file_paths(df: DataFrame, condition: str) -> DataFrame:
        return df.where(condition).selectExpr("_metadata.file_path AS file").distinct()

    is_small = f"_metadata.file_size <= {_MAX_FOOTER_BYTES}"
    empty_files = get_file_paths(listing, is_small).subtract(
        get_file_paths(rows, is_small)
    )
    has_sentinel = " OR ".join(
        f"{quoted(name)} = {_MISSING_COLUMN_SENTINEL}" for name in names
    )
    return get_file_paths(rows, has_sentinel).union(empty_files)
