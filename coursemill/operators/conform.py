"""Conform DataFrames to a declared target schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from coursemill.functions.columns import all_matching_labels, all_not_null, quoted
from coursemill.functions.numbers import to_integer, to_number
from coursemill.functions.text import trim_to_null
from coursemill.functions.times import parse_timestamp


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim every string column and replace the resulting empty strings with null."""
    return df.withColumns(
        {name: trim_to_null(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, losses_into: str | None = None
) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types.

    Values that fail to cast become null. If ``losses_into`` is set, a column of that name lists
    each row's failed columns alphabetically. A missing column is added as a typed null, or raises
    `MissingColumnError` if the schema declares it non-nullable.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    column_exprs, cast_failures = {}, {}
    for field in schema:
        source_type = source_types.get(field.name.lower())
        if source_type is None:
            if not field.nullable:
                raise MissingColumnError(
                    f"The input lacks the required column {field.name}"
                )
            column_exprs[field.name] = F.lit(None).cast(field.dataType)
        elif source_type != field.dataType:
            column_exprs[field.name] = _cast_column(
                field.name, source_type, field.dataType
            )
            if losses_into:
                cast_failures[field.name] = (
                    all_not_null(field.name) & column_exprs[field.name].isNull()
                )
    output_columns = schema.names
    if losses_into:
        column_exprs[losses_into] = all_matching_labels(
            dict(sorted(cast_failures.items()))
        )
        output_columns = [*output_columns, losses_into]
    return df.withColumns(column_exprs).selectExpr(*map(quoted, output_columns))


def _cast_column(column: str, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, StringType):
        if isinstance(target_type, IntegralType):
            return to_integer(column, target_type)
        if isinstance(target_type, FractionalType):
            return to_number(column, target_type)
        if isinstance(target_type, TimestampType):
            return parse_timestamp(column)
    return F.col(column).try_cast(target_type)
