"""A short way to declare schemas, which needs no running session."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()


def build_schema(*required: str, **columns: DataType) -> StructType:
    """A schema with the given columns, of which the ``required`` ones are not nullable."""
    fields = [
        StructField(name, kind, name not in required) for name, kind in columns.items()
    ]
    return StructType(fields)


def extend(schema: StructType, **columns: DataType) -> StructType:
    """The schema with further columns at its end."""
    return StructType([*schema, *build_schema(**columns)])


def drop_fields(schema: StructType, *names: str) -> StructType:
    """The schema without the named columns."""
    return StructType([field for field in schema if field.name not in names])
