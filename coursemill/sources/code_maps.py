"""Lookup tables that map raw source codes to standard codes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.text import trim_to_null, is_filled
from coursemill.schema import STRING, build_schema

CODE_MAPS_TABLE = "code_maps"
CODE_MAPS_SCHEMA = build_schema(map_name=STRING, raw_code=STRING, std_code=STRING)

# The code map that applies to each raw column.
COLUMN_TO_CODE_MAP = {
    "espcampus": "camcod",
    "espturno": "turno",
    "espmodalidade": "modalidade",
    "ds_turno": "turno",
    "ds_modalidade": "modalidade",
    "ecur_tp_turno": "turno",
    "tpof_ds": "modalidade",
}

# The dimension column that holds each code map's standard codes.
CODE_MAP_TO_STANDARD_COLUMN = {
    "camcod": "cd_unidade",
    "turno": "ds_turno_padronizado",
    "modalidade": "ds_modalidade_padronizado",
}


def get_standard_column(raw_column: str) -> str:
    """Return the output column name for a raw column's standard code."""
    return CODE_MAP_TO_STANDARD_COLUMN[COLUMN_TO_CODE_MAP[raw_column]]


def is_unmapped(raw_column: str) -> Column:
    """True for standardised rows whose raw code is not blank but has no mapping."""
    return is_filled(raw_column) & F.col(get_standard_column(raw_column)).isNull()


@dataclass(frozen=True)
class CodeMaps:
    """The code map lookup table, with at most one row per map name and raw code.

    Code maps are joined rather than collected to the driver: Spark broadcasts them while the
    table's size on disk is below the broadcast threshold, and uses a shuffle join otherwise.
    """

    table: DataFrame

    def entries(self, raw_column: str) -> DataFrame:
        """Return the ``raw_code`` and ``std_code`` pairs that apply to a column."""
        return self._dictionary(COLUMN_TO_CODE_MAP[raw_column])

    def translate(
        self, rows: DataFrame, column: str, map_name: str, output_column: str
    ) -> DataFrame:
        """Add a column's standard code from the named code map; null if it is unmapped."""
        joined = rows.join(
            self._dictionary(map_name), F.expr(f"{column} = raw_code"), "left"
        )
        return joined.drop("raw_code").withColumnRenamed("std_code", output_column)

    def standardise(
        self, rows: DataFrame, *raw_columns: str, **aliases: str
    ) -> DataFrame:
        """Add the standard code of each raw column; null if the code is null or unmapped.

        The new columns use their dimension names, or the aliases given as ``name=raw_column``.
        """
        output_to_raw = {
            get_standard_column(column): column for column in raw_columns
        } | aliases
        for output_column, column in output_to_raw.items():
            rows = self.translate(
                rows, column, COLUMN_TO_CODE_MAP[column], output_column
            )
        return rows

    def standardise_with_defaults(
        self, rows: DataFrame, *raw_columns: str, unknown: str
    ) -> DataFrame:
        """Like `standardise`, but trim the codes first and distinguish missing from unmapped ones.

        A missing code uses the code map's entry with a null raw code, if there is one. Any other
        unmapped code becomes ``unknown``.
        """
        for column in raw_columns:
            cleansed = rows.withColumn("_code", trim_to_null(column))
            join_condition = F.col("_code").eqNullSafe(F.col("raw_code"))
            standard_code = F.coalesce(
                "std_code", F.when(F.col("_code").isNotNull(), unknown)
            )
            rows = cleansed.join(self.entries(column), join_condition, "left").select(
                *rows.columns, standard_code.alias(get_standard_column(column))
            )
        return rows

    def _dictionary(self, map_name: str) -> DataFrame:
        return self.table.where(F.col("map_name") == map_name).drop("map_name")
