"""Code mapping using a dictionary declared in a job definition."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursemill.functions.columns import ColumnLike, as_column


def map_code(
    code: ColumnLike, mapping: Mapping[str | None, str], unknown: str | None = None
) -> Column:
    """Look up a code in ``mapping``.

    A null code maps to the value for the ``None`` key, if present, and an unmapped code defaults
    to ``unknown``. The mapping becomes a map literal that is scanned for each row, so use a join
    to a lookup table for large mappings.
    """
    code = as_column(code)
    entries = (entry for entry in mapping.items() if entry[0] is not None)
    map_literal = F.create_map(*map(F.lit, chain.from_iterable(entries))).cast(
        "map<string,string>"
    )
    mapped = F.coalesce(F.try_element_at(map_literal, code), F.lit(unknown))
    return F.when(code.isNull(), F.lit(mapping.get(None))).otherwise(mapped)
