"""Surrogate keys computed by hashing a source system id and a natural key.

The keys need no sequence or lookup, so they are deterministic across executors and runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursemill.functions.columns import ColumnLike, as_column

# Key of the "not applicable" dimension member.
SENTINEL_KEY = "-2"


def published_key(source_id: int, *codes: ColumnLike) -> Column:
    """Build the key used downstream: the MD5 of the dash-separated source id and codes.

    Null codes are skipped, so all rows with a missing code collide on one valid-looking key.
    """
    parts = (as_column(code).cast("string") for code in codes)
    return F.md5(F.concat_ws("-", F.lit(str(source_id)), *parts))


def surrogate_key(source_id: int, *codes: ColumnLike) -> Column:
    """Build a key that is distinct for distinct codes, and null if any code is null.

    For a single code this equals `published_key`. In a composite key, every code except the last
    is length-prefixed, so ``("1-2", "3")`` does not collide with ``("1", "2-3")``.
    """
    *leading, last = (as_column(code).cast("string") for code in codes)
    length_prefixed = (
        F.concat(F.length(code).cast("string"), F.lit(":"), code, F.lit("-"))
        for code in leading
    )
    return F.md5(F.concat(F.lit(f"{source_id}-"), *length_prefixed, last))


def fill_null_key(key: ColumnLike) -> Column:
    """Replace a null key with `SENTINEL_KEY`."""
    return F.coalesce(as_column(key), F.lit(SENTINEL_KEY))
