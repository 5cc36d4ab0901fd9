"""A Bloom filter stored as a broadcast table, with bounded size regardless of the member count.

It is only a prefilter for an exact join. More members raise the false positive rate but never
change the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.frames import temp_column_name

# Number of 64-bit rows. Gives a false positive rate of about 2% with 25 million members.
FILTER_ROWS = 1 << 22


def with_bloom_membership(
    df: DataFrame,
    hash_col: str,
    members_df: DataFrame,
    output_col: str,
    filter_rows: int = FILTER_ROWS,
) -> DataFrame:
    """Add a boolean ``output_col`` flagging rows whose 64-bit hash may be in ``members_df``.

    False positives are possible, but false negatives are not. The low bits of a hash select a
    filter row, and its high bits select three bits within that row.
    """
    slot_col = temp_column_name("slot")
    bits_col = temp_column_name("bits")
    slot = F.pmod(hash_col, F.lit(filter_rows))
    bit_positions = (
        F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), n) for n in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = (
        members_df.toDF(hash_col)
        .groupBy(slot.alias(slot_col))
        .agg(F.bit_or(mask).alias(bits_col))
    )
    joined_df = df.join(F.broadcast(bloom_df), slot == F.col(slot_col), "left")
    return joined_df.withColumn(
        output_col, F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    ).drop(slot_col, bits_col)


def apply_to_bloom_candidates(
    df: DataFrame,
    key: str,
    members_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to rows whose key may be in ``members_df``; pass other rows through.

    The input is scanned twice, but only the candidate rows are shuffled.
    """
    hash_col = temp_column_name("hash")
    flag_col = temp_column_name("suspect")
    hashes_df = members_df.select(F.xxhash64(key))
    flagged_df = with_bloom_membership(
        df.withColumn(hash_col, F.xxhash64(key)), hash_col, hashes_df, flag_col
    )
    unmatched_df, candidates_df = (
        flagged_df.where(F.col(flag_col) == flag).drop(hash_col, flag_col)
        for flag in (False, True)
    )
    return unmatched_df.unionByName(transform(candidates_df))
