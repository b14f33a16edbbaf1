"""Bitmap operators on a unique integer position, such as a row number in the source file.

Per-row flags are packed into 64-bit masks, one for every 64 consecutive positions. Up to about
a hundred million rows, the masks are small enough to broadcast, which avoids shuffling the wide
rows. Larger inputs fall back to a shuffle join, which cannot be skewed because at most 64 rows
share a join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.joins import broadcast_if_small
from tenderlens.operators.ordering import with_running_totals


def pack_positions(
    df: DataFrame, position_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Encode each group's positions as a bitmap of (``_word``, ``_mask``) rows."""
    grouped = df.groupBy(*within, _word(position_col).alias("_word"))
    return grouped.agg(F.bit_or(_bit_mask(position_col)).alias("_mask"))


def flag_first_rows(
    df: DataFrame, keys: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Flag the row with the lowest position per key, including null keys. No rows are dropped."""
    first_positions = df.groupBy(*keys).agg(F.min(position_col).alias(position_col))
    masks = broadcast_if_small(pack_positions(first_positions, position_col))
    is_first = F.coalesce(
        F.col("_mask").bitwiseAND(_bit_mask(position_col)) != 0, F.lit(False)
    )
    return (
        df.join(masks, _word(position_col) == F.col("_word"), "left")
        .withColumn(output_col, is_first)
        .drop("_word", "_mask")
    )


def with_dense_index(
    df: DataFrame,
    position_col: str,
    output_col: str,
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Number rows by position from ``start``, restarting for each non-null ``within`` key."""
    keys = [*within, "_word"]
    bit_count = F.bit_count("_mask")
    masks = with_running_totals(
        pack_positions(df, position_col, within), keys, {"_through": bit_count}
    )
    masks = masks.select(
        *keys, "_mask", (F.col("_through") - bit_count).alias("_before")
    )
    if within:
        group_offsets = masks.groupBy(*within).agg(F.min("_before").alias("_origin"))
        masks = masks.join(broadcast_if_small(group_offsets), list(within)).select(
            *keys, "_mask", (F.col("_before") - F.col("_origin")).alias("_before")
        )
    remaining_bits = F.col("_mask").bitwiseAND(_shift_to_position(-1, position_col))
    dense_index = F.col("_before") + bit_count - F.bit_count(remaining_bits) + start
    return (
        df.withColumn("_word", _word(position_col))
        .join(broadcast_if_small(masks), keys)
        .withColumn(output_col, dense_index)
        .drop("_word", "_mask", "_before")
    )


def _word(position_col: str) -> Column:
    return F.shiftright(F.col(position_col).cast("bigint"), 6)


def _bit_mask(position_col: str) -> Column:
    return _shift_to_position(1, position_col)


def _shift_to_position(bits: int, position_col: str) -> Column:
    """Left-shift ``bits`` by the position's bit offset within its 64-bit word."""
    bit_offset = F.col(position_col).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(bits).cast("bigint"), bit_offset)
