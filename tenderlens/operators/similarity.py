"""Similarity join for strings at edit distance 1, without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.joins import broadcast_if_small
from tenderlens.scratch import checkpoint

_SEGMENTS = 4


def find_one_edit_pairs(
    df: DataFrame, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Find all row pairs in a group whose distinct, non-empty strings are at edit distance 1.

    Returns each pair as the structs ``a`` and ``b``, with the string that sorts first in ``a``.

    Two strings differ by a substitution if and only if deleting the same position from both gives
    the same variant, and by an insertion if and only if one is a deletion variant of the other.
    Joining on deletion variants therefore yields no false positives, regardless of group size.
    """
    text, position = F.col(text_col), F.col("_place")
    variant = F.concat(F.left(text, position - 1), F.substr(text, position + 1))
    deletions = checkpoint(_candidate_edit_positions(df, group_cols, text)).withColumn(
        "_rest", variant
    )

    def join_pairs(left_df: DataFrame, right_df: DataFrame, *on: str) -> DataFrame:
        join_keys = [*on, *group_cols]
        row = F.struct(*df.columns)
        left = left_df.select(*join_keys, row.alias("first"))
        right = right_df.select(*join_keys, row.alias("second"))
        return left.join(right, join_keys).select("first", "second")

    first, second = F.col("first"), F.col("second")
    is_ordered = first[text_col] < second[text_col]
    substitutions = join_pairs(deletions, deletions, "_rest", "_place").filter(
        is_ordered
    )
    insertions = join_pairs(df.withColumn("_rest", text), deletions, "_rest")
    smaller = F.when(is_ordered, first).otherwise(second).alias("a")
    larger = F.when(is_ordered, second).otherwise(first).alias("b")
    return substitutions.unionByName(insertions).select(smaller, larger).distinct()


def _candidate_edit_positions(
    df: DataFrame, group_cols: Sequence[str], text: Column
) -> DataFrame:
    """Return one row per string and candidate edit position (``_place``).

    If the shorter of two matching strings is split into segments, the edit falls in one segment,
    and both strings share the prefix and suffix around it. These form a blocking key. Few keys
    are shared, so most positions are pruned cheaply. Each string gets keys for its own length
    and, in case it is the longer of a pair, for its length minus one.
    """
    length = F.length(text)
    base_len = F.col("_base")
    segment = F.col("_segment")
    prefix_len = F.floor(segment * base_len / _SEGMENTS).cast("int")
    suffix_len = base_len - F.floor((segment + 1) * base_len / _SEGMENTS).cast("int")
    blocking_key = F.xxhash64(
        *group_cols,
        base_len,
        segment,
        F.left(text, prefix_len),
        F.right(text, suffix_len)
    )
    keyed_df = (
        df.withColumn("_base", F.explode(F.array(length, length - 1)))
        .withColumn("_segment", F.explode(F.lit(list(range(_SEGMENTS)))))
        .withColumn("_frame", blocking_key)
    )
    is_shared = (F.count("*") > 1) & F.bool_or(base_len == length)
    shared_keys = (
        keyed_df.groupBy("_frame")
        .agg(is_shared.alias("_is_shared"))
        .filter("_is_shared")
    )
    return (
        keyed_df.join(
            broadcast_if_small(shared_keys.select("_frame")), "_frame", "left_semi"
        )
        .filter(prefix_len < length - suffix_len)
        .select(
            *df.columns,
            F.explode(F.sequence(prefix_len + 1, length - suffix_len)).alias("_place")
        )
    )
