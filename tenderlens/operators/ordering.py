"""Global row numbers, running totals and lag.

An unpartitioned window sends every row to one task, and a window partitioned by a skewed key
sends a large share of them. These operators use range partitioning instead. Partitions are
balanced regardless of key distribution, and only one aggregate per partition is exchanged.

``order_by`` must break all ties between distinct rows, so that results do not depend on the input
partitioning.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.scratch import checkpoint

SortOrder = Sequence[Column | str]

# Number of low bits that monotonically_increasing_id() uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given sort order, beginning at ``start``."""
    sorted_df = _range_partition_and_sort(df, order_by)
    offsets = [count for (count,) in _collect_partition_offsets(sorted_df, [F.lit(1)])]
    row_number = _lookup_by_partition(offsets) + F.col("_place") + start
    return sorted_df.withColumn(output_col, row_number).drop("_range", "_place")


def with_running_totals(
    df: DataFrame, order_by: SortOrder, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total column for each named amount. Amounts must be non-null."""
    sorted_df = _range_partition_and_sort(df, order_by)
    offsets = _collect_partition_offsets(sorted_df, list(amounts.values()))
    partition_window = Window.partitionBy("_range").orderBy("_place")
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        name: _lookup_by_partition(amount_offsets) + F.sum(amount).over(running_window)
        for (name, amount), amount_offsets in zip(
            amounts.items(), zip(*offsets), strict=True
        )
    }
    # Hash partitioning on so few partition ids would assign several ranges to some tasks.
    repartitioned_df = sorted_df.repartitionById(len(offsets), F.col("_range"))
    return repartitioned_df.withColumns(totals).drop("_range", "_place")


def with_lag(
    df: DataFrame,
    order_by: SortOrder,
    value: Column,
    output_col: str,
    block_bits: int = 8,
) -> DataFrame:
    """Add the previous row's ``value``, or null for the first row.

    Rows are numbered and split into blocks of ``2 ** block_bits``. The last row of each block is
    replicated into the next block, so the lag can be computed within each block.
    """
    current_block = F.shiftright("_number", block_bits)
    next_row_block = F.shiftright(F.col("_number") + 1, block_bits)
    return (
        with_row_number(df, order_by, "_number")
        .withColumn(
            "_block",
            F.explode(F.array_distinct(F.array(current_block, next_row_block))),
        )
        .withColumn(
            output_col,
            F.lag(value).over(Window.partitionBy("_block").orderBy("_number")),
        )
        .filter(F.col("_block") == current_block)
        .drop("_number", "_block")
    )


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort globally and add each row's partition id and offset within that partition.

    Partition boundaries come from a random sample, so the result is checkpointed: recomputing it
    could assign a row to a different partition.
    """
    row_offset = F.monotonically_increasing_id().bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_place": row_offset}
        )
    )


def _collect_partition_offsets(
    sorted_df: DataFrame, amounts: Sequence[Column]
) -> list[list[float]]:
    """Return, for each partition, the sum of each amount over all preceding partitions.

    Collecting to the driver is safe because there is at most one row per shuffle partition.
    """
    partition_rows = (
        sorted_df.groupBy("_range")
        .agg(*(F.sum(amount) for amount in amounts))
        .collect()
    )
    sums = {partition_id: totals for partition_id, *totals in partition_rows}
    zeros = [0] * len(amounts)
    offsets = [zeros]
    for partition_id in range(max(sums, default=0)):
        offsets.append(
            [
                a + b
                for a, b in zip(offsets[-1], sums.get(partition_id, zeros), strict=True)
            ]
        )
    return offsets


def _lookup_by_partition(values: Sequence[float]) -> Column:
    return F.lit(list(values))[F.col("_range")]
