"""Data drift between each delivery batch and the baseline export behind the cleaning rules.

Both sides are pre-aggregated to counts per column and value, so no later step has a hot key.
IDs and amounts have high cardinality, so each input row yields several count rows. To limit the
cost, counts store a column index instead of a name, and only values seen in a batch are joined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tenderlens.functions.numbers import percent
from tenderlens.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    merge_summaries,
    union_by_name,
)
from tenderlens.operators.ordering import with_running_totals
from tenderlens.plans.cleaning import nans_to_nulls
from tenderlens.plans.deliveries import EXPORT_BATCH_NO, deduplicate_updates
from tenderlens.profiling.columns import CATEGORICAL_COLUMNS, VALUE_COLUMNS
from tenderlens.schema import SOURCE_COLUMNS, SOURCE_SCHEMA
from tenderlens.scratch import checkpoint, checkpoint_as_parquet

_AMOUNT_COLUMNS = [
    field.name for field in SOURCE_SCHEMA if field.dataType == DoubleType()
]
_TEXT_COLUMNS = [name for name in SOURCE_COLUMNS if name not in _AMOUNT_COLUMNS]

# column_no is an index into this list.
_COLUMNS = _TEXT_COLUMNS + _AMOUNT_COLUMNS

_SAMPLE_KEYS = ["batch_no", "column_no"]
_VALUE_KEYS = ["column_no", "text", "amount"]


def delivery_drift(export: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute drift from the baseline export per batch and source column, before cleaning.

    ``missing_pct`` and ``base_missing_pct`` are the batch and baseline missing-value rates.
    ``unseen_rows`` counts batch rows whose value never occurs in the baseline. ``distance`` is
    exact, from 0 to 1: total variation distance for categorical columns, the Kolmogorov-Smirnov
    statistic for value columns, and null for other columns or if either side has no values.
    """
    base_df = export.select(F.lit(EXPORT_BATCH_NO).alias("batch_no"), *SOURCE_COLUMNS)
    batch_df = checkpoint_as_parquet(
        deduplicate_updates(updates).select(base_df.columns)
    )
    counts = _value_counts(base_df.union(batch_df))
    is_base = F.col("batch_no") == EXPORT_BATCH_NO
    has_value = F.col("text").isNotNull() | F.col("amount").isNotNull()
    non_null_count = F.sum(F.when(has_value, F.col("n")).otherwise(0)).alias("filled")
    sizes = checkpoint(
        counts.groupBy(*_SAMPLE_KEYS).agg(F.sum("n").alias("rows"), non_null_count)
    )
    base_sizes = (
        sizes.filter(is_base)
        .drop("batch_no")
        .toDF("column_no", "base_rows", "base_filled")
    )
    sizes = broadcast_if_small(
        sizes.filter(~is_base).join(base_sizes, "column_no", "left")
    )

    values = counts.filter(has_value)
    base_values = values.filter(is_base).select(
        *_VALUE_KEYS, F.col("n").alias("base_n"), "is_sent"
    )
    batch_values = values.filter(~is_base).drop("is_sent")
    joined_counts = null_safe_join(
        batch_values, base_values.filter("is_sent"), _VALUE_KEYS
    )
    # Total variation is the sum of positive differences in share, so the batch's values suffice.
    excess_share = F.greatest(
        F.expr("n / filled - try_divide(base_n, base_filled)"), F.lit(0)
    )
    is_categorical = F.col("column_no").isin(*map(_COLUMNS.index, CATEGORICAL_COLUMNS))
    frequency_stats = (
        joined_counts.join(sizes, _SAMPLE_KEYS)
        .groupBy(*_SAMPLE_KEYS)
        .agg(
            F.sum(F.when(F.col("base_n") == 0, F.col("n"))).alias("unseen_rows"),
            F.sum(F.when(is_categorical, excess_share)).alias("distance"),
        )
    )
    ks_stats = _compute_ks_statistics(batch_values, base_values, sizes)
    return merge_summaries([sizes, frequency_stats, ks_stats], _SAMPLE_KEYS).select(
        "batch_no",
        F.lit(_COLUMNS)[F.col("column_no")].alias("column_name"),
        percent(F.col("rows") - F.col("filled"), F.col("rows")).alias("missing_pct"),
        percent(F.expr("base_rows - base_filled"), F.col("base_rows")).alias(
            "base_missing_pct"
        ),
        F.coalesce("unseen_rows", F.lit(0)).alias("unseen_rows"),
        F.when(F.col("base_filled") > 0, F.col("distance")).alias("distance"),
    )


def _value_counts(rows: DataFrame) -> DataFrame:
    """Count occurrences (``n``) of each ``text`` or ``amount`` value per batch and column.

    Both are null for missing values. Every value seen in a batch also gets a baseline count,
    possibly 0, flagged with ``is_sent``.
    """
    rows, is_base = nans_to_nulls(rows), F.col("batch_no") == EXPORT_BATCH_NO

    def count_values(columns: list[str], value_col: str, data_type: str) -> DataFrame:
        values = F.array(*(F.col(name).cast(data_type) for name in columns))
        cells = rows.select("batch_no", F.posexplode(values).alias("place", value_col))
        cells = cells.withColumn(
            "column_no", F.col("place") + _COLUMNS.index(columns[0])
        )
        batch_counts = (
            cells.filter(~is_base)
            .groupBy(*_SAMPLE_KEYS, value_col)
            .agg(F.count("*").alias("n"))
        )
        base_counts = cells.groupBy("column_no", value_col).agg(
            F.count_if(is_base).alias("n"), F.bool_or(~is_base).alias("is_sent")
        )
        return union_by_name(
            [batch_counts, base_counts.withColumn("batch_no", F.lit(EXPORT_BATCH_NO))]
        )

    # Each aggregation reads only its own columns, so no task holds values from every column.
    counts = [
        count_values(_TEXT_COLUMNS, "text", "string"),
        count_values(_AMOUNT_COLUMNS, "amount", "double"),
    ]
    return checkpoint_as_parquet(union_by_name(counts))


def _compute_ks_statistics(
    batch_values: DataFrame, base_values: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic for each batch and value column.

    The largest CDF difference is at or just below a batch value, so only those are evaluated.
    """
    is_value_col = F.col("column_no").isin(*map(_COLUMNS.index, VALUE_COLUMNS))
    batch_df, base_df = (
        df.filter(is_value_col).drop("text") for df in (batch_values, base_values)
    )
    base_totals = _with_cumulative_sum(
        base_df, ["column_no"], ["amount"], "base_n"
    ).filter("is_sent")
    cdf_points = _with_cumulative_sum(batch_df, _SAMPLE_KEYS, ["amount"], "n").join(
        base_totals, ["amount", "column_no"]
    )

    diff_at = F.expr("through_n / filled - try_divide(through_base_n, base_filled)")
    diff_below = F.expr(
        "(through_n - n) / filled - try_divide(through_base_n - base_n, base_filled)"
    )
    ks_statistic = F.max(F.greatest(F.abs(diff_at), F.abs(diff_below))).alias(
        "distance"
    )
    return cdf_points.join(sizes, _SAMPLE_KEYS).groupBy(*_SAMPLE_KEYS).agg(ks_statistic)


def _with_cumulative_sum(
    rows: DataFrame, keys: list[str], order_by: list[str], value_col: str
) -> DataFrame:
    """Add ``through_<value_col>``, a per-group running total that scales to any group size."""
    output_col = f"through_{value_col}"
    running_totals = with_running_totals(
        rows, [*keys, *order_by], {output_col: F.col(value_col)}
    )
    # Derive each group's offset from the group sums to avoid sorting all rows a second time.
    group_sums = rows.groupBy(*keys).agg(F.sum(value_col).alias("sum"))
    group_ends = with_running_totals(group_sums, keys, {"end": F.col("sum")})
    offsets = group_ends.select(*keys, (F.col("end") - F.col("sum")).alias("origin"))
    joined = running_totals.join(broadcast_if_small(offsets), keys)
    return joined.withColumn(output_col, F.col(output_col) - F.col("origin")).drop(
        "origin"
    )
