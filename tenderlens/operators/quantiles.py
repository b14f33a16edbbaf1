"""Exact, interpolated quantiles for groups of any size.

Spark's ``percentile`` buffers all values of a group in one task, so it is used only when every
group is small. Otherwise, distributed selection finds the two values around each quantile:

1. Build a log-scale histogram for each group. Counts are pre-aggregated on the map side.
2. Select the bucket that contains the target rank.
3. While that bucket has too many values and they are not all equal, split it into equal-width
   buckets and repeat step 2.
4. Sort the remaining values in the bucket and select the one at the target rank.

Each step is a scan with a small shuffle, and each iteration narrows a bucket about 1000-fold.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    merge_summaries,
)
from tenderlens.session import MAX_VALUES_PER_GROUP, get_size_limit

_BUCKETS_PER_LOG_UNIT = 64
_SPLITS_PER_BUCKET = 1024

# Each search targets one order statistic of a group: the value below or above a quantile position.
# It tracks a value range within a bucket (_cell) and the target's 0-based rank in it (_skip).
_SEARCH_KEYS = ("_fraction", "_is_upper")
_SEARCH_STATE_COLUMNS = ("_position", "_cell", "_skip")


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of ``value`` for each group with non-null values.

    Each quantile is linearly interpolated at ``fraction * (n - 1)`` among the group's n sorted
    non-null values. ``value`` must not contain NaN. ``df`` is scanned several times, so checkpoint
    it first if it is expensive to compute.
    """
    non_null_df = df.filter(F.col(value).isNotNull())
    if _groups_fit_in_memory(non_null_df, keys, value):
        return non_null_df.groupBy(*keys).agg(*_in_memory_quantiles(value, quantiles))
    return _quantiles_by_selection(non_null_df, keys, value, quantiles)


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    measures: Sequence[Column],
) -> DataFrame:
    """Compute each group's ``measures`` and :func:`exact_quantiles` (null if it has no values)."""
    if _groups_fit_in_memory(df, keys, value):
        return df.groupBy(*keys).agg(*measures, *_in_memory_quantiles(value, quantiles))
    quantiles_df = _quantiles_by_selection(
        df.filter(F.col(value).isNotNull()), keys, value, quantiles
    )
    return merge_summaries([df.groupBy(*keys).agg(*measures), quantiles_df], keys)


def _max_values_per_group(df: DataFrame) -> int:
    return get_size_limit(df.sparkSession, MAX_VALUES_PER_GROUP)


def _groups_fit_in_memory(df: DataFrame, keys: Sequence[str], value: str) -> bool:
    group_sizes = df.groupBy(*keys).agg(F.count(value).alias("_size"))
    return group_sizes.filter(F.col("_size") > _max_values_per_group(df)).isEmpty()


def _in_memory_quantiles(value: str, quantiles: Mapping[str, float]) -> list[Column]:
    return [
        F.percentile(value, fraction).alias(name)
        for name, fraction in quantiles.items()
    ]


def _quantiles_by_selection(
    non_null_df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    values = non_null_df.select(*keys, F.col(value).cast("double").alias("_value"))
    order_stats = _select_order_statistics(
        values, keys, set(quantiles.values()), _max_values_per_group(non_null_df)
    )
    interpolated = (
        _interpolate(fraction).alias(name) for name, fraction in quantiles.items()
    )
    return order_stats.groupBy(*keys).agg(*interpolated)


def _select_order_statistics(
    values: DataFrame, keys: Sequence[str], fractions: set[float], max_bucket_size: int
) -> DataFrame:
    """Find the lower and upper order statistics for each group and quantile."""
    signed_log = F.signum("_value") * F.log1p(F.abs("_value"))
    values = values.withColumn("_cell", F.floor(signed_log * _BUCKETS_PER_LOG_UNIT))
    is_unresolved = F.col("_low") < F.col("_high")
    needs_split = is_unresolved & (F.col("_size") > max_bucket_size)

    searches = broadcast_if_small(_init_searches(values, keys, fractions))
    while not searches.filter(needs_split).isEmpty():
        sub_bucket = F.width_bucket(
            "_value", "_low", "_high", F.lit(_SPLITS_PER_BUCKET)
        ).alias("_part")
        candidates = _filter_candidates(values, searches.filter(needs_split), keys)
        buckets = _summarise_buckets(
            candidates, [*keys, *_SEARCH_KEYS, *_SEARCH_STATE_COLUMNS, sub_bucket]
        ).drop("_part")
        refined_searches = _select_bucket_with_rank(buckets, keys)
        searches = broadcast_if_small(
            searches.filter(~needs_split).unionByName(refined_searches)
        )

    selected_df = (
        _filter_candidates(values, searches.filter(is_unresolved), keys)
        .groupBy(*keys, *_SEARCH_KEYS, *_SEARCH_STATE_COLUMNS)
        .agg(F.sort_array(F.collect_list("_value"))[F.col("_skip")].alias("_value"))
    )
    single_value_df = searches.filter(~is_unresolved).withColumnRenamed(
        "_low", "_value"
    )
    return selected_df.unionByName(single_value_df.select(selected_df.columns))


def _init_searches(
    values: DataFrame, keys: Sequence[str], fractions: set[float]
) -> DataFrame:
    targets = [
        F.struct(
            F.lit(float(fraction)).alias("_fraction"),
            F.lit(is_upper).alias("_is_upper"),
        )
        for fraction in fractions
        for is_upper in (False, True)
    ]
    group_size = F.sum("_size").over(Window.partitionBy(*keys, *_SEARCH_KEYS))
    rank = F.when(F.col("_is_upper"), F.ceil("_position")).otherwise(
        F.floor("_position")
    )
    buckets = (
        _summarise_buckets(values, [*keys, "_cell"])
        .select("*", F.inline(F.array(*targets)))
        .withColumn("_position", F.col("_fraction") * (group_size - 1))
        .withColumn("_skip", rank)
    )
    return _select_bucket_with_rank(buckets, keys)


def _summarise_buckets(
    values: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    return values.groupBy(*group_cols).agg(
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.count("*").alias("_size"),
    )


def _select_bucket_with_rank(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the bucket containing each search's target rank and make the rank relative to it.

    Window partitions stay bounded: the full range of doubles spans about 90,000 log-scale buckets.
    """
    window = Window.partitionBy(*keys, *_SEARCH_KEYS).orderBy("_low")
    preceding_count = F.sum("_size").over(window) - F.col("_size")
    rebased_df = buckets.withColumn("_skip", F.col("_skip") - preceding_count)
    return rebased_df.filter((F.col("_skip") >= 0) & (F.col("_skip") < F.col("_size")))


def _filter_candidates(
    values: DataFrame, searches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    bucket_values = null_safe_join(values, searches, [*keys, "_cell"])
    return bucket_values.filter(F.col("_value").between(F.col("_low"), F.col("_high")))


def _interpolate(fraction: float) -> Column:
    matches_fraction = F.col("_fraction") == fraction
    lower = F.min(F.when(matches_fraction, F.col("_value")))
    upper = F.max(F.when(matches_fraction, F.col("_value")))
    position = F.max(F.when(matches_fraction, F.col("_position")))
    interpolated = (F.ceil(position) - position) * lower + (
        position - F.floor(position)
    ) * upper
    return F.when(lower == upper, lower).otherwise(interpolated)
