"""Approximate profiles for exports where exact profiling is too slow.

Sketches are fixed-size and mergeable, so each needs only one scan and a minimal shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.dates import month_index
from tenderlens.functions.numbers import is_positive
from tenderlens.operators.joins import broadcast_if_small
from tenderlens.operators.ranking import top_k_per_group
from tenderlens.plans.marts import in_scope
from tenderlens.profiling.columns import NON_NULL_COUNT_SQL, aggregate_per_column
from tenderlens.profiling.distributions import MAIN_VALUE_COLUMN
from tenderlens.scratch import checkpoint

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# A HyperLogLog sketch of 2 ** 14 registers, for a standard error of about 0.8%. Values are hashed
# first, because the sketch supports few input types and ignores empty strings.
_DISTINCT_SKETCH = "hll_sketch_agg(nvl2({0}, xxhash64({0}), NULL), 14)"


def value_quantiles(
    raw: DataFrame,
    value: str = MAIN_VALUE_COLUMN,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of the positive values, per publication year and overall ('all')."""
    fractions = [percentile / 100 for percentile in percentiles]
    scope = F.when(F.grouping("year") == 1, "all").otherwise(
        F.col("year").cast("string")
    )
    scope_stats = (
        raw.filter(is_positive(F.col(value)))
        .rollup("year")
        .agg(
            scope.alias("value_scope"),
            F.count("*").alias("value_count"),
            F.percentile_approx(value, fractions, QUANTILE_ACCURACY).alias("estimates"),
        )
        .filter(F.col("value_scope").isNotNull())
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    estimates = scope_stats.select(
        "*", F.explode(percentile_map).alias("percentile_no", "approx_value")
    )
    return estimates.select(
        "value_scope", "percentile_no", "value_count", "approx_value"
    )


def column_cardinality(raw: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count of every column."""
    sketches = aggregate_per_column(
        raw, filled_count=NON_NULL_COUNT_SQL, sketch=_DISTINCT_SKETCH
    )
    approx_distinct = F.hll_sketch_estimate("sketch").alias("approx_distinct")
    return sketches.select("column_name", "filled_count", approx_distinct)


def active_vendors(staged: DataFrame) -> DataFrame:
    """Estimate distinct winning vendors per buyer country, by month and trailing 12 months.

    The trailing window merges the monthly sketches to avoid rescanning the awards.
    """
    group_keys = ["buyer_country", "award_year", "award_month"]
    vendor_sketch = F.expr(_DISTINCT_SKETCH.format("vendor_name"))
    monthly_sketches = (
        in_scope(staged, "buyer_country", "vendor_name")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("award_count"), vendor_sketch.alias("sketch"))
    )
    month = month_index(F.col("award_year"), F.col("award_month"))
    trailing_window = (
        Window.partitionBy("buyer_country").orderBy(month).rangeBetween(-11, 0)
    )
    trailing_sketch = F.hll_union_agg("sketch").over(trailing_window)
    return monthly_sketches.select(
        *group_keys,
        "award_count",
        F.hll_sketch_estimate("sketch").alias("approx_vendors"),
        F.hll_sketch_estimate(trailing_sketch).alias("approx_vendors_12m"),
    )


def frequent_vendors(raw: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Estimate row counts for vendors making up at least ``min_share`` of non-null winner names.

    A frequent-items sketch with m counters has an error below 3.5 / m of the row count. It is
    sized to keep the error within a quarter of ``min_share``, so there are no false negatives
    and no name with less than half that share is returned.
    """
    num_counters = round(16 / min_share)
    max_candidates = round(2 / min_share)
    sketch = F.call_function(
        "approx_top_k", F.col("win_name"), F.lit(max_candidates), F.lit(num_counters)
    )
    summary = raw.filter(F.col("win_name").isNotNull()).agg(
        sketch.alias("frequent"), F.count("*").alias("named_rows")
    )
    candidates = summary.select(
        F.inline("frequent").alias("win_name", "approx_rows"), "named_rows"
    )
    return candidates.filter(
        F.col("approx_rows") >= 0.75 * min_share * F.col("named_rows")
    )


def year_stratified_sample(
    raw: DataFrame, per_year: int = 200, seed: int = 0
) -> DataFrame:
    """Sample notices stratified by publication year, with inverse-probability weights.

    Notices are ordered by a seeded hash, so the sample is deterministic across runs.
    """
    notices = checkpoint(
        raw.dropna(subset=["year", "id_notice_can"])
        .groupBy("year", "id_notice_can")
        .agg(F.count("*").alias("row_count"))
    )
    hash_order = [F.xxhash64(F.lit(seed), "year", "id_notice_can"), "id_notice_can"]
    sampled = top_k_per_group(notices, ["year"], hash_order, per_year, "draw_no").drop(
        "draw_no"
    )
    year_counts = notices.groupBy("year").agg(F.count("*").alias("year_notices"))
    weight = F.col("year_notices") / F.least("year_notices", F.lit(per_year))
    return sampled.join(broadcast_if_small(year_counts), "year").withColumn(
        "sample_weight", weight
    )
