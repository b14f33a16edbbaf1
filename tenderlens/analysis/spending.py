"""Spending analyses: monthly trends, cube aggregates and cross-border flows."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.analysis.scope import filter_in_scope
from tenderlens.functions.dates import month_index
from tenderlens.functions.numbers import ratio
from tenderlens.operators.joins import merge_summaries
from tenderlens.operators.quantiles import exact_quantiles
from tenderlens.operators.ranking import share_within_group
from tenderlens.plans.marts import MEDIAN_COLUMN, measures, sum_measures
from tenderlens.schema import STUDY_YEARS
from tenderlens.scratch import checkpoint

CUBE_KEYS = ("buyer_country", "award_year", "cpv_category_name")


def monthly_year_over_year(
    monthly_trends: DataFrame, years: range = STUDY_YEARS
) -> DataFrame:
    """Build a gap-filled monthly series per country with YoY ratios and rolling 12-month totals."""
    month = month_index(F.col("award_year"), F.col("award_month")).alias("month")
    metrics = F.struct("total_contracts", "total_value_eur")
    all_months = F.sequence(F.lit(years.start * 12), F.lit(years.stop * 12 - 1))
    month_metrics = F.try_element_at("by_month", F.col("month"))
    # Each country's map holds at most one entry per month in the study period.
    series = (
        monthly_trends.filter(F.col("buyer_country").isNotNull())
        .groupBy("buyer_country", month)
        .agg(*sum_measures("total_contracts", "total_value_eur"))
        .groupBy("buyer_country")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", metrics))).alias(
                "by_month"
            )
        )
        .withColumn("month", F.explode(all_months))
        .select(
            "buyer_country",
            F.floor(F.col("month") / 12).cast("int").alias("award_year"),
            (F.col("month") % 12 + 1).alias("award_month"),
            F.coalesce(month_metrics["total_contracts"], F.lit(0)).alias(
                "total_contracts"
            ),
            F.coalesce(month_metrics["total_value_eur"], F.lit(0)).alias(
                "total_value_eur"
            ),
        )
    )

    country_window = Window.partitionBy("buyer_country").orderBy(
        "award_year", "award_month"
    )
    rolling_window = country_window.rowsBetween(-11, 0)
    has_full_year = F.row_number().over(country_window) >= 12
    contracts = F.col("total_contracts")
    value = F.col("total_value_eur")
    return series.withColumns(
        {
            "contracts_ratio": ratio(
                contracts, F.lag(contracts, 12).over(country_window)
            ),
            "value_ratio": ratio(value, F.lag(value, 12).over(country_window)),
            "rolling_contracts": F.when(
                has_full_year, F.sum(contracts).over(rolling_window)
            ),
            "rolling_value_eur": F.when(
                has_full_year, F.sum(value).over(rolling_window)
            ),
        }
    )


def spending_cube(enriched: DataFrame) -> DataFrame:
    """Compute exact means, medians and vendor counts over a cube of country, year and category.

    These measures are non-additive, so they cannot be rolled up from mart rows. A null key marks
    a subtotal across that dimension.
    """
    notices = checkpoint(
        filter_in_scope(enriched, "buyer_country").select(
            *CUBE_KEYS, "contract_value_eur", "vendor_name"
        )
    )
    value_column = "contract_value_eur"
    totals = (
        notices.groupBy(*CUBE_KEYS)
        .agg(
            F.count("*").alias("notices"),
            F.count(value_column).alias("valued"),
            F.sum(value_column).alias("eur"),
        )
        .cube(*CUBE_KEYS)
        .agg(
            F.sum("notices").alias("total_contracts"),
            F.sum("eur").alias("total_value_eur"),
            ratio(F.sum("eur"), F.sum("valued")).alias("avg_value_eur"),
        )
    )
    medians = exact_quantiles(
        _expand_grouping_sets(notices, value_column),
        CUBE_KEYS,
        value_column,
        {MEDIAN_COLUMN: 0.5},
    )
    # Colocate each vendor's few cube cells so deduplicating its subtotals needs no extra shuffle.
    vendor_cells = (
        notices.select(*CUBE_KEYS, "vendor_name").distinct().repartition("vendor_name")
    )
    vendor_counts = (
        _expand_grouping_sets(vendor_cells, "vendor_name")
        .distinct()
        .groupBy(*CUBE_KEYS)
        .agg(F.count("vendor_name").alias("vendor_count"))
    )
    return merge_summaries([totals, medians, vendor_counts], CUBE_KEYS)


def _expand_grouping_sets(df: DataFrame, value_column: str) -> DataFrame:
    """Emit each row once per grouping set of the cube, with the excluded keys set to null."""
    key_options = [(F.col(key), F.lit(None).alias(key)) for key in CUBE_KEYS]
    grouping_sets = (F.struct(*keys) for keys in product(*key_options))
    return df.select(F.inline(F.array(*grouping_sets)), value_column)


def cross_border_flows(enriched: DataFrame) -> DataFrame:
    """Aggregate domestic and cross-border spend by COVID period and buyer and vendor country."""
    keys = ["covid_period", "buyer_country"]
    is_cross_border = (F.col("buyer_country") != F.col("vendor_country")).alias(
        "is_cross_border"
    )
    return (
        filter_in_scope(enriched, "buyer_country")
        .filter(F.col("vendor_country") != "")
        .groupBy(*keys, "vendor_country", is_cross_border)
        .agg(*measures("total_contracts", "total_value_eur"))
        .withColumn("pct_of_buyer_spend", share_within_group("total_value_eur", keys))
    )
