"""Changes in procurement during and after COVID."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.analysis.scope import filter_known_period, filter_in_scope
from tenderlens.functions.categories import DIRECT, PRE_COVID
from tenderlens.functions.numbers import percent, ratio
from tenderlens.operators.quantiles import aggregate_with_quantiles
from tenderlens.operators.ranking import share_within_group
from tenderlens.plans.marts import (
    MEASURED_COLUMNS,
    MEDIAN_COLUMN,
    VENDOR_KEYS,
    measures,
    sum_measures,
)
from tenderlens.scratch import checkpoint


def _pre_covid_value(metric: str, *keys: str) -> Column:
    """Return the pre-COVID value of ``metric`` per ``keys``. Expects one row per key and period."""
    baseline = F.when(F.col("covid_period") == PRE_COVID, F.col(metric))
    return F.max(baseline).over(Window.partitionBy(*keys))


def _ratio_to_pre_covid(metric: str) -> Column:
    return ratio(F.col(metric), _pre_covid_value(metric, "buyer_country"))


def impact_by_country(enriched: DataFrame) -> DataFrame:
    """Compute median value and direct-award, single-bidder and SME rates by country and period."""
    keys = ["buyer_country", "covid_period"]
    notices = filter_known_period(filter_in_scope(enriched, "buyer_country"))
    offers = F.col("number_of_offers")
    rates = {
        "direct_pct": percent(
            F.count_if(F.col("procedure_category") == DIRECT), F.count("*")
        ),
        "single_bidder_pct": percent(F.count_if(offers == 1), F.count_if(offers >= 1)),
        "sme_pct": percent(F.count_if("is_sme_bool"), F.count("is_sme_bool")),
    }
    summary = aggregate_with_quantiles(
        checkpoint(notices.select(*keys, "procedure_category", *MEASURED_COLUMNS)),
        keys,
        value="contract_value_eur",
        quantiles={MEDIAN_COLUMN: 0.5},
        measures=measures("total_contracts")
        + [pct.alias(name) for name, pct in rates.items()],
    )
    return summary.select(
        *keys,
        "total_contracts",
        MEDIAN_COLUMN,
        *rates,
        _ratio_to_pre_covid(MEDIAN_COLUMN).alias("median_ratio"),
        _ratio_to_pre_covid("direct_pct").alias("direct_ratio"),
    )


def sme_rate_by_size(enriched: DataFrame) -> DataFrame:
    """Compute SME win rates by period and value band, and reweighted to the pre-COVID band mix.

    If the unadjusted rate rose but the fixed-mix rate did not, smaller contracts explain the gain.
    """
    period_window = Window.partitionBy("covid_period")
    weighted_rate_sum = F.sum(F.col("weight") * F.col("sme_rate_pct")).over(
        period_window
    )
    return (
        filter_known_period(filter_in_scope(enriched, "is_sme_bool"))
        .groupBy("covid_period", "value_band")
        .agg(F.count("*").alias("known_contracts"), *measures("sme_contracts"))
        .withColumn("weight", _pre_covid_value("known_contracts", "value_band"))
        .withColumn(
            "sme_rate_pct", percent(F.col("sme_contracts"), F.col("known_contracts"))
        )
        .withColumn(
            "band_share_pct", share_within_group("known_contracts", ["covid_period"])
        )
        .withColumn(
            "fixed_mix_rate_pct",
            ratio(weighted_rate_sum, F.sum("weight").over(period_window)),
        )
        .drop("weight")
    )


def vendor_cohorts(vendor_concentration: DataFrame) -> DataFrame:
    """Compute yearly vendor retention, with cohorts defined by the year of first award."""
    is_first_year = F.col("award_year") == F.col("cohort_year")
    cohort_size = F.max(F.when(is_first_year, F.col("active_vendors")))
    return (
        vendor_concentration.groupBy(*VENDOR_KEYS, "award_year")
        .agg(*sum_measures("total_value_eur"))
        .withColumn(
            "cohort_year", F.min("award_year").over(Window.partitionBy(*VENDOR_KEYS))
        )
        .groupBy("cohort_year", "award_year")
        .agg(F.count("*").alias("active_vendors"), *sum_measures("total_value_eur"))
        .withColumn(
            "cohort_vendors", cohort_size.over(Window.partitionBy("cohort_year"))
        )
        .select(
            "cohort_year",
            "award_year",
            "cohort_vendors",
            "active_vendors",
            percent(F.col("active_vendors"), F.col("cohort_vendors")).alias(
                "retention_pct"
            ),
            "total_value_eur",
        )
    )
