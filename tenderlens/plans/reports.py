"""The four standard reports. Each reads one mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.numbers import BILLION, MILLION, in_units, percent
from tenderlens.operators.ranking import (
    descending_order,
    share_of_total,
    share_within_group,
    top_k,
)
from tenderlens.plans import marts
from tenderlens.plans.marts import VENDOR_KEYS, sum_measures
from tenderlens.scratch import checkpoint


def spend_by_country(spending_overview: DataFrame, countries: int = 15) -> DataFrame:
    """Return the top countries by spend, with their share of spend across all countries.

    The average contract value is the unweighted mean of the mart's averages. For the mean over
    notices see :func:`tenderlens.analysis.spending.spending_cube`.
    """
    totals = spending_overview.groupBy("buyer_country").agg(
        *sum_measures("total_contracts", "total_value_eur"),
        F.avg("avg_value_eur").alias("average"),
    )
    report = totals.select(
        "buyer_country",
        "total_contracts",
        in_units(F.col("total_value_eur"), BILLION).alias("total_spend_bn_eur"),
        F.round("average").alias("avg_contract_value_eur"),
        share_of_total(totals, "total_value_eur", 2).alias("pct_of_total_spend"),
    )
    return top_k(report, "total_spend_bn_eur", ["buyer_country"], countries)


def sme_rate_by_year(sme_participation: DataFrame) -> DataFrame:
    """Return the share of contracts won by SMEs, among contracts with a known SME status.

    The period is derived from the publication year, so an award year can span several periods.
    """
    known_status_count = F.col("sme_contracts") + F.col("non_sme_contracts")
    return (
        sme_participation.groupBy("award_year", "covid_period")
        .agg(*sum_measures("total_contracts", "sme_contracts", "non_sme_contracts"))
        .withColumn(
            "sme_rate_pct", percent(F.col("sme_contracts"), known_status_count, 2)
        )
        .orderBy("award_year", "covid_period")
    )


def procedure_share_by_year(procedure_trends: DataFrame) -> DataFrame:
    """Return each procedure category's share of contracts per year."""
    return (
        procedure_trends.groupBy("award_year", "procedure_category")
        .agg(*sum_measures("total_contracts"))
        .withColumn(
            "pct_of_year", share_within_group("total_contracts", ["award_year"], 2)
        )
        .orderBy(
            "award_year",
            *descending_order(F.col("total_contracts"), ["procedure_category"]),
        )
    )


def vendor_totals(vendor_concentration: DataFrame, *group_keys: str) -> DataFrame:
    """Sum contracts and value per vendor, excluding mart rows with a null total value."""
    with_value = vendor_concentration.filter(F.col("total_value_eur").isNotNull())
    return with_value.groupBy(*group_keys, *VENDOR_KEYS).agg(
        *sum_measures("total_contracts", "total_value_eur")
    )


def top_vendors(vendor_concentration: DataFrame, vendors: int = 20) -> DataFrame:
    """Return the top vendors by contract value, with their share of value across all vendors."""
    totals = checkpoint(vendor_totals(vendor_concentration))
    report = totals.select(
        *VENDOR_KEYS,
        "total_contracts",
        in_units(F.col("total_value_eur"), MILLION).alias("total_value_mn_eur"),
        share_of_total(totals, "total_value_eur", 4).alias("pct_of_total_spend"),
    )
    return top_k(report, "total_value_mn_eur", VENDOR_KEYS, vendors)


# Maps each report name to its function and source mart.
REPORTS = {
    "spend_by_country": (spend_by_country, marts.SPENDING_OVERVIEW),
    "sme_rate_by_year": (sme_rate_by_year, marts.SME_PARTICIPATION),
    "procedure_share_by_year": (procedure_share_by_year, marts.PROCEDURE_TRENDS),
    "top_vendors": (top_vendors, marts.VENDOR_CONCENTRATION),
}
