"""Vendor spend concentration: overall, per market and per buyer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.analysis.scope import BUYER_KEYS, filter_known_period, filter_in_scope
from tenderlens.functions.categories import PRE_COVID
from tenderlens.functions.numbers import percent
from tenderlens.operators.joins import merge_summaries
from tenderlens.operators.ordering import with_running_totals
from tenderlens.operators.ranking import grand_total, top_k_per_group
from tenderlens.plans.marts import VENDOR_KEYS, measures, sum_measures
from tenderlens.plans.reports import vendor_totals
from tenderlens.scratch import checkpoint

MARKET_KEYS = ("buyer_country", "cpv_division", "award_year")


def standing() -> Column:
    """Build a sort key that orders vendors by total value, highest first.

    Values are rounded to cents so that floating-point summation order does not affect the ranking.
    Ties are broken by name, then by country with nulls last.
    """
    return F.struct(
        (-F.round("total_value_eur", 2)).alias("shortfall"),
        "vendor_name",
        F.isnull("vendor_country").alias("has_no_country"),
        "vendor_country",
    )


def _aggregate_by_vendor(enriched: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    notices = filter_in_scope(
        enriched, *group_keys, "vendor_name", "contract_value_eur"
    )
    return notices.groupBy(*group_keys, *VENDOR_KEYS).agg(
        *measures("total_contracts", "total_value_eur")
    )


def _group_total_aggs() -> list[Column]:
    return [
        *sum_measures("total_contracts"),
        F.count("*").alias("vendor_count"),
        *sum_measures("total_value_eur"),
    ]


def market_concentration(enriched: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index and top vendor shares by country, division and year."""
    value = F.col("total_value_eur")
    vendors = checkpoint(_aggregate_by_vendor(enriched, MARKET_KEYS).drop(*VENDOR_KEYS))
    markets = vendors.groupBy(*MARKET_KEYS).agg(
        *_group_total_aggs(),
        F.try_divide(10_000 * F.sum(value * value), F.sum(value) ** 2).alias("hhi"),
        percent(F.max(value), F.sum(value)).alias("top1_pct"),
    )
    top_vendors = top_k_per_group(vendors, MARKET_KEYS, [value.desc()], 4, "place")
    top4_totals = top_vendors.groupBy(*MARKET_KEYS).agg(F.sum(value).alias("top4_eur"))
    return (
        merge_summaries([markets, top4_totals], MARKET_KEYS)
        .withColumn("top4_pct", percent(F.col("top4_eur"), value))
        .drop("top4_eur")
    )


def buyer_dependence(enriched: DataFrame) -> DataFrame:
    """Return each buyer's largest vendor and that vendor's share of the buyer's spend."""
    top_vendor = F.min_by(F.struct(*VENDOR_KEYS, "total_value_eur"), "standing").alias(
        "top"
    )
    vendors = _aggregate_by_vendor(enriched, BUYER_KEYS).withColumn(
        "standing", standing()
    )
    buyers = vendors.groupBy(*BUYER_KEYS).agg(*_group_total_aggs(), top_vendor)
    return buyers.withColumns(
        {
            "top_vendor_name": F.col("top.vendor_name"),
            "top_vendor_country": F.col("top.vendor_country"),
            "top_vendor_pct": percent(
                F.col("top.total_value_eur"), F.col("total_value_eur")
            ),
        }
    ).drop("top")


def vendor_spend_curve(vendor_concentration: DataFrame) -> DataFrame:
    """Rank vendors by spend and compute the cumulative share of spend and of vendors."""
    vendors = checkpoint(vendor_totals(vendor_concentration).drop("total_contracts"))
    increments = {"vendor_rank": F.lit(1), "value_so_far": F.col("total_value_eur")}
    # Sort on the numeric field first to avoid most struct comparisons.
    sort_keys = ["standing.shortfall", "standing"]
    ranked = with_running_totals(
        vendors.withColumn("standing", standing()), sort_keys, increments
    )
    total_value = grand_total(vendors, F.sum("total_value_eur"))
    vendor_count = grand_total(vendors, F.count("*"))
    return ranked.select(
        *VENDOR_KEYS,
        "vendor_rank",
        "total_value_eur",
        percent(F.col("value_so_far"), total_value).alias("cumulative_spend_pct"),
        percent(F.col("vendor_rank"), vendor_count).alias("cumulative_vendor_pct"),
    )


def top_vendors_by_category(vendor_concentration: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` vendors per product category and period, with their pre-COVID rank.

    All broadcasts are bounded in size because there are only 16 categories and 3 periods.
    """
    group_keys = ["cpv_category_name", "covid_period"]
    vendors = vendor_totals(filter_known_period(vendor_concentration), *group_keys)
    vendors = checkpoint(vendors.withColumn("standing", standing()))
    top_vendors = checkpoint(
        top_k_per_group(vendors, group_keys, ["standing"], k, "vendor_rank")
    )
    group_totals = vendors.groupBy(*group_keys).agg(
        F.sum("total_value_eur").alias("league_value")
    )

    # A top vendor's pre-COVID rank is the number of vendors that sort at or before it.
    # Counting them needs only a scan, whereas ranking all vendors would need a sort.
    category_vendor_key = F.struct("cpv_category_name", *VENDOR_KEYS).alias("entrant")
    pre_covid = vendors.filter(F.col("covid_period") == PRE_COVID)
    baseline = pre_covid.select("cpv_category_name", category_vendor_key, "standing")
    top_vendor_baseline = baseline.join(
        F.broadcast(top_vendors.select(category_vendor_key)), "entrant", "left_semi"
    )
    pre_covid_ranks = (
        baseline.select("cpv_category_name", F.col("standing").alias("rival_standing"))
        .join(F.broadcast(top_vendor_baseline), "cpv_category_name")
        .filter(F.col("rival_standing") <= F.col("standing"))
        .groupBy("entrant")
        .agg(F.count("*").alias("pre_covid_rank"))
    )
    return (
        top_vendors.select("*", category_vendor_key)
        .join(F.broadcast(group_totals), group_keys)
        .join(F.broadcast(pre_covid_ranks), "entrant", "left")
        .select(
            *group_keys,
            F.col("vendor_rank").cast("bigint"),
            *VENDOR_KEYS,
            "total_contracts",
            "total_value_eur",
            percent(F.col("total_value_eur"), F.col("league_value")).alias(
                "pct_of_category"
            ),
            "pre_covid_rank",
        )
    )
