"""Query entry points that run each analysis on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.analysis import competition, concentration, covid, hypotheses, spending
from tenderlens.plans import cleaning
from tenderlens.plans.marts import MONTHLY_TRENDS
from tenderlens.plans.queries import enriched_notices, mart_vendor_concentration
from tenderlens.sources import datasets


def covid_impact_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute key metrics per country before, during and after COVID."""
    return covid.impact_by_country(enriched_notices(spark, data_dir))


def covid_hypothesis_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for significant changes in direct awards, single bidding and SME wins."""
    return hypotheses.covid_hypothesis_tests(enriched_notices(spark, data_dir))


def sme_rate_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SME win rates by contract size to show whether size explains their COVID gains."""
    return covid.sme_rate_by_size(enriched_notices(spark, data_dir))


def vendor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vendor cohort retention by year of first award."""
    return covid.vendor_cohorts(mart_vendor_concentration(spark, data_dir))


def monthly_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly series per country, with year-over-year ratios and rolling totals."""
    monthly = MONTHLY_TRENDS.without_median().build(enriched_notices(spark, data_dir))
    return spending.monthly_year_over_year(monthly)


def spending_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means, medians and vendor counts over a cube of country, year and category."""
    return spending.spending_cube(enriched_notices(spark, data_dir))


def cross_border_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by buyer country and vendor country."""
    return spending.cross_border_flows(enriched_notices(spark, data_dir))


def single_bidder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buyers by single-bidder rate within each country."""
    return competition.single_bidder_rates(enriched_notices(spark, data_dir))


def savings_by_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare award prices with their estimates by competition level."""
    active_awards = cleaning.filter_cancelled(datasets.award_rows(spark, data_dir))
    return competition.savings_by_competition(cleaning.clean_fields(active_awards))


def direct_award_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated direct awards for the same buyer and vendor within 90 days."""
    return competition.direct_award_bursts(enriched_notices(spark, data_dir))


def incumbent_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the incumbent win rate by year and procedure category."""
    return competition.incumbent_wins(enriched_notices(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vendor concentration per national product market and year."""
    return concentration.market_concentration(enriched_notices(spark, data_dir))


def buyer_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each buyer's spend that goes to its largest vendor."""
    return concentration.buyer_dependence(enriched_notices(spark, data_dir))


def vendor_spend_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of spend by vendor rank."""
    return concentration.vendor_spend_curve(mart_vendor_concentration(spark, data_dir))


def top_vendors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vendors per product category and COVID period."""
    return concentration.top_vendors_by_category(
        mart_vendor_concentration(spark, data_dir)
    )
