"""Standalone queries over a data directory for each core pipeline step, model, mart and report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions import categories
from tenderlens.functions.numbers import BILLION, MILLION, in_units, percent
from tenderlens.operators import ranking
from tenderlens.plans import cleaning, deliveries, marts, reports, staging
from tenderlens.schema import CAPPED_COLUMNS, DATE_COLUMNS
from tenderlens.sources import datasets

# Individual cleaning rules, for inspecting each rule's effect on the raw rows.


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the eight sparsely populated columns from the raw rows."""
    raw = datasets.award_rows(spark, data_dir)
    return cleaning.drop_sparse_columns(cleaning.nans_to_nulls(raw))


def filter_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that are not cancelled."""
    return cleaning.nans_to_nulls(
        cleaning.filter_cancelled(datasets.award_rows(spark, data_dir))
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dispatch and award dates of each raw row."""
    parsed = cleaning.parse_dates(datasets.award_rows(spark, data_dir))
    return parsed.select("row_no", *DATE_COLUMNS)


def cap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each raw row's notice and lot values, setting non-positive values to null."""
    capped = cleaning.cap_values(datasets.award_rows(spark, data_dir))
    return capped.select("row_no", *CAPPED_COLUMNS)


def first_country_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country code of each raw row's first winner."""
    normalized = cleaning.keep_first_country_code(datasets.award_rows(spark, data_dir))
    return normalized.select("row_no", "win_country_code")


def percentile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive contract values up to their exact 99th percentile."""
    values = datasets.award_rows(spark, data_dir).select("row_no", "value_euro_fin_2")
    return cleaning.trim_above_percentile(values, "value_euro_fin_2")


def first_award_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each non-cancelled row is the first of its notice."""
    non_cancelled = cleaning.filter_cancelled(datasets.award_rows(spark, data_dir))
    return cleaning.flag_first_awards(non_cancelled.select("row_no", "id_notice_can"))


# Derived features of non-cancelled rows: the full set, then each with its source columns.


def _select_cleaned_fields(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    non_cancelled = cleaning.filter_cancelled(datasets.award_rows(spark, data_dir))
    return cleaning.clean_fields(non_cancelled).select("row_no", *columns)


def award_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine analysis features of each award row."""
    return _select_cleaned_fields(spark, data_dir, *cleaning.features())


def award_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, quarter and month of each award."""
    date_parts = ("award_year", "award_quarter", "award_month")
    return _select_cleaned_fields(spark, data_dir, "dt_award", *date_parts)


def cpv_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each award's CPV division, as reported and with any missing leading zero restored."""
    divisions = _select_cleaned_fields(spark, data_dir, "cpv", "cpv_division")
    return divisions.withColumn(
        "padded_division", categories.cpv_division(F.col("cpv"), pad=True)
    )


def covid_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the COVID period in which each award was published."""
    return _select_cleaned_fields(spark, data_dir, "year", "covid_period")


def value_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract value band of each award's notice."""
    return _select_cleaned_fields(spark, data_dir, "value_euro_fin_2", "value_band")


def yes_no_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each award's SME and framework flags, both raw and parsed."""
    columns = ("b_contractor_sme", "is_sme", "b_fra_agreement", "is_framework")
    return _select_cleaned_fields(spark, data_dir, *columns)


def competition_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each award's offer count and competition level."""
    return _select_cleaned_fields(spark, data_dir, "number_offers", "competition_level")


def procedure_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each award's procedure code to its category."""
    category = categories.PROCEDURE_CATEGORIES.of(F.col("top_type"))
    return _select_cleaned_fields(spark, data_dir, "top_type").withColumn(
        "procedure_category", category
    )


def cpv_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each award's CPV division to the category name used in the marts."""
    category = categories.CPV_CATEGORIES.of(F.col("cpv_division"))
    divisions = _select_cleaned_fields(spark, data_dir, "cpv_division")
    return divisions.withColumn("cpv_category_name", category)


def cpv_display_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each award's CPV division to the display name and label used in profiles."""
    division = F.col("cpv_division")
    return _select_cleaned_fields(spark, data_dir, "cpv_division").withColumns(
        {
            "category_name": categories.CPV_DISPLAY_NAMES.of(division),
            "label": categories.cpv_display_label(division),
        }
    )


# Staging models.


def staged_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned award rows with columns renamed for analysis."""
    return staging.STAGED_AWARDS.apply(
        cleaning.clean_awards(datasets.award_rows(spark, data_dir))
    )


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by notice, keeping the first non-cancelled row in file order."""
    return staging.notices(datasets.award_rows(spark, data_dir))


def enriched_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notices enriched with procedure and CPV categories."""
    return staging.enriched_notices(datasets.award_rows(spark, data_dir))


def reporting_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notices in scope for country reports: awarded 2018-2023 in a known country."""
    return marts.in_scope(enriched_notices(spark, data_dir), "buyer_country")


# Incremental batches.


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the initial export and all update batches into one numbered table."""
    return deliveries.union_batches(
        datasets.award_rows(spark, data_dir), datasets.award_updates(spark, data_dir)
    )


def restated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each award year's totals after each batch, to show the impact of corrections."""
    updates = datasets.award_updates(spark, data_dir)
    history = deliveries.notice_history(notices(spark, data_dir), updates)
    return deliveries.restated_totals(history, updates)


# Marts.


def mart_spending_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contracts and spend by country, year, period, contract type, procedure and CPV."""
    return marts.SPENDING_OVERVIEW.build(enriched_notices(spark, data_dir))


def mart_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly volume and value by period, country, procedure and contract type."""
    return marts.MONTHLY_TRENDS.build(enriched_notices(spark, data_dir))


def mart_procedure_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, value and competition by year, period, country and procedure."""
    return marts.PROCEDURE_TRENDS.build(enriched_notices(spark, data_dir))


def mart_sme_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate SME awards by country, year, period, CPV and procedure."""
    return marts.SME_PARTICIPATION.build(enriched_notices(spark, data_dir))


def mart_vendor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contracts and value by vendor, year, period, CPV and procedure."""
    return marts.VENDOR_CONCENTRATION.build(enriched_notices(spark, data_dir))


# Reports.


def _build_spending_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.SPENDING_OVERVIEW.without_median().build(
        enriched_notices(spark, data_dir)
    )


def spend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by spend."""
    return reports.spend_by_country(_build_spending_overview(spark, data_dir))


def sme_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of contracts won by SMEs, per year and period."""
    return reports.sme_rate_by_year(mart_sme_participation(spark, data_dir))


def procedure_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each procedure category's share of contracts per year."""
    return reports.procedure_share_by_year(mart_procedure_trends(spark, data_dir))


def top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vendors by total contract value."""
    return reports.top_vendors(mart_vendor_concentration(spark, data_dir))


# Additional mart aggregations, each reusing one of the report helpers.


def _aggregate_spend_by(
    spark: SparkSession, data_dir: str, *group_keys: str
) -> DataFrame:
    agg_exprs = marts.sum_measures("total_contracts", "total_value_eur")
    return (
        _build_spending_overview(spark, data_dir).groupBy(*group_keys).agg(*agg_exprs)
    )


def sme_spend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's spend in billions, with SME spend in millions and as a percentage."""
    total_value = F.sum("total_value_eur")
    sme_value = F.sum("sme_value_eur")
    by_country = mart_sme_participation(spark, data_dir).groupBy("buyer_country")
    return by_country.agg(
        in_units(total_value, BILLION).alias("total_value_bn_eur"),
        in_units(sme_value, MILLION).alias("sme_value_mn_eur"),
        percent(sme_value, total_value, 2).alias("sme_value_pct"),
    )


def category_share_of_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CPV category's share of total spend."""
    totals = _aggregate_spend_by(spark, data_dir, "cpv_category_name")
    share = ranking.share_of_total(totals, "total_value_eur", 2)
    return totals.withColumn("pct_of_total_spend", share)


def category_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CPV category's share of spend per year."""
    totals = _aggregate_spend_by(spark, data_dir, "award_year", "cpv_category_name")
    share = ranking.share_within_group("total_value_eur", ["award_year"], 2)
    return totals.withColumn("pct_of_year", share)


def countries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly country totals, ordered by year and then by descending contract count."""
    sort_order = ranking.descending_order(F.col("total_contracts"), ["buyer_country"])
    return _aggregate_spend_by(spark, data_dir, "award_year", "buyer_country").orderBy(
        "award_year", *sort_order
    )


def most_frequent_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 vendors by contract count."""
    by_vendor = mart_vendor_concentration(spark, data_dir).groupBy(*marts.VENDOR_KEYS)
    contract_counts = by_vendor.agg(*marts.sum_measures("total_contracts"))
    return ranking.top_k(contract_counts, "total_contracts", marts.VENDOR_KEYS, 10)
