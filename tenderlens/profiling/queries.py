"""Profiling queries over the raw export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.plans import cleaning, staging
from tenderlens.profiling import columns, distributions, estimates
from tenderlens.sources.datasets import award_rows


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 rows in file order."""
    return columns.head(award_rows(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's position, data type and non-null count."""
    return columns.schema_profile(award_rows(spark, data_dir))


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values per column."""
    return columns.missingness(award_rows(spark, data_dir))


def missingness_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's missingness and tier: high (drop), medium (monitor) or complete."""
    return columns.missingness_tiers(missingness(spark, data_dir))


def missingness_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's missingness tier and the number of columns in that tier."""
    return missingness_analysis(spark, data_dir).select(
        "column_name", "tier", "tier_size"
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six value columns to help choose the main one."""
    return columns.numeric_profile(award_rows(spark, data_dir))


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each categorical column."""
    return columns.categorical_profile(award_rows(spark, data_dir))


def sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null dates and CPV codes in their raw format."""
    return columns.sample_values(award_rows(spark, data_dir))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct and missing CPV codes and vendor names."""
    return columns.column_cardinality(award_rows(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for the most frequent vendor countries and names, and for every year."""
    return columns.value_counts(award_rows(spark, data_dir))


def duplication_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the total row count with the distinct notice and award counts."""
    return columns.duplication_profile(award_rows(spark, data_dir))


def notices_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and notices per publication year."""
    return distributions.notices_by_year(award_rows(spark, data_dir))


def procedure_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each procedure code's share of notices per year."""
    return distributions.procedure_mix(award_rows(spark, data_dir))


def procedure_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the procedure shares to wide format."""
    return distributions.procedure_pivot(procedure_mix(spark, data_dir))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the positive contract values."""
    return distributions.value_distribution(award_rows(spark, data_dir))


def value_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, mean and total contract value per publication year."""
    return distributions.value_by_year(award_rows(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 buyer countries by notice count."""
    return distributions.top_countries(award_rows(spark, data_dir))


def top_cpv_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 CPV divisions by notice count."""
    return distributions.top_cpv_divisions(award_rows(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the contract values."""
    return estimates.value_quantiles(award_rows(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column."""
    return estimates.column_cardinality(award_rows(spark, data_dir))


def approx_active_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct winning vendors per buyer country, by month and trailing 12 months."""
    non_cancelled = cleaning.filter_cancelled(award_rows(spark, data_dir))
    return estimates.active_vendors(staging.stage_rows(non_cancelled))


def approx_frequent_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which vendors account for at least 0.2% of rows with a non-null winner name."""
    return estimates.frequent_vendors(award_rows(spark, data_dir))


def year_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 notices per publication year."""
    return estimates.year_stratified_sample(award_rows(spark, data_dir))
