"""Data quality checks and audits that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.plans import cleaning, marts, staging
from tenderlens.quality import audits, checks, drift, suspects
from tenderlens.scratch import checkpoint
from tenderlens.sources import csv_export, datasets


def _check_cleaned(
    spark: SparkSession, data_dir: str, *rules: checks.Check
) -> DataFrame:
    active_df = cleaning.filter_cancelled(datasets.award_rows(spark, data_dir))
    return checks.run_checks(cleaning.clean_fields(active_df), rules)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four not-null source checks on the rows to be loaded."""
    return _check_cleaned(spark, data_dir, *checks.source_checks())


def check_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows with a publication year outside the study period."""
    return _check_cleaned(spark, data_dir, checks.year_range())


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative notice and lot values that remain after cleaning."""
    rules = (checks.non_negative(), checks.non_negative("award_value_euro_fin_1"))
    return _check_cleaned(spark, data_dir, *rules)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export file's header against the required columns and the source schema."""
    return checks.check_headers(
        csv_export.extract_headers(datasets.export_records(spark, data_dir))
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each cleaning rule removes or changes, per publication year."""
    return audits.cleaning_audit(datasets.award_rows(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart's totals with the notice totals."""
    columns = sorted(
        {*marts.MEASURED_COLUMNS, *(key for mart in marts.MARTS for key in mart.keys)}
    )
    raw_df = datasets.award_rows(spark, data_dir)
    enriched_df = checkpoint(staging.enriched_notices(raw_df).select(columns))
    mart_dfs = {mart: mart.without_median().build(enriched_df) for mart in marts.MARTS}
    return audits.mart_reconciliation(enriched_df, mart_dfs)


def notice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notices with conflicting values in a notice-level column."""
    return suspects.notice_conflicts(datasets.award_rows(spark, data_dir))


def repeated_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate award rows in the export."""
    return suspects.repeated_awards(datasets.award_rows(spark, data_dir))


def republished_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts republished under a new notice ID."""
    return suspects.republished_notices(
        staging.notices(datasets.award_rows(spark, data_dir))
    )


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contract value outliers (likely data entry errors) within each CPV division."""
    return suspects.value_outliers(datasets.award_rows(spark, data_dir))


def lot_value_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each notice's value with its lot total and report the first vendor's share."""
    return suspects.lot_value_reconciliation(datasets.award_rows(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's per-column missing-value rates and distributions with the export."""
    export = datasets.award_rows(spark, data_dir)
    updates = datasets.award_updates(spark, data_dir)
    return drift.delivery_drift(export, updates)
