"""Trial runs of the jobs against a data directory.

Each function runs its job in scratch space and returns the job's output, so an export can be
tested without modifying the production tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.jobs import build, clean, gate, incremental, load, publish
from tenderlens.jobs.merge import NoticeTable
from tenderlens.operators.joins import merge_summaries
from tenderlens.plans import cleaning, deliveries, marts, staging
from tenderlens.quality import checks
from tenderlens.schema import SOURCE_COLUMNS
from tenderlens.scratch import checkpoint, new_scratch_dir
from tenderlens.sources import datasets
from tenderlens.sources.csv_export import CsvExport
from tenderlens.sources.load_log import LoadLog
from tenderlens.sources.warehouse import Warehouse


def clean_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and write the raw rows, and return the output."""
    report = clean.clean_rows(
        datasets.award_rows(spark, data_dir), new_scratch_dir(spark, "cleaned")
    )
    return report.output.read(spark)


def recalibrated_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean with a cap and drop list derived from the export's profile, and summarise by year."""
    raw = datasets.award_rows(spark, data_dir)
    return clean.clean_recalibrated(raw, new_scratch_dir(spark, "recalibrated"))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV records and fields that the reader would skip or set to null."""
    export = CsvExport(datasets.export_records(spark, data_dir))
    return clean.quarantine_bad_records(
        export, new_scratch_dir(spark, "quarantine")
    ).read(spark)


def load_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the raw rows, and return the load log with the new entry flagged."""
    cleaned = clean.clean_rows(
        datasets.award_rows(spark, data_dir), new_scratch_dir(spark, "cleaned")
    )
    warehouse = Warehouse.temporary(spark)
    table = warehouse.raw_table()
    log = LoadLog.of(warehouse)
    log.table.replace(datasets.load_log(spark, data_dir))
    load_report = load.load_awards(cleaned.output.folder, table, log)
    is_new = F.col("load_id") == load_report.load_id
    table_rows = F.when(is_new, F.lit(load_report.rows_loaded).cast("bigint"))
    return (
        log.read()
        .drop("loaded_at")
        .withColumns({"is_new": is_new, "table_rows": table_rows})
    )


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with the cleaned rows loaded into its raw layer."""
    warehouse = Warehouse.temporary(spark)
    cleaned = cleaning.clean_awards(datasets.award_rows(spark, data_dir))
    warehouse.raw_table().replace(load.with_load_timestamp(cleaned))
    return warehouse


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw-layer table from the cleaned rows and return it without load_timestamp."""
    return (
        _create_loaded_warehouse(spark, data_dir)
        .raw_table()
        .read()
        .drop("load_timestamp")
    )


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw-layer table's row count with the export's non-cancelled row count."""
    expected_count = cleaning.filter_cancelled(
        datasets.award_rows(spark, data_dir)
    ).count()
    stored = _create_loaded_warehouse(spark, data_dir).raw_table().read()
    return checks.run_checks(stored, [checks.row_count(expected_count)])


def layered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging views over the raw layer and return the enriched notices view."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    build.create_views(warehouse)
    return warehouse.read_view(staging.ENRICHED_NOTICES.name)


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three views and five marts, and return a summary of each."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    build.build_marts(warehouse)
    return build.describe_models(warehouse)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the deliveries to a raw export table and return before and after counts by year."""

    def count_by_year(rows: DataFrame, alias: str, *extra_aggs: Column) -> DataFrame:
        return rows.groupBy("year").agg(F.count("*").alias(alias), *extra_aggs)

    table = Warehouse.temporary(spark).raw_table()
    table.replace(datasets.award_rows(spark, data_dir).select(*SOURCE_COLUMNS))
    counts_before = checkpoint(count_by_year(table.read(), "rows_before"))
    updates = datasets.award_updates(spark, data_dir).select(*SOURCE_COLUMNS)
    load.append_rows(updates, table)
    notice_count = F.count_distinct("id_notice_can").alias("notices_after")
    counts_after = count_by_year(table.read(), "rows_after", notice_count)
    summaries = [counts_before, count_by_year(updates, "rows_appended"), counts_after]
    return merge_summaries(summaries, ["year"]).fillna(
        0, ["rows_before", "rows_appended"]
    )


def extended_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries and return both the existing and new load log entries."""
    warehouse = Warehouse.temporary(spark)
    log = LoadLog.of(warehouse)
    log.table.replace(datasets.load_log(spark, data_dir))
    updates = datasets.award_updates(spark, data_dir)
    load.load_deliveries(updates, warehouse.raw_table("deliveries"), log)
    return log.read().select("load_id", "rows_loaded", "source_file")


def batch_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish or quarantine each delivery and return the validation results."""
    updates = datasets.award_updates(spark, data_dir)
    cleaned = new_scratch_dir(spark, "cleaned")
    quarantine = new_scratch_dir(spark, "quarantine")
    return gate.apply_quality_gate(updates, cleaned, quarantine)


def _create_notice_table(spark: SparkSession, data_dir: str) -> NoticeTable:
    table = NoticeTable(spark, new_scratch_dir(spark, "notices"))
    table.create_if_absent(staging.notices(datasets.award_rows(spark, data_dir)))
    return table


def notice_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the notice table, merge the deliveries into it, and return the result."""
    notices = _create_notice_table(spark, data_dir)
    notices.merge(datasets.award_updates(spark, data_dir))
    return notices.read()


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly mart, merge the deliveries, and return the incrementally refreshed mart."""
    notices = _create_notice_table(spark, data_dir)
    mart = Warehouse.temporary(spark).mart_table(marts.MONTHLY_TRENDS.name)
    incremental.refresh_monthly_mart(notices, mart)
    notices.merge(datasets.award_updates(spark, data_dir))
    incremental.refresh_monthly_mart(notices, mart)
    return incremental.read_monthly_mart(mart)


def notice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of each notice's corrections and withdrawals."""
    notices = staging.notices(datasets.award_rows(spark, data_dir))
    table = Warehouse.temporary(spark).mart_table("notice_history")
    table.replace(
        deliveries.notice_history(notices, datasets.award_updates(spark, data_dir))
    )
    return table.read()


def profile_raw_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all column profiles and return the schema profile."""
    raw = datasets.award_rows(spark, data_dir)
    return publish.profile_export(raw, new_scratch_dir(spark, "profiles"))[
        "schema_profile"
    ]


def explore_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all distribution reports and return the row and notice counts by year."""
    raw = datasets.award_rows(spark, data_dir)
    reports = publish.explore_export(raw, new_scratch_dir(spark, "distributions"))
    return reports["notices_by_year"].orderBy("year")
