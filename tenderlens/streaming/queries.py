"""Queries that run each streaming job over a data folder's available files, in scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.scratch import new_scratch_dir
from tenderlens.sources import datasets
from tenderlens.streaming.rows import (
    CleanAwardsStream,
    ValueAlertStream,
    compute_alert_thresholds,
)
from tenderlens.streaming.summaries import (
    FeedMonitorStream,
    FirstAwardsStream,
    MonthlyTrendsStream,
)


def stream_clean_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated award updates."""
    source = datasets.path(data_dir, "award_updates")
    return CleanAwardsStream(
        spark, source, new_scratch_dir(spark, "clean-awards")
    ).catch_up()


def stream_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming lots valued above the historical 99th percentile of their CPV division."""
    source = datasets.path(data_dir, "award_updates")
    thresholds_df = compute_alert_thresholds(datasets.award_rows(spark, data_dir))
    job = ValueAlertStream(
        spark, source, new_scratch_dir(spark, "value-alerts"), thresholds=thresholds_df
    )
    return job.catch_up()


def stream_first_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row and the row count for each notice in the export."""
    source = datasets.path(data_dir, "award_rows")
    return FirstAwardsStream(
        spark, source, new_scratch_dir(spark, "first-awards")
    ).catch_up()


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return update volume and violations per arrival date."""
    source = datasets.path(data_dir, "award_updates")
    return FeedMonitorStream(
        spark, source, new_scratch_dir(spark, "feed-monitor")
    ).catch_up()


def stream_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly contract counts and spend, using the latest version of each notice."""
    source = datasets.path(data_dir, "award_updates")
    return MonthlyTrendsStream(
        spark, source, new_scratch_dir(spark, "monthly-trends")
    ).catch_up()
