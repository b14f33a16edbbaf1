"""Readers for a data folder's input tables, each stored as ``<name>.parquet`` (file or folder)."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens import schema


def path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def award_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export: typed but not cleaned, one row per lot or award."""
    return spark.read.schema(schema.AWARD_ROWS_SCHEMA).parquet(
        path(data_dir, "award_rows")
    )


def award_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental updates: new, corrected and cancelled notices."""
    return spark.read.schema(schema.AWARD_UPDATES_SCHEMA).parquet(
        path(data_dir, "award_updates")
    )


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an export archived as unparsed CSV records."""
    return spark.read.schema(schema.RECORDS_SCHEMA).parquet(
        path(data_dir, "export_records")
    )


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of previous loads."""
    return spark.read.schema(schema.LOAD_LOG_SCHEMA).parquet(path(data_dir, "load_log"))
