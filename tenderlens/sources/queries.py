"""Queries that export a data folder's cleaned awards for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.plans import cleaning
from tenderlens.scratch import new_scratch_dir
from tenderlens.sources import datasets
from tenderlens.sources.encoding import encode_for_export
from tenderlens.sources.parquet import WriteResult, read_parquet, write_parquet


def _load_cleaned_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_awards(datasets.award_rows(spark, data_dir))


def _write_cleaned_awards(
    spark: SparkSession, data_dir: str, *partition_by: str
) -> WriteResult:
    return write_parquet(
        _load_cleaned_awards(spark, data_dir),
        new_scratch_dir(spark, "cleaned"),
        partition_by,
    )


def export_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned awards encoded for an external warehouse."""
    return encode_for_export(_load_cleaned_awards(spark, data_dir))


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded awards for a warehouse that requires lowercase column names."""
    return cleaning.lowercase_columns(export_encode(spark, data_dir))


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned awards partitioned by year, and count each partition's rows and columns."""
    written_df = _write_cleaned_awards(spark, data_dir, "award_year").read(spark)
    return written_df.groupBy("award_year").agg(
        F.count("*").alias("row_count"),
        F.lit(len(written_df.columns)).alias("column_count"),
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the cleaned awards through Parquet, inferring the schema from the files."""
    return read_parquet(spark, _write_cleaned_awards(spark, data_dir).folder)
