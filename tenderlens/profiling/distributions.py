"""Distributions of raw rows by year, procedure, value, country and CPV division.

No cleaning is applied: cancelled rows, duplicates and outliers are all included. Rows with a
null grouping key are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tenderlens.functions import categories
from tenderlens.functions.numbers import (
    BILLION,
    is_positive,
    nan_to_null,
    percent,
    ratio,
)
from tenderlens.operators.quantiles import aggregate_with_quantiles
from tenderlens.operators.ranking import top_k

MAIN_VALUE_COLUMN = "value_euro_fin_2"
PROCEDURE_CODES = tuple(sorted(categories.PROCEDURE_CATEGORIES.by_code))


def _group_by_non_null(raw: DataFrame, *group_keys: str) -> GroupedData:
    return raw.dropna(subset=group_keys).groupBy(*group_keys)


def _notices(alias: str = "unique_contracts") -> Column:
    return F.count_distinct("id_notice_can").alias(alias)


def notices_by_year(raw: DataFrame) -> DataFrame:
    """Count all rows, rows with a notice ID, notices and rows per notice, by publication year."""
    year_counts = _group_by_non_null(raw, "year").agg(
        F.count("*").alias("row_count"),
        F.count("id_notice_can").alias("total_rows"),
        _notices(),
    )
    rows_per_notice = ratio(F.col("total_rows"), F.col("unique_contracts"))
    return year_counts.withColumn(
        "avg_rows_per_contract", F.bround(rows_per_notice, 2)
    ).orderBy("year")


def procedure_mix(raw: DataFrame) -> DataFrame:
    """Return each procedure code's share of notices per year."""
    return (
        _group_by_non_null(raw, "year", "top_type")
        .agg(_notices("contracts"))
        .withColumn("total_year", F.sum("contracts").over(Window.partitionBy("year")))
        .withColumn(
            "pct", F.bround(percent(F.col("contracts"), F.col("total_year")), 2)
        )
    )


def procedure_pivot(
    mix: DataFrame, codes: Sequence[str] = PROCEDURE_CODES
) -> DataFrame:
    """Pivot the procedure mix to one row per year and one column per code, filling nulls with 0."""
    pivoted = mix.groupBy("year").pivot("top_type", list(codes)).agg(F.max("pct"))
    return pivoted.fillna(0.0, codes).toDF(
        "year", *(f"pct_{code.lower()}" for code in codes)
    )


def value_distribution(raw: DataFrame, value: str = MAIN_VALUE_COLUMN) -> DataFrame:
    """Summarize the positive values, including the 99th percentile used to set the cap."""
    positive_values = raw.select(
        F.when(is_positive(F.col(value)), F.col(value)).alias("value")
    )
    summary = aggregate_with_quantiles(
        positive_values,
        keys=[],
        value="value",
        quantiles={"median_value": 0.5, "p99_value": 0.99},
        measures=[
            F.count("value").alias("value_count"),
            percent(F.count("value"), F.count("*")).alias("coverage_pct"),
            F.min("value").alias("min_value"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        ],
    )
    return summary.select(
        "value_count",
        "coverage_pct",
        "min_value",
        "median_value",
        "mean_value",
        "p99_value",
        "max_value",
    )


def value_by_year(raw: DataFrame, value: str = MAIN_VALUE_COLUMN) -> DataFrame:
    """Compute the median, mean and total of positive values per publication year."""
    year_stats = aggregate_with_quantiles(
        raw.filter(F.col("year").isNotNull() & is_positive(F.col(value))),
        keys=["year"],
        value=value,
        quantiles={"median_value": 0.5},
        measures=[F.avg(value).alias("mean_value"), F.sum(value).alias("total_value")],
    )
    total_value_bn = F.bround(F.col("total_value") / BILLION, 2).alias("total_value_bn")
    return year_stats.select(
        "year", "median_value", "mean_value", "total_value", total_value_bn
    )


def top_countries(raw: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` buyer countries by notice count, with raw value summed over all rows."""
    total_value = F.coalesce(F.sum(nan_to_null(F.col(MAIN_VALUE_COLUMN))), F.lit(0.0))
    country_totals = _group_by_non_null(raw, "iso_country_code").agg(
        _notices(), (total_value / BILLION).alias("total_value_bn")
    )
    return top_k(country_totals, "unique_contracts", ["iso_country_code"], k)


def top_cpv_divisions(raw: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` CPV divisions by notice count, with display labels."""
    with_division = raw.withColumn(
        "cpv_division", categories.cpv_division(F.col("cpv"))
    )
    division_counts = _group_by_non_null(with_division, "cpv_division").agg(_notices())
    return top_k(division_counts, "unique_contracts", ["cpv_division"], k).withColumns(
        {
            "category_name": categories.CPV_DISPLAY_NAMES.of(F.col("cpv_division")),
            "label": categories.cpv_display_label(F.col("cpv_division")),
        }
    )
