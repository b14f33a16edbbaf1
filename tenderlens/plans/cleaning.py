"""Clean raw award rows and derive analysis features.

Each step takes and returns a DataFrame. All steps except the first-award flag are row-level
transformations, so they also work on streaming DataFrames.

Column expressions are immutable and take about a dozen JVM calls per operator to build, so the
ones used by every job are cached.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tenderlens.functions import categories
from tenderlens.functions.dates import parse_short_date
from tenderlens.functions.numbers import capped_value, is_positive, nan_to_null
from tenderlens.functions.text import first_member, quoted, yes_no_flag
from tenderlens.operators.positions import flag_first_rows
from tenderlens.operators.quantiles import exact_quantiles
from tenderlens.operators.ranking import first_per_group
from tenderlens.schema import (
    CAPPED_COLUMNS,
    DATE_COLUMNS,
    SPARSE_COLUMNS,
    VALUE_CAP_EUR,
)

CleaningRule = Callable[..., Column]


@cache
def is_cancelled() -> Column:
    """Return true where ``cancelled`` is 1, and false for null or any other code."""
    return F.col("cancelled").eqNullSafe(1)


def filter_cancelled(rows: DataFrame) -> DataFrame:
    return rows.filter(~is_cancelled())


def lowercase_columns(rows: DataFrame) -> DataFrame:
    lowercase_names = [name.lower() for name in rows.columns]
    return rows if lowercase_names == rows.columns else rows.toDF(*lowercase_names)


def drop_sparse_columns(
    rows: DataFrame, sparse_cols: Iterable[str] = SPARSE_COLUMNS
) -> DataFrame:
    """Drop the sparsely populated columns, ignoring any that are not in the schema."""
    return rows.drop(*sparse_cols)


def nans_to_nulls(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_cols = [
        f.name for f in rows.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return _clean_columns(rows, float_cols, nan_to_null)


def parse_dates(rows: DataFrame) -> DataFrame:
    return _clean_columns(rows, DATE_COLUMNS, parse_short_date)


def cap_values(rows: DataFrame, cap: float | None = VALUE_CAP_EUR) -> DataFrame:
    """Set non-positive values to null and clip outliers to ``cap``. No rows are dropped."""
    return _clean_columns(rows, CAPPED_COLUMNS, capped_value, cap)


def keep_first_country_code(rows: DataFrame) -> DataFrame:
    """Keep only the first winner's country code when an award lists several."""
    return _clean_columns(rows, ["win_country_code"], first_member)


def _clean_columns(
    rows: DataFrame, columns: Iterable[str], rule: CleaningRule, *args: object
) -> DataFrame:
    return rows.withColumns({name: _apply_rule(name, rule, *args) for name in columns})


@cache
def _apply_rule(col_name: str, rule: CleaningRule, *args: object) -> Column:
    return rule(F.col(quoted(col_name)), *args)


@cache
def features() -> Mapping[str, Column]:
    """Return the feature expressions by column name. Dates and values must already be cleaned."""
    return {
        "award_year": F.year("dt_award"),
        "award_quarter": F.quarter("dt_award"),
        "award_month": F.month("dt_award"),
        "cpv_division": categories.cpv_division(F.col("cpv")),
        "covid_period": categories.covid_period(F.col("year")),
        "value_band": categories.value_band(F.col("value_euro_fin_2")),
        "is_sme": yes_no_flag(F.col("b_contractor_sme")),
        "is_framework": yes_no_flag(F.col("b_fra_agreement")),
        "competition_level": categories.competition_level(F.col("number_offers")),
    }


def clean_fields(rows: DataFrame, cap: float | None = VALUE_CAP_EUR) -> DataFrame:
    """Apply the row-level cleaning steps and add the feature columns."""
    return (
        rows.transform(lowercase_columns)
        .transform(nans_to_nulls)
        .transform(parse_dates)
        .transform(cap_values, cap)
        .transform(keep_first_country_code)
        .withColumns(dict(features()))
    )


def flag_first_awards(rows: DataFrame) -> DataFrame:
    """Flag each notice's first row in file order. Rows with a null id count as one notice."""
    return flag_first_rows(rows, ["id_notice_can"], "row_no", "is_first_award")


def first_awards(raw_df: DataFrame) -> DataFrame:
    """Return the first non-cancelled row of each notice, without cleaning it."""
    return first_per_group(filter_cancelled(raw_df), ["id_notice_can"], ["row_no"])


def clean_awards(
    raw_df: DataFrame,
    cap: float | None = VALUE_CAP_EUR,
    sparse_cols: Iterable[str] = SPARSE_COLUMNS,
) -> DataFrame:
    """Drop cancelled rows, clean the rest and flag each notice's first row.

    Flagging may require a shuffle, so it runs before the feature columns are added. Sparse columns
    are dropped last, so ``sparse_cols`` can include columns that earlier steps read.
    """
    cleaned_df = clean_fields(flag_first_awards(filter_cancelled(raw_df)), cap)
    ordered_cols = sorted(cleaned_df.columns, key=lambda name: name == "is_first_award")
    return drop_sparse_columns(
        cleaned_df.selectExpr(*map(quoted, ordered_cols)), sparse_cols
    )


def positive_percentile(
    rows: DataFrame, value_col: str, fraction: float = 0.99
) -> float | None:
    """Return the exact percentile of a column's positive values, or None if there are none."""
    positive_df = rows.filter(is_positive(F.col(value_col)))
    return exact_quantiles(
        positive_df, [], value_col, {"percentile": fraction}
    ).first()[0]


def trim_above_percentile(
    rows: DataFrame,
    value_col: str,
    fraction: float = 0.99,
    output_col: str = "p99_value",
) -> DataFrame:
    """Keep rows with a positive value up to the percentile, which is added as ``output_col``."""
    threshold = F.lit(positive_percentile(rows, value_col, fraction)).cast("double")
    trimmed_df = rows.filter(
        is_positive(F.col(value_col)) & (F.col(value_col) <= threshold)
    )
    return trimmed_df.withColumn(output_col, threshold)
