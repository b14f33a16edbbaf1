"""Top-k selection and percent-of-total helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.numbers import percent
from tenderlens.operators.ordering import SortOrder


def descending_order(measure: Column, tie_breakers: Sequence[str]) -> list[Column]:
    """Build a sort order of ``measure`` descending, then ``tie_breakers``, with nulls last."""
    return [
        measure.desc_nulls_last(),
        *(F.col(name).asc_nulls_last() for name in tie_breakers),
    ]


def top_k(
    df: DataFrame, measure: str, tie_breakers: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, in descending order."""
    return df.orderBy(*descending_order(F.col(measure), tie_breakers)).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``rank_col``.

    For ``k`` up to 1000, Spark applies the limit in each map task before the shuffle, so even
    a very large group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the complete first row of each group, including groups with null keys."""
    return top_k_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def grand_total(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery for use in row expressions."""
    return df.agg(agg_expr).scalar()


def share_of_total(df: DataFrame, measure: str, digits: int | None = None) -> Column:
    """Return each row's ``measure`` as a percentage of its total over ``df``."""
    return percent(F.col(measure), grand_total(df, F.sum(measure)), digits)


def share_within_group(
    measure: str, keys: Sequence[str], digits: int | None = None
) -> Column:
    """Return each row's ``measure`` as a percentage of its group total.

    Intended for summaries with few rows per key, such as procedures per year.
    """
    return percent(
        F.col(measure), F.sum(measure).over(Window.partitionBy(*keys)), digits
    )
