"""Shared filters that select the notices in scope for analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.categories import UNKNOWN
from tenderlens.plans.marts import in_scope

# Buyers are keyed by country and exact name, without normalisation.
BUYER_KEYS = ("buyer_country", "buyer_name")


def filter_in_scope(enriched: DataFrame, *required_columns: str) -> DataFrame:
    """Keep notices awarded in the study years with non-null ``notice_id`` and required columns."""
    return in_scope(enriched, "notice_id", *required_columns)


def filter_known_period(df: DataFrame) -> DataFrame:
    return df.filter(F.col("covid_period") != UNKNOWN)
