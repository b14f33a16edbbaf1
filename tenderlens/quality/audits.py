"""Audits of the rows removed or modified by cleaning rules and mart scope filters."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.dates import parse_short_date
from tenderlens.functions.numbers import nan_to_null
from tenderlens.functions.text import first_member
from tenderlens.operators.joins import merge_summaries, union_by_name
from tenderlens.plans import cleaning
from tenderlens.plans.marts import Mart, is_in_scope
from tenderlens.schema import VALUE_CAP_EUR


def cleaning_audit(raw: DataFrame, cap: float = VALUE_CAP_EUR) -> DataFrame:
    """Count the rows each cleaning rule removes or modifies, per publication year."""
    is_retained = ~cleaning.is_cancelled()
    value = nan_to_null(F.col("value_euro_fin_2"))
    country = F.col("win_country_code")

    def count_retained_if(condition: Column) -> Column:
        return F.count_if(is_retained & condition)

    def is_invalid_date(col_name: str) -> Column:
        return F.col(col_name).isNotNull() & parse_short_date(F.col(col_name)).isNull()

    rule_metrics = raw.groupBy("year").agg(
        F.count("*").alias("rows_read"),
        F.count_if(~is_retained).alias("cancelled_rows"),
        F.count_if(is_retained).alias("rows_kept"),
        count_retained_if(is_invalid_date("dt_dispatch")).alias("bad_dispatch_dates"),
        count_retained_if(is_invalid_date("dt_award")).alias("bad_award_dates"),
        count_retained_if(value <= 0).alias("values_nulled"),
        count_retained_if(value > cap).alias("values_capped"),
        _sum_or_zero(F.when(is_retained & (value > cap), value - cap)).alias(
            "value_removed_eur"
        ),
        count_retained_if(~first_member(country).eqNullSafe(country)).alias(
            "country_codes_changed"
        ),
    )
    first_award_counts = (
        cleaning.first_awards(raw)
        .groupBy("year")
        .agg(F.count("*").alias("first_awards"))
    )
    return merge_summaries([rule_metrics, first_award_counts], ["year"]).fillna(
        0, "first_awards"
    )


def mart_reconciliation(
    enriched: DataFrame, mart_dfs: Mapping[Mart, DataFrame]
) -> DataFrame:
    """Reconcile each mart's totals with the source notices, counting exclusions by reason."""

    def count_notices_if(condition: Column) -> Column:
        return F.count(F.when(condition, F.col("notice_id")))

    def build_exclusion_metrics(mart: Mart) -> Column:
        is_excluded = ~is_in_scope(*mart.required).eqNullSafe(True)
        excluded_value = F.when(is_excluded, F.col("contract_value_eur"))
        return F.struct(
            F.lit(mart.name).alias("mart"),
            F.count("notice_id").alias("notice_count"),
            count_notices_if(F.col("award_year").isNull()).alias("undated"),
            count_notices_if(~is_in_scope()).alias("out_of_range"),
            count_notices_if(is_in_scope() & is_excluded).alias("missing_key"),
            _sum_or_zero(excluded_value).alias("excluded_value_eur"),
        )

    single_pass_summary = enriched.agg(
        F.array(*map(build_exclusion_metrics, mart_dfs)).alias("marts")
    )
    exclusion_metrics = single_pass_summary.select(F.inline("marts"))
    mart_totals = union_by_name(
        mart_df.agg(
            F.lit(mart.name).alias("mart"),
            _sum_or_zero(F.col("total_contracts")).alias("mart_contracts"),
            _sum_or_zero(F.col("total_value_eur")).alias("mart_value_eur"),
        )
        for mart, mart_df in mart_dfs.items()
    )
    return merge_summaries([exclusion_metrics, mart_totals], ["mart"]).select(
        "mart",
        "notice_count",
        "undated",
        "out_of_range",
        "missing_key",
        "mart_contracts",
        "mart_value_eur",
        "excluded_value_eur",
    )


def _sum_or_zero(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0))
