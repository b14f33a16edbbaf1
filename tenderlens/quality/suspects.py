"""Detect anomalous rows and notices that pass every cleaning rule but distort the metrics."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.categories import cpv_division
from tenderlens.functions.numbers import is_positive, percent, ratio
from tenderlens.operators.joins import broadcast_if_small
from tenderlens.operators.quantiles import exact_quantiles
from tenderlens.plans import cleaning
from tenderlens.schema import SOURCE_COLUMNS
from tenderlens.scratch import checkpoint

# Columns that describe the notice, and should be the same on all of its rows.
NOTICE_LEVEL_COLUMNS = (
    "year",
    "iso_country_code",
    "top_type",
    "cpv",
    "value_euro_fin_2",
)

# Natural key of a contract: notices that match on all of these describe the same contract.
CONTRACT_KEYS = (
    "buyer_country",
    "buyer_name",
    "cpv_code",
    "award_date",
    "contract_value_eur",
    "vendor_name",
)

# Scale factor and conventional threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
ROBUST_Z_SCALE = 0.6745
ROBUST_Z_LIMIT = 3.5


def notice_conflicts(
    raw_df: DataFrame, columns: Sequence[str] = NOTICE_LEVEL_COLUMNS
) -> DataFrame:
    """Return one row per notice and column with conflicting values. Null is a distinct value."""
    active_df = cleaning.nans_to_nulls(cleaning.filter_cancelled(raw_df))
    variants = (
        active_df.filter(F.col("id_notice_can").isNotNull())
        .groupBy("id_notice_can", *columns)
        .agg(F.count("*").alias("rows"), F.min("row_no").alias("row_no"))
    )
    variants = checkpoint(variants)
    # Most notices have a single variant. Filtering them out first avoids most of the unpivot.
    conflicts = variants.groupBy("id_notice_can").count().filter(F.col("count") > 1)
    value_counts = (
        variants.join(
            broadcast_if_small(conflicts.drop("count")), "id_notice_can", "left_semi"
        )
        .withColumns({name: F.col(name).cast("string") for name in columns})
        .unpivot(
            ["id_notice_can", "rows", "row_no"], list(columns), "column_name", "value"
        )
        .groupBy("id_notice_can", "column_name", "value")
        .agg(F.sum("rows").alias("rows"), F.min("row_no").alias("row_no"))
    )
    return (
        value_counts.groupBy("id_notice_can", "column_name")
        .agg(
            F.count("*").alias("distinct_values"),
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.min_by("rows", "row_no")).alias("differing_rows"),
        )
        .filter(F.col("distinct_values") > 1)
    )


def repeated_awards(raw_df: DataFrame) -> DataFrame:
    """Return one row per group of exact duplicates across all source columns.

    A hash of the IDs prefilters candidates, so only those are grouped by every column.
    Duplicates are confirmed on the column values, so hash collisions do not affect the result.
    """
    id_hash = F.xxhash64("id_notice_can", "id_award", "id_lot_awarded")
    hashed_df = cleaning.nans_to_nulls(raw_df).withColumn("digest", id_hash)
    duplicate_hashes = (
        hashed_df.groupBy("digest").count().filter(F.col("count") > 1).drop("count")
    )
    return (
        hashed_df.join(broadcast_if_small(duplicate_hashes), "digest", "left_semi")
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select("first_row_no", "last_row_no", "id_notice_can", "id_award", "copies")
    )


def republished_notices(notices: DataFrame) -> DataFrame:
    """Find notices that double-count a contract also published under a lower notice ID."""
    complete_df = checkpoint(notices.select("notice_id", *CONTRACT_KEYS).dropna())
    duplicate_contracts = (
        complete_df.groupBy(*CONTRACT_KEYS)
        .agg(
            F.min("notice_id").alias("original_notice_id"),
            F.count("*").alias("set_size"),
        )
        .filter(F.col("set_size") > 1)
    )
    return (
        complete_df.join(broadcast_if_small(duplicate_contracts), list(CONTRACT_KEYS))
        .filter(F.col("notice_id") != F.col("original_notice_id"))
        .select("notice_id", "original_notice_id", "set_size", "contract_value_eur")
    )


def value_outliers(raw_df: DataFrame, threshold: float = ROBUST_Z_LIMIT) -> DataFrame:
    """Find notices whose uncapped value is an outlier within their CPV division.

    Uses the modified z-score of log values. It is based on the median absolute deviation (MAD),
    so the outliers themselves do not distort the scale.
    """
    value = F.col("value_euro_fin_2")
    notices = checkpoint(
        cleaning.first_awards(raw_df)
        .filter(
            F.col("id_notice_can").isNotNull()
            & F.col("cpv").isNotNull()
            & is_positive(value)
        )
        .select(
            "id_notice_can", cpv_division(F.col("cpv")).alias("cpv_division"), value
        )
    )

    def with_division_median(
        df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        medians = exact_quantiles(df, ["cpv_division"], input_col, {output_col: 0.5})
        return df.join(broadcast_if_small(medians), "cpv_division")

    median_df = with_division_median(
        notices.withColumn("size", F.ln(value)), "size", "centre"
    )
    deviation = F.col("size") - F.col("centre")
    mad_df = with_division_median(
        median_df.withColumn("gap", F.abs(deviation)), "gap", "spread"
    )
    return mad_df.select(
        "id_notice_can",
        "cpv_division",
        value,
        F.exp("centre").alias("typical_value_eur"),
        F.try_divide(ROBUST_Z_SCALE * deviation, "spread").alias("robust_z"),
    ).filter(F.abs("robust_z") > threshold)


def lot_value_reconciliation(raw_df: DataFrame) -> DataFrame:
    """Return each notice's value, its lot total and the first vendor's share of that total.

    The marts attribute the whole notice to its first vendor; this measures the resulting error.
    Values are uncapped and count only if finite and positive. Duplicate rows count as one lot.
    Lots are aggregated per vendor and then per notice to avoid skew from large notices.
    """

    def valid_amount(name: str) -> Column:
        return F.when(is_positive(F.col(name)) & (F.col(name) < math.inf), F.col(name))

    active_df = cleaning.filter_cancelled(raw_df).filter(
        F.col("id_notice_can").isNotNull()
    )
    grouped = cleaning.nans_to_nulls(active_df).groupBy(*SOURCE_COLUMNS)
    distinct_lots = grouped.agg(F.min("row_no").alias("row_no"))
    lot_value = valid_amount("award_value_euro_fin_1")
    vendor_totals = distinct_lots.groupBy("id_notice_can", "win_name").agg(
        F.min("row_no").alias("first_row_no"),
        F.min_by(valid_amount("value_euro_fin_2"), "row_no").alias("notice_value"),
        F.count("*").alias("lots"),
        F.count(lot_value).alias("valued"),
        F.sum(lot_value).alias("value"),
    )
    notice_value = F.min_by("notice_value", "first_row_no")
    lot_total = F.sum("value")
    vendor_value = F.when(
        F.col("win_name").isNotNull(), F.coalesce("value", F.lit(0.0))
    )
    return vendor_totals.groupBy("id_notice_can").agg(
        notice_value.alias("notice_value_eur"),
        F.sum("lots").alias("lot_count"),
        F.sum("valued").alias("valued_lots"),
        lot_total.alias("lot_value_eur"),
        ratio(notice_value, lot_total).alias("value_ratio"),
        percent(F.min_by(vendor_value, "first_row_no"), lot_total).alias(
            "first_vendor_pct"
        ),
    )
