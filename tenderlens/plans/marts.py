"""The five data marts that aggregate enriched notices for reporting."""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.quantiles import aggregate_with_quantiles
from tenderlens.schema import STUDY_YEARS
from tenderlens.scratch import checkpoint

# Measure definitions shared by all marts and studies.
MEASURES = {
    "total_contracts": "count(notice_id)",
    "total_value_eur": "sum(contract_value_eur)",
    "avg_value_eur": "avg(contract_value_eur)",
    "avg_offers": "avg(number_of_offers)",
    "single_bidder_contracts": "count_if(number_of_offers = 1)",
    "framework_contracts": "count_if(is_framework_bool)",
    "sme_contracts": "count_if(is_sme_bool)",
    "non_sme_contracts": "count_if(NOT is_sme_bool)",
    "unknown_sme_contracts": "count_if(is_sme_bool IS NULL)",
    "sme_value_eur": "sum(contract_value_eur) FILTER (WHERE is_sme_bool)",
    "non_sme_value_eur": "sum(contract_value_eur) FILTER (WHERE NOT is_sme_bool)",
    "sme_rate_pct": "round(try_divide(100d * count_if(is_sme_bool), count(notice_id)), 2)",
    "is_sme": "int(count_if(is_sme_bool) > 0)",
}
MEASURED_COLUMNS = (
    "notice_id",
    "contract_value_eur",
    "number_of_offers",
    "is_sme_bool",
    "is_framework_bool",
)

# The exact median cannot be pre-aggregated like the other measures.
MEDIAN_COLUMN = "median_value_eur"


def measures(*names: str) -> list[Column]:
    """Return the named measures as aggregate expressions over enriched notices."""
    return [F.expr(MEASURES[name]).alias(name) for name in names]


def is_in_scope(*required_cols: str, years: range = STUDY_YEARS) -> Column:
    """Check that the award year is in ``years`` and all required columns are non-null.

    The year check evaluates to null for awards without a date.
    """
    not_null_checks = (F.col(name).isNotNull() for name in required_cols)
    return reduce(
        lambda left, right: left & right,
        not_null_checks,
        F.col("award_year").isin(*years),
    )


def in_scope(
    df: DataFrame, *required_cols: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Filter to the rows in reporting scope. Awards without a date are excluded."""
    return df.filter(is_in_scope(*required_cols, years=years))


@dataclass(frozen=True)
class Mart:
    """Measures grouped by ``keys``, over in-scope notices with non-null ``required`` columns."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    required: tuple[str, ...] = ()

    def without_median(self) -> "Mart":
        """Return a copy without the expensive median measure, for callers that do not need it."""
        return replace(
            self,
            measures=tuple(name for name in self.measures if name != MEDIAN_COLUMN),
        )

    def build(self, enriched_df: DataFrame, is_stored: bool = False) -> DataFrame:
        """Aggregate the enriched notices into this mart.

        A median requires multiple scans, so marts that include one checkpoint the notices first,
        unless ``is_stored`` indicates that they are already materialised.
        """
        notices = in_scope(enriched_df, *self.required).select(
            *self.keys, *MEASURED_COLUMNS
        )
        agg_exprs = measures(*self.without_median().measures)
        if MEDIAN_COLUMN not in self.measures:
            return notices.groupBy(*self.keys).agg(*agg_exprs)
        notices = notices if is_stored else checkpoint(notices)
        aggregated_df = aggregate_with_quantiles(
            notices, self.keys, "contract_value_eur", {MEDIAN_COLUMN: 0.5}, agg_exprs
        )
        return aggregated_df.select(*self.keys, *self.measures)


SPENDING_OVERVIEW = Mart(
    "mart_spending_overview",
    keys=(
        "buyer_country",
        "award_year",
        "covid_period",
        "contract_type",
        "procedure_category",
        "cpv_category_name",
    ),
    measures=(
        "total_contracts",
        "total_value_eur",
        "avg_value_eur",
        MEDIAN_COLUMN,
        "avg_offers",
        "sme_contracts",
        "non_sme_contracts",
        "framework_contracts",
    ),
    required=("buyer_country",),
)

MONTHLY_TRENDS = Mart(
    "mart_monthly_trends",
    keys=(
        "award_year",
        "award_month",
        "award_quarter",
        "covid_period",
        "buyer_country",
        "procedure_category",
        "contract_type",
    ),
    measures=(
        "total_contracts",
        "total_value_eur",
        "avg_value_eur",
        MEDIAN_COLUMN,
        "avg_offers",
        "sme_contracts",
    ),
)

PROCEDURE_TRENDS = Mart(
    "mart_procedure_trends",
    keys=(
        "award_year",
        "covid_period",
        "buyer_country",
        "procedure_type",
        "procedure_category",
    ),
    measures=(
        "total_contracts",
        "total_value_eur",
        "avg_value_eur",
        "avg_offers",
        "single_bidder_contracts",
    ),
)

# The SME rate's denominator is all contracts, including those with unknown SME status.
SME_PARTICIPATION = Mart(
    "mart_sme_participation",
    keys=(
        "buyer_country",
        "award_year",
        "covid_period",
        "cpv_category_name",
        "procedure_category",
    ),
    measures=(
        "total_contracts",
        "sme_contracts",
        "non_sme_contracts",
        "unknown_sme_contracts",
        "sme_value_eur",
        "non_sme_value_eur",
        "total_value_eur",
        "sme_rate_pct",
    ),
    required=("buyer_country",),
)

# Vendors are keyed by exact name and country; names are neither split nor normalised.
VENDOR_KEYS = ("vendor_name", "vendor_country")

# A notice's full value is attributed to the vendor on its first row.
VENDOR_CONCENTRATION = Mart(
    "mart_vendor_concentration",
    keys=(
        *VENDOR_KEYS,
        "award_year",
        "covid_period",
        "cpv_category_name",
        "procedure_category",
    ),
    measures=("total_contracts", "total_value_eur", "avg_value_eur", "is_sme"),
    required=("vendor_name",),
)

MARTS = (
    SPENDING_OVERVIEW,
    MONTHLY_TRENDS,
    PROCEDURE_TRENDS,
    SME_PARTICIPATION,
    VENDOR_CONCENTRATION,
)


def sum_measures(*names: str) -> list[Column]:
    """Return sums that roll additive mart measures up to a coarser grain, keeping their names."""
    return [F.sum(name).alias(name) for name in names]
