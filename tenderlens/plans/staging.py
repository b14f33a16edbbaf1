"""The three staging models between the cleaned awards and the marts.

They are written as SQL expressions, so that one definition serves both as a DataFrame
transformation and as the query of a persistent view.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tenderlens.functions.categories import CPV_CATEGORIES, PROCEDURE_CATEGORIES
from tenderlens.plans import cleaning


@dataclass(frozen=True)
class StagingModel:
    """A filter and projection applied to the upstream model."""

    name: str
    columns: tuple[str, ...]
    condition: str = "true"

    def apply(self, upstream: DataFrame) -> DataFrame:
        return upstream.filter(self.condition).selectExpr(*self.columns)

    def sql(self, upstream: str) -> str:
        return (
            f"SELECT {', '.join(self.columns)} FROM {upstream} WHERE {self.condition}"
        )


# One row per lot or award, with columns renamed for analysis.
STAGED_AWARDS = StagingModel(
    "staged_awards",
    columns=(
        "id_notice_can AS notice_id",
        "ted_notice_url AS notice_url",
        "id_award AS award_id",
        "id_lot_awarded AS lot_id",
        "year AS pub_year",
        "dt_dispatch AS dispatch_date",
        "dt_award AS award_date",
        "award_year",
        "award_quarter",
        "award_month",
        "iso_country_code AS buyer_country",
        "cae_name AS buyer_name",
        "cae_type AS buyer_type",
        "cae_town AS buyer_town",
        "type_of_contract AS contract_type",
        "top_type AS procedure_type",
        "cpv AS cpv_code",
        "cpv_division",
        "value_euro_fin_2 AS contract_value_eur",
        "award_value_euro_fin_1 AS award_value_eur",
        "win_name AS vendor_name",
        "win_country_code AS vendor_country",
        "win_town AS vendor_town",
        "is_sme",
        "is_framework",
        "b_eu_funds AS is_eu_funded",
        "cancelled AS is_cancelled",
        "is_first_award",
        "number_offers AS number_of_offers",
        "competition_level",
        "covid_period",
        "value_band",
        "crit_code AS award_criteria",
    ),
    condition="cancelled IS DISTINCT FROM 1",
)

# One row per notice. The export repeats a notice's value on every lot, so sums need this grain.
NOTICES = StagingModel(
    "notices",
    columns=(
        "notice_id",
        "notice_url",
        "pub_year",
        "dispatch_date",
        "award_date",
        "award_year",
        "award_quarter",
        "award_month",
        "buyer_country",
        "buyer_name",
        "buyer_type",
        "buyer_town",
        "contract_type",
        "procedure_type",
        "cpv_code",
        "cpv_division",
        "contract_value_eur",
        "is_sme",
        "is_framework",
        "is_eu_funded",
        "competition_level",
        "number_of_offers",
        "covid_period",
        "value_band",
        "award_criteria",
        "vendor_name",
        "vendor_country",
    ),
    condition="is_first_award",
)

# Notices enriched with the categories that the marts use as grouping keys.
ENRICHED_NOTICES = StagingModel(
    "enriched_notices",
    columns=(
        "*",
        "value_band AS value_band_derived",
        f"{PROCEDURE_CATEGORIES.sql('procedure_type')} AS procedure_category",
        "is_sme AS is_sme_bool",
        "is_framework AS is_framework_bool",
        f"{CPV_CATEGORIES.sql('cpv_division')} AS cpv_category_name",
    ),
)

STAGING_MODELS = (STAGED_AWARDS, NOTICES, ENRICHED_NOTICES)


def stage_rows(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Apply row-level cleaning and rename columns, preserving ``passthrough_cols``.

    The first-award flag is omitted, as it is the only column that depends on other rows.
    """
    columns = (column for column in STAGED_AWARDS.columns if column != "is_first_award")
    return cleaning.clean_fields(raw).selectExpr(*columns, *passthrough_cols)


def to_notices(deduplicated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert deduplicated raw rows to the notice schema, preserving ``passthrough_cols``."""
    return stage_rows(deduplicated, *passthrough_cols).select(
        *NOTICES.columns, *passthrough_cols
    )


def notices(raw: DataFrame) -> DataFrame:
    """Build notices from a raw export. Only each notice's first row is shuffled and cleaned."""
    return to_notices(cleaning.first_awards(raw))


def enriched_notices(raw: DataFrame) -> DataFrame:
    """Build enriched notices from a raw export."""
    return ENRICHED_NOTICES.apply(notices(raw))
