"""Award classification by period, value, competition level, procedure and product."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
PRE_COVID, COVID, POST_COVID = COVID_PERIODS = ("pre_covid", "covid", "post_covid")
DIRECT = "direct"


@dataclass(frozen=True)
class LabelMapping:
    """An exact-match lookup from code to label, with a default for unmapped codes and nulls.

    Available as a Column expression and as a SQL string, because persistent views require SQL.
    """

    by_code: Mapping[str, str]
    otherwise: str

    @property
    def names(self) -> list[str]:
        """The sorted distinct labels, including the default."""
        return sorted({*self.by_code.values(), self.otherwise})

    def of(self, code: Column) -> Column:
        (first_code, first_label), *remaining = self.by_code.items()
        case_expr = F.when(code == first_code, first_label)
        for other_code, label in remaining:
            case_expr = case_expr.when(code == other_code, label)
        return case_expr.otherwise(self.otherwise)

    def sql(self, column: str) -> str:
        branches = " ".join(
            f"WHEN '{code}' THEN '{label}'" for code, label in self.by_code.items()
        )
        return f"CASE {column} {branches} ELSE '{self.otherwise}' END"


# Procedure codes grouped by openness to competition.
PROCEDURE_CATEGORIES = LabelMapping(
    {
        "OPE": "open",
        "RES": "restricted",
        "NIC": "restricted",
        "NIP": "restricted",
        "NOC": DIRECT,
        "NOP": DIRECT,
        "AWP": DIRECT,
        "COD": "negotiated",
        "INP": "negotiated",
    },
    otherwise="other",
)

# Product category for each CPV division, used in the marts.
CPV_CATEGORIES = LabelMapping(
    {
        "32": "Electronics",
        "33": "Medical Equipment",
        "34": "Transport Equipment",
        "44": "Construction Materials",
        "45": "Construction",
        "48": "Software",
        "50": "Repair & Maintenance",
        "55": "Hospitality Services",
        "60": "Transport Services",
        "64": "Postal Services",
        "71": "Architectural Services",
        "72": "IT Services",
        "79": "Business Services",
        "85": "Health Services",
        "90": "Waste Services",
    },
    otherwise="Other",
)

# Longer display names for the same divisions, used in profiling reports.
CPV_DISPLAY_NAMES = LabelMapping(
    {
        "32": "Radio & TV equipment",
        "33": "Medical equipment",
        "34": "Transport equipment",
        "44": "Construction structures",
        "45": "Construction works",
        "48": "Software packages",
        "50": "Repair & maintenance",
        "55": "Hotel & restaurant services",
        "60": "Transport services",
        "64": "Postal services",
        "71": "Architectural services",
        "72": "IT services",
        "79": "Business services",
        "85": "Health services",
        "90": "Sewage & waste services",
    },
    otherwise="Other",
)


def cpv_division(cpv: Column, pad: bool = False) -> Column:
    """Return the first two characters of an integer CPV code (at most 109 distinct values).

    Integer storage drops leading zeros, so 03300000 maps to division '33'. Published figures
    depend on this behaviour; set ``pad`` to restore the leading zero first.
    """
    cpv_str = cpv.cast("string")
    return F.substring(F.lpad(cpv_str, 8, "0") if pad else cpv_str, 1, 2)


def cpv_display_label(division: Column) -> Column:
    """A division with its display name, such as '72 — IT services'."""
    return F.concat(division, F.lit(" — "), CPV_DISPLAY_NAMES.of(division))


def covid_period(publication_year: Column) -> Column:
    """Bucket publication years into the two-year periods before, during and after COVID."""
    return (
        F.when(publication_year.between(2018, 2019), PRE_COVID)
        .when(publication_year.between(2020, 2021), COVID)
        .when(publication_year.between(2022, 2023), POST_COVID)
        .otherwise(UNKNOWN)
    )


def value_band(value_eur: Column) -> Column:
    """Bucket a cleaned contract value into a size band."""
    return (
        F.when(value_eur < 50_000, "low")
        .when(value_eur < 500_000, "mid")
        .when(value_eur < 5_000_000, "high")
        .when(value_eur.isNotNull(), "very_high")
        .otherwise(UNKNOWN)
    )


def competition_level(offers: Column) -> Column:
    """Classify a lot by its number of offers. Zero offers counts as 'low'."""
    return (
        F.when(offers.isNull() | F.isnan(offers), UNKNOWN)
        .when(offers == 1, "single_bidder")
        .when(offers <= 5, "low")
        .when(offers <= 10, "medium")
        .otherwise("high")
    )
