"""Data quality checks that report violations and fail a job on errors.

A report has one row per check: check_name, column_name, severity, violations and status.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tenderlens.schema import REQUIRED_COLUMNS, SOURCE_COLUMNS, STUDY_YEARS

ERROR, WARN = "error", "warn"
PASS, FAIL = "pass", "fail"


class ValidationError(Exception):
    """Raised when data fails a check that must pass for the job to continue."""


@dataclass(frozen=True)
class Check:
    """A column-level check. ``violations`` is an aggregate expression that counts failures."""

    name: str
    column: str
    violations: Column
    severity: str = ERROR

    def outcome(self) -> Column:
        violation_status = FAIL if self.severity == ERROR else WARN
        return F.struct(
            F.lit(self.name).alias("check_name"),
            F.lit(self.column).alias("column_name"),
            F.lit(self.severity).alias("severity"),
            self.violations.alias("violations"),
            F.when(self.violations == 0, PASS)
            .otherwise(violation_status)
            .alias("status"),
        )


def not_null(column: str, severity: str = ERROR) -> Check:
    return Check("not_null", column, F.count_if(F.col(column).isNull()), severity)


def year_range(column: str = "year", years: range = STUDY_YEARS) -> Check:
    """Check that every non-null year falls within ``years``."""
    return Check(
        "year_range", column, F.count_if(~F.col(column).between(years[0], years[-1]))
    )


def non_negative(column: str = "value_euro_fin_2") -> Check:
    return Check("non_negative", column, F.count_if(F.col(column) < 0))


def row_count(expected: int) -> Check:
    """Check for exactly ``expected`` rows. Each extra or missing row counts as a violation."""
    return Check("row_count", "*", F.abs(F.count("*") - expected))


def cleaning_checks() -> list[Check]:
    """Return the checks that cleaned rows must pass before they are published."""
    return [year_range(), non_negative()]


def source_checks() -> list[Check]:
    """Return the checks for the loaded table. Some notices lack a procedure, so that only warns."""
    key_checks = [
        not_null(column) for column in ("id_notice_can", "year", "iso_country_code")
    ]
    return [*key_checks, not_null("top_type", WARN)]


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate all checks in a single pass over ``df`` and return the report."""
    results = F.array(*(check.outcome() for check in checks))
    return df.agg(results.alias("outcomes")).select(F.inline("outcomes"))


def format_check_result(result: Row) -> str:
    return (
        f"{result.check_name}({result.column_name}): {result.violations:,} violations"
    )


def enforce_checks(report: Iterable[Row]) -> None:
    """Raise ``ValidationError`` if any check with severity 'error' failed. Warnings never raise."""
    failures = [
        format_check_result(result) for result in report if result.status == FAIL
    ]
    if failures:
        raise ValidationError("; ".join(failures))


def require_columns(
    columns: Iterable[str], required: Sequence[str] = REQUIRED_COLUMNS
) -> None:
    """Raise ``ValidationError`` if a required column is missing from the lowercased ``columns``."""
    names = {name.lower() for name in columns}
    missing = [name for name in required if name not in names]
    if missing:
        raise ValidationError(f"required columns are absent: {', '.join(missing)}")


def require_row_count(target_name: str, actual: int, expected: int) -> None:
    """Raise ``ValidationError`` if the stored row count differs from the expected count."""
    if actual != expected:
        raise ValidationError(
            f"{target_name} holds {actual:,} rows instead of {expected:,}"
        )


def check_headers(headers: DataFrame) -> DataFrame:
    """Validate each file's header against the required columns and the source schema."""
    known = F.lit(list(SOURCE_COLUMNS))
    missing = F.array_except(F.lit(list(REQUIRED_COLUMNS)), "names")
    unknown = F.filter("names", lambda name: ~F.array_contains(known, name))
    return headers.select(
        "file_name",
        F.size("names").alias("column_count"),
        F.array_join(missing, ",").alias("missing_required"),
        F.size(F.array_except(known, "names")).alias("absent_columns"),
        F.size(unknown).alias("unknown_columns"),
        F.when(F.size(missing) == 0, PASS).otherwise(FAIL).alias("status"),
    )
