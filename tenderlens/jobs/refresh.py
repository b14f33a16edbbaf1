"""End-to-end full refresh, from the CSV export to the reports."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tenderlens.jobs import build, clean, load, publish
from tenderlens.operators.joins import union_by_name
from tenderlens.sources.load_log import LoadLog
from tenderlens.sources.warehouse import Warehouse

# Key columns and main percentage column of each report.
_DIGEST_COLUMNS = {
    "spend_by_country": ("buyer_country", None, "pct_of_total_spend"),
    "sme_rate_by_year": ("award_year", "covid_period", "sme_rate_pct"),
    "procedure_share_by_year": ("award_year", "procedure_category", "pct_of_year"),
    "top_vendors": ("vendor_name", "vendor_country", "pct_of_total_spend"),
}


@dataclass(frozen=True)
class RefreshResult:
    cleaning: clean.CleaningReport
    load: load.LoadReport
    source_tests: list[Row]
    reports: Mapping[str, DataFrame]

    def digest(self) -> DataFrame:
        """Union all reports into a common schema for comparing refresh runs."""
        return union_by_name(
            self.reports[name].select(
                F.lit(name).alias("report"),
                F.col(first_key).cast("string").alias("key_1"),
                (F.col(second_key) if second_key else F.lit(None))
                .cast("string")
                .alias("key_2"),
                "total_contracts",
                F.col(pct_column).alias("pct"),
            )
            for name, (first_key, second_key, pct_column) in _DIGEST_COLUMNS.items()
        )


def full_refresh(
    export_path: str,
    output_folder: str,
    warehouse: Warehouse,
    strict: bool = False,
    in_parts: bool = False,
    quarantine: str | None = None,
    extra_types: Mapping[str, DataType] | None = None,
) -> RefreshResult:
    """Clean, load and test the export, then build the marts and publish the reports.

    The cleaned rows and reports are written under ``output_folder``. A failed validation or row
    count check aborts the run; the not-null checks do so only if ``strict`` is set. Every stage
    overwrites its own output, so an interrupted run is safe to retry. The last three arguments are
    passed to :func:`tenderlens.jobs.clean.clean_export`.
    """
    cleaned_folder = f"{output_folder}/{load.CLEANED_SOURCE}"
    cleaning_report = clean.clean_export(
        warehouse.spark,
        export_path,
        cleaned_folder,
        quarantine,
        (),
        in_parts,
        extra_types,
    )
    table = warehouse.raw_table()
    load_report = load.load_awards(cleaned_folder, table, LoadLog.of(warehouse))
    source_tests = load.check_sources(table, strict)
    build.build_marts(warehouse)
    reports = publish.publish_reports(warehouse, f"{output_folder}/reports")
    return RefreshResult(cleaning_report, load_report, source_tests, reports)
