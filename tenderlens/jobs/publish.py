"""Jobs that publish reports, each to a Parquet folder named after the report."""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from tenderlens.jobs.build import read_report
from tenderlens.jobs.parallel import run_in_parallel
from tenderlens.plans.reports import REPORTS
from tenderlens.profiling import columns, distributions
from tenderlens.sources.parquet import read_parquet
from tenderlens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PROFILES = {
    "schema_profile": columns.schema_profile,
    "numeric_profile": columns.numeric_profile,
    "categorical_profile": columns.categorical_profile,
    "sample_values": columns.sample_values,
    "column_cardinality": columns.column_cardinality,
    "value_counts": columns.value_counts,
    "duplication_profile": columns.duplication_profile,
}

DISTRIBUTIONS = {
    "notices_by_year": distributions.notices_by_year,
    "procedure_mix": distributions.procedure_mix,
    "value_distribution": distributions.value_distribution,
    "value_by_year": distributions.value_by_year,
    "top_countries": distributions.top_countries,
    "top_cpv_divisions": distributions.top_cpv_divisions,
}


def profile_export(raw: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Publish the column profiles of a raw export."""
    return _write_reports(
        raw.sparkSession, folder, PROFILES, lambda name: PROFILES[name](raw)
    )


def analyse_missingness(raw: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Publish the missing-value rate and tier of each column in a raw export."""
    tiers = columns.missingness_tiers(columns.missingness(raw))
    return {"missingness": _write_report(tiers, folder, "missingness")}


def explore_export(raw: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Publish the distribution reports for a raw export."""
    reports = _write_reports(
        raw.sparkSession, folder, DISTRIBUTIONS, lambda name: DISTRIBUTIONS[name](raw)
    )
    pivot = distributions.procedure_pivot(reports["procedure_mix"])
    return reports | {
        "procedure_pivot": _write_report(pivot, folder, "procedure_pivot")
    }


def publish_reports(warehouse: Warehouse, folder: str) -> dict[str, DataFrame]:
    """Publish the standard reports from the stored marts."""
    return _write_reports(
        warehouse.spark, folder, REPORTS, lambda name: read_report(warehouse, name)
    )


def _write_reports(
    spark: SparkSession,
    folder: str,
    names: Collection[str],
    build: Callable[[str], DataFrame],
) -> dict[str, DataFrame]:
    reports = run_in_parallel(
        spark, lambda name: _write_report(build(name), folder, name), names
    )
    return dict(zip(names, reports, strict=True))


def _write_report(report: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a report to Parquet and read it back."""
    path = f"{folder}/{name}"
    report.write.parquet(path, "overwrite")
    logger.info("Delivered %s", path)
    return read_parquet(report.sparkSession, path, report.schema)
