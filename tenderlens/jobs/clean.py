"""Cleaning job that validates a raw export and writes the cleaned rows as Parquet."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tenderlens.operators.joins import merge_summaries
from tenderlens.plans import cleaning
from tenderlens.profiling import columns
from tenderlens.profiling.distributions import MAIN_VALUE_COLUMN
from tenderlens.quality import checks
from tenderlens.scratch import checkpoint, checkpoint_as_parquet
from tenderlens.sources.csv_export import (
    COMPLETE,
    EMPTY,
    MALFORMED,
    SHORT,
    CsvExport,
    extract_data_rows,
)
from tenderlens.sources.parquet import WriteResult, write_parquet

logger = logging.getLogger(__name__)

# Spark ignores underscore-prefixed folders, so the rules can be stored alongside the data.
CALIBRATION_FOLDER = "_calibration/rules"

_RECORD_OUTCOMES = (
    "empty_records",
    "malformed_records",
    "cancelled_records",
    "written_rows",
)


@dataclass(frozen=True)
class CleaningReport:
    """Cleaning run counts. Records are skipped or read; rows read are removed or written."""

    rows_read: int
    rows_removed: int
    output: WriteResult
    records_skipped: int = 0

    @property
    def records(self) -> int:
        return self.rows_read + self.records_skipped

    def __str__(self) -> str:
        read_summary = (
            f"skipped {self.records_skipped:,} records, read {self.rows_read:,} rows"
        )
        return f"{read_summary}, removed {self.rows_removed:,}, wrote {self.output}"


def clean_rows(
    raw_df: DataFrame, output_path: str, partition_by: Sequence[str] = ()
) -> CleaningReport:
    """Clean and write typed raw rows. ``output_path`` is left untouched if validation fails."""
    report = _validate_and_write(raw_df, output_path, partition_by)
    logger.info("Cleaning %s", report)
    return report


def _validate_and_write(
    raw_df: DataFrame, output_path: str, partition_by: Sequence[str]
) -> CleaningReport:
    checks.require_columns(raw_df.columns)
    outcomes = F.array(*(check.outcome() for check in checks.cleaning_checks())).alias(
        "outcomes"
    )
    cancellation_groups = (
        cleaning.clean_fields(raw_df)
        .groupBy(cleaning.is_cancelled().alias("is_cancelled"))
        .agg(F.count("*").alias("rows"), outcomes)
        .collect()
    )
    row_counts = {False: 0, True: 0}
    for group in cancellation_groups:
        row_counts[group.is_cancelled] = group.rows
        if not group.is_cancelled:
            checks.enforce_checks(group.outcomes)
    write_result = write_parquet(
        cleaning.clean_awards(raw_df), output_path, partition_by
    )
    checks.require_row_count(output_path, write_result.rows, row_counts[False])
    return CleaningReport(sum(row_counts.values()), row_counts[True], write_result)


def clean_export(
    spark: SparkSession,
    export_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    partition_by: Sequence[str] = (),
    in_parts: bool = False,
    extra_types: Mapping[str, DataType] | None = None,
) -> CleaningReport:
    """Clean the CSV files at ``export_path`` and write the result to ``output_path``.

    Malformed records and unparseable fields are saved to ``quarantine_path``, if given. Unknown
    columns are stored as strings unless listed in ``extra_types``. For ``in_parts`` see
    :func:`tenderlens.sources.csv_records.read_files`.
    """
    export = CsvExport.read(spark, export_path, in_parts=in_parts)
    checks.require_columns(export.header_names)
    if quarantine_path:
        quarantine_bad_records(export, quarantine_path)
    # Parse the CSV once; counts, validation and first-row detection then read a few columns each.
    records_df = checkpoint_as_parquet(
        export.parsed_records(export.column_types(extra_types))
    )
    is_skipped = F.col("_outcome").isin(EMPTY, MALFORMED)
    skipped_count, line_count = records_df.agg(
        F.count_if(is_skipped), F.sum("_lines")
    ).first()
    _validate_line_counts(export, line_count)
    report = _validate_and_write(
        extract_data_rows(records_df).drop("file_name"), output_path, partition_by
    )
    report = replace(report, records_skipped=skipped_count)
    logger.log(
        logging.WARNING if skipped_count else logging.INFO, "Cleaning %s", report
    )
    return report


def reconcile_export(
    export: CsvExport,
    output_path: str,
    quarantine_path: str,
    extra_types: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Clean an export without running quality checks, and reconcile record counts per file.

    ``data_records`` must equal the sum of empty, malformed, cancelled and written records, or
    nothing is published. Short records and first awards among the written rows are also counted.
    Rows keep their ``file_name``, and malformed records are saved in full to ``quarantine_path``.
    """
    records_df = checkpoint_as_parquet(
        export.parsed_records(export.column_types(extra_types))
    )
    outcome = F.col("_outcome")
    is_parsed = outcome.isin(COMPLETE, SHORT)
    source_counts_df = records_df.groupBy("file_name").agg(
        F.count("*").alias("data_records"),
        F.count_if(outcome == EMPTY).alias("empty_records"),
        F.count_if(outcome == MALFORMED).alias("malformed_records"),
        F.count_if(is_parsed & cleaning.is_cancelled()).alias("cancelled_records"),
        F.count_if((outcome == SHORT) & ~cleaning.is_cancelled()).alias("short_rows"),
        F.sum("_lines").alias("lines"),
    )
    source_counts_df = checkpoint(source_counts_df)
    _validate_line_counts(export, source_counts_df.agg(F.sum("lines")).first()[0])

    def reconcile_counts(df: DataFrame) -> DataFrame:
        output_counts_df = df.groupBy("file_name").agg(
            F.count("*").alias("written_rows"),
            F.count_if("is_first_award").alias("first_awards"),
        )
        report_df = merge_summaries(
            [export.file_names(), source_counts_df, output_counts_df], ["file_name"]
        ).fillna(0)
        return report_df.select(
            "file_name", "data_records", *_RECORD_OUTCOMES, "short_rows", "first_awards"
        )

    cleaned_df = cleaning.clean_awards(extract_data_rows(records_df))
    mismatched_df = reconcile_counts(cleaned_df).filter(
        F.col("data_records") != sum(map(F.col, _RECORD_OUTCOMES))
    )
    if mismatch := mismatched_df.first():
        raise checks.ValidationError(
            f"records are unaccounted for: {mismatch.asDict()}"
        )
    malformed_df = records_df.filter(outcome == MALFORMED).selectExpr(
        "row_no AS record_id", "file_name", "_malformed_text AS record_text"
    )
    logger.info("Quarantined %s", write_parquet(malformed_df, quarantine_path))
    return reconcile_counts(
        write_parquet(cleaned_df, output_path).read(records_df.sparkSession)
    )


def _validate_line_counts(export: CsvExport, actual: int | None) -> None:
    """Raise if the parsed line count differs from the initial scan's count, excluding headers."""
    expected = export.data_line_count()
    if expected is not None and expected != (actual or 0):
        raise checks.ValidationError(
            f"read {actual or 0:,} of the export's {expected:,} lines"
        )


def quarantine_bad_records(export: CsvExport, quarantine_path: str) -> WriteResult:
    """Write the export's malformed records and unparseable fields to ``quarantine_path``."""
    write_result = write_parquet(export.problems(), quarantine_path)
    logger.info("Quarantined %s", write_result)
    return write_result


@dataclass(frozen=True)
class Calibration:
    """Cleaning rules derived from an export: the value cap and the sparse columns to drop."""

    value_cap: float | None
    dropped_columns: tuple[str, ...]

    @classmethod
    def of(cls, raw_df: DataFrame) -> "Calibration":
        tiers = columns.missingness_tiers(columns.missingness(raw_df)).collect()
        sparse_cols = sorted(row.column_name for row in tiers if row.tier == "high")
        return cls(
            cleaning.positive_percentile(raw_df, MAIN_VALUE_COLUMN), tuple(sparse_cols)
        )

    def add_to(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "value_cap": F.lit(self.value_cap).cast("double"),
                "dropped_columns": F.lit(",".join(self.dropped_columns)),
            }
        )


def clean_recalibrated(raw_df: DataFrame, output_path: str) -> DataFrame:
    """Clean using rules derived from the data, and write the rows and rules to ``output_path``.

    Returns the row count, value totals and number of capped values for each publication year.
    """
    rules = Calibration.of(raw_df)
    cleaned_df = cleaning.clean_awards(raw_df, rules.value_cap, rules.dropped_columns)
    write_result = write_parquet(cleaned_df, output_path)
    rules_df = rules.add_to(raw_df.sparkSession.range(1, numPartitions=1).drop("id"))
    rules_df.write.json(f"{output_path}/{CALIBRATION_FOLDER}")
    logger.info("Cleaning by %s wrote %s", rules, write_result)

    cap = F.lit(rules.value_cap).cast("double")
    active_df = cleaning.nans_to_nulls(cleaning.filter_cancelled(raw_df))
    flagged_df = active_df.withColumn("is_cut", F.col(MAIN_VALUE_COLUMN) > cap)
    capped_df = cleaning.cap_values(flagged_df, rules.value_cap)
    yearly_summary_df = capped_df.groupBy("year").agg(
        F.count("*").alias("row_count"),
        F.count_if("is_cut").alias("values_capped"),
        F.sum(MAIN_VALUE_COLUMN).alias("total_value_eur"),
        F.sum("award_value_euro_fin_1").alias("total_award_value_eur"),
    )
    return rules.add_to(yearly_summary_df)
