"""Quality gate that publishes or quarantines each delivery as a whole."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens import folders
from tenderlens.operators.joins import merge_summaries, union_by_name
from tenderlens.plans import cleaning
from tenderlens.plans.deliveries import deduplicate_updates
from tenderlens.quality import checks
from tenderlens.scratch import checkpoint, checkpoint_as_parquet
from tenderlens.sources.parquet import (
    truncate_partitions,
    read_parquet,
    replace_partitions,
)

logger = logging.getLogger(__name__)

# Null counts reported for each delivery. These are informational and never fail the gate.
_NULL_COUNT_COLUMNS = {
    "null_ids": "id_notice_can",
    "null_years": "year",
    "null_countries": "iso_country_code",
    "null_procedures": "top_type",
}


def apply_quality_gate(
    updates: DataFrame,
    cleaned_folder: str,
    quarantine_folder: str,
    replace: bool = False,
) -> DataFrame:
    """Clean each delivery and write it to the cleaned or quarantine folder, partitioned by batch_no.

    If a delivery is already stored, incoming rows are upserted on update_no and the whole delivery
    is revalidated. With ``replace``, the stored rows are discarded instead. Returns each delivery's
    validation results and its row counts in both folders after the write.
    """
    checks.require_columns(updates.columns)
    spark = updates.sparkSession
    destinations = {checks.PASS: cleaned_folder, checks.FAIL: quarantine_folder}
    batch_numbers = checkpoint(updates.select("batch_no").distinct())
    # Safe to collect: one value per delivery, regardless of its row count.
    incoming_batches = {row.batch_no for row in batch_numbers.collect()}
    filtered = cleaning.drop_sparse_columns(cleaning.filter_cancelled(updates))
    rows = cleaning.clean_fields(deduplicate_updates(filtered))
    schema = rows.schema

    def read_stored_rows(folder: str) -> DataFrame:
        return read_parquet(spark, folder, schema).filter(
            F.col("batch_no").isin(incoming_batches)
        )

    populated_folders = [
        f for f in destinations.values() if folders.find(spark, f, "batch_no=*")
    ]
    if populated_folders and not replace:
        # An interrupted run may have left a delivery in both folders.
        existing = deduplicate_updates(
            union_by_name(map(read_stored_rows, populated_folders))
        )
        incoming_keys = updates.select("update_no").distinct()
        rows = rows.unionByName(existing.join(incoming_keys, "update_no", "anti"))
    rows = checkpoint_as_parquet(rows)
    results = checkpoint(validate_deliveries(rows, batch_numbers))
    non_empty_batches = (
        results.filter("row_count > 0").select("batch_no", "status").collect()
    )

    batches_by_folder = {
        folder: {row.batch_no for row in non_empty_batches if row.status == status}
        for status, folder in destinations.items()
    }
    for folder, batches in batches_by_folder.items():
        replace_partitions(
            rows.filter(F.col("batch_no").isin(batches)), folder, ["batch_no"]
        )
    # To avoid data loss, truncate a delivery's old partition only after writing the new one.
    for folder, batches in batches_by_folder.items():
        truncate_partitions(rows, folder, ["batch_no"], zip(incoming_batches - batches))

    counts = (
        read_stored_rows(folder).groupBy("batch_no").agg(F.count("*").alias(name))
        for folder, name in zip(
            destinations.values(), ("published_rows", "quarantined_rows")
        )
    )
    logger.info("Deliveries went to %s", batches_by_folder)
    return merge_summaries([results, *counts], ["batch_no"]).fillna(0)


def validate_deliveries(cleaned: DataFrame, batch_numbers: DataFrame) -> DataFrame:
    """Return the violation counts and status of each delivery. Empty deliveries pass."""
    blocking_violations = sum(check.violations for check in checks.cleaning_checks())
    metrics = cleaned.groupBy("batch_no").agg(
        F.count("*").alias("row_count"),
        checks.year_range().violations.alias("year_violations"),
        *(
            F.count_if(F.isnull(column)).alias(name)
            for name, column in _NULL_COUNT_COLUMNS.items()
        ),
        F.when(blocking_violations > 0, checks.FAIL).alias("status"),
    )
    return (
        merge_summaries([batch_numbers, metrics], ["batch_no"])
        .fillna(0)
        .fillna(checks.PASS)
    )
