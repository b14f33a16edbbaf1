"""Load rows into the raw layer, verifying the target row count before logging each load."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tenderlens.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from tenderlens.operators.ranking import first_per_group
from tenderlens.quality import checks
from tenderlens.scratch import new_scratch_dir
from tenderlens.sources.load_log import LoadLog
from tenderlens.sources.parquet import count_stored, read_parquet, write_parquet
from tenderlens.sources.warehouse import Table

logger = logging.getLogger(__name__)

# Source name of the cleaned export in the load log.
CLEANED_SOURCE = "ted_can_cleaned.parquet"

# Source name prefix for deliveries in the load log, followed by the batch number.
DELIVERY_SOURCE = "batch_no="


@dataclass(frozen=True)
class LoadReport:
    load_id: int
    rows_loaded: int


def with_load_timestamp(rows: DataFrame) -> DataFrame:
    return rows.withColumn("load_timestamp", F.current_timestamp())


def replace_table(rows: DataFrame, table: Table) -> int:
    """Create or replace a table with timestamped rows and return the verified row count."""
    expected_count = count_stored(rows)
    table.replace(with_load_timestamp(rows))
    checks.require_row_count(
        table.identifier, count_stored(table.read()), expected_count
    )
    return expected_count


def append_rows(rows: DataFrame, table: Table) -> int:
    """Append rows to an existing table and return the verified number of rows appended."""
    existing_count = count_stored(table.read())
    new_count = rows.count()
    table.append(rows)
    checks.require_row_count(
        table.identifier, count_stored(table.read()), existing_count + new_count
    )
    logger.info("Appended %d rows to %s", new_count, table.identifier)
    return new_count


def append_awards(cleaned: DataFrame, table: Table) -> int:
    """Append cleaned rows to the awards table and return the verified number of rows appended.

    ``is_first_award`` is computed separately for each cleaned folder. The flag is cleared on
    incoming rows whose notice is already in the table, to avoid double counting.
    """
    join_key = ["id_notice_can"]
    is_first = F.col("is_first_award")
    incoming_keys = broadcast_if_small(cleaned.filter(is_first).select(join_key))
    matched = null_safe_join(
        table.read().filter(is_first).select(join_key), incoming_keys, join_key, "semi"
    )
    existing_keys = broadcast_if_small(
        matched.distinct().withColumn("_is_known", F.lit(True))
    )
    joined = null_safe_join(cleaned, existing_keys, join_key, "left")
    rows = joined.withColumn("is_first_award", is_first & F.col("_is_known").isNull())
    return append_rows(with_load_timestamp(rows.drop("_is_known")), table)


def load_awards(
    cleaned_folder: str, table: Table, log: LoadLog, source_name: str = CLEANED_SOURCE
) -> LoadReport:
    """Overwrite a table from a cleaned Parquet folder and log the load.

    Rerunning, even after an interruption, leaves one full copy of the rows and adds a log entry.
    """
    rows_loaded = replace_table(read_parquet(table.spark, cleaned_folder), table)
    (load_id,) = log.record(table.name, {source_name: rows_loaded})
    logger.info("Load %d put %d rows into %s", load_id, rows_loaded, table.identifier)
    return LoadReport(load_id, rows_loaded)


def check_sources(table: Table, strict: bool = False) -> list[Row]:
    """Run and log the not-null checks on a loaded table. Errors raise only if ``strict`` is set."""
    results = checks.run_checks(table.read(), checks.source_checks()).collect()
    for result in results:
        level = logging.INFO if result.status == checks.PASS else logging.WARNING
        logger.log(
            level,
            "Source test %s, %s",
            checks.format_check_result(result),
            result.status,
        )
    if strict:
        checks.enforce_checks(results)
    return results


def get_loaded_deliveries(table: Table, log: LoadLog) -> DataFrame:
    """Return batch_no, load_id and rows_loaded for each delivery load logged for a table."""
    is_delivery = F.col("source_file").startswith(DELIVERY_SOURCE)
    is_table_delivery = is_delivery & (F.col("table_name") == _logged_table_name(table))
    batch_no = F.substring_index("source_file", "=", -1).try_cast("int")
    return (
        log.read()
        .filter(is_table_delivery)
        .select(batch_no.alias("batch_no"), "load_id", "rows_loaded")
    )


def load_deliveries(updates: DataFrame, table: Table, log: LoadLog) -> list[int]:
    """Load rows not yet recorded in the load log and return their batch numbers.

    Deliveries are written, verified and logged one at a time, oldest first. If a delivery was
    written but not logged, its partition is overwritten on retry, so an interrupted run neither
    loses nor duplicates rows.

    Late-arriving rows are added to their delivery and logged separately, so a delivery's log
    entries always sum to its row count.
    """
    is_incoming_batch = F.col("batch_no").isin(list(count_rows_per_delivery(updates)))
    existing = [table.read().filter(is_incoming_batch)] if table.attach() else []
    row_keys = union_by_name(
        df.select("batch_no", "update_no") for df in [*existing, updates]
    )
    logged_counts = dict(
        get_loaded_deliveries(table, log)
        .groupBy("batch_no")
        .sum("rows_loaded")
        .collect()
    )
    expected_counts = count_rows_per_delivery(row_keys.distinct())
    pending = [
        batch_no
        for batch_no, count in expected_counts.items()
        if count > logged_counts.get(batch_no, 0)
    ]
    if existing and not pending:
        return []

    # Deduplicate on update_no, preferring the stored row to preserve its load timestamp.
    sources = enumerate([*existing, with_load_timestamp(updates)])
    rows = union_by_name(
        df.withColumn("_source", F.lit(priority)) for priority, df in sources
    )
    rows = first_per_group(
        rows.filter(F.col("batch_no").isin(pending)), ["update_no"], ["_source"]
    )
    # Stage the rows once, partitioned by batch_no, so each load scans only its own partition.
    staged = write_parquet(
        rows.drop("_source"), new_scratch_dir(table.spark, "pending"), ["batch_no"]
    )
    rows = staged.read(table.spark)
    if not existing:
        table.replace(rows.limit(0), ["batch_no"])

    for batch_no in pending:
        is_current_batch = F.col("batch_no") == batch_no
        table.replace_partitions(rows.filter(is_current_batch), ["batch_no"])
        actual_count = count_stored(table.read().filter(is_current_batch))
        checks.require_row_count(
            f"delivery {batch_no}", actual_count, expected_counts[batch_no]
        )
        new_count = actual_count - logged_counts.get(batch_no, 0)
        log.record(
            _logged_table_name(table), {f"{DELIVERY_SOURCE}{batch_no}": new_count}
        )
        logger.info(
            "Loaded %d rows of delivery %d into %s",
            new_count,
            batch_no,
            table.identifier,
        )
    return pending


def count_rows_per_delivery(rows: DataFrame) -> dict[int, int]:
    """Return the row count of each delivery, ordered by batch_no."""
    return dict(sorted(rows.groupBy("batch_no").count().collect()))


def _logged_table_name(table: Table) -> str:
    return f"{table.namespace}.{table.name}"
