"""Process incremental batches that add, correct, withdraw and restore notices.

A version consists of one notice's rows in one batch. It is withdrawn if all of those rows are
cancelled; otherwise it is represented by its first non-cancelled row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.operators.ordering import with_row_number
from tenderlens.operators.positions import with_dense_index
from tenderlens.operators.ranking import first_per_group
from tenderlens.plans import cleaning, marts, staging
from tenderlens.schema import SOURCE_COLUMNS

# The initial export is treated as the batch preceding the first incremental batch.
EXPORT_BATCH_NO = 0

VERSION_COLUMNS = ("batch_no", "update_no", "is_withdrawn")

# Columns tracked for changes in the notice history.
TRACKED_COLUMNS = (
    "award_date",
    "buyer_country",
    "procedure_type",
    "contract_value_eur",
    "vendor_name",
)


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate on ``update_no``, keeping the row from the earliest batch."""
    return first_per_group(updates, ["update_no"], ["batch_no"])


def version_precedence() -> Column:
    """Return a sort key whose minimum identifies the current row or version of a notice.

    Taking the minimum is order-independent and idempotent, so late-arriving and duplicate rows
    are handled safely.
    """
    return F.struct((-F.col("batch_no")).alias("age"), "is_withdrawn", "update_no")


def get_export_versions(notices: DataFrame) -> DataFrame:
    """Add the version columns to notices from the initial export."""
    return notices.withColumns(
        {
            "batch_no": F.lit(EXPORT_BATCH_NO),
            "update_no": F.lit(None).cast("bigint"),
            "is_withdrawn": F.lit(False),
        }
    )


def get_all_versions(updates: DataFrame) -> DataFrame:
    """Return one cleaned row per notice and batch. Rows with a null notice id are ignored."""
    return _versions(updates, ["id_notice_can", "batch_no"])


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return each notice's version with the highest batch number, regardless of arrival order."""
    return _versions(updates, ["id_notice_can"])


def _versions(updates: DataFrame, keys: list[str]) -> DataFrame:
    df = updates.filter(F.col("id_notice_can").isNotNull())
    df = df.withColumn("is_withdrawn", cleaning.is_cancelled())
    return staging.to_notices(
        first_per_group(df, keys, [version_precedence()]), *VERSION_COLUMNS
    )


def notice_history(notices: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 notice history, with rows valid over [``from_batch``, ``to_batch``).

    A batch adds a row only if a tracked column or the withdrawal status changes. Each window
    partition has at most one row per batch, regardless of how many lots a notice has.
    """
    notices_with_id = notices.filter(F.col("notice_id").isNotNull())
    versions = get_export_versions(notices_with_id).unionByName(
        get_all_versions(updates)
    )
    tracked_cols = (
        F.when(~F.col("is_withdrawn"), F.col(name)).alias(name)
        for name in TRACKED_COLUMNS
    )
    window = Window.partitionBy("notice_id").orderBy("batch_no")
    return (
        versions.select(
            "notice_id",
            "batch_no",
            F.struct("is_withdrawn", *tracked_cols).alias("state"),
        )
        .withColumn("is_repeat", F.col("state").eqNullSafe(F.lag("state").over(window)))
        .filter(~F.col("is_repeat"))
        .select(
            "notice_id",
            F.col("batch_no").alias("from_batch"),
            F.lead("batch_no").over(window).alias("to_batch"),
            "state.*",
        )
    )


def notices_as_of(history: DataFrame, batch_no: int) -> DataFrame:
    """Return a snapshot of the notices active as of a batch, for point-in-time reporting."""
    active_notices = history.filter(
        _is_valid_as_of(F.lit(batch_no)) & ~F.col("is_withdrawn")
    )
    return active_notices.select("notice_id", *TRACKED_COLUMNS)


def restated_totals(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute contract counts and spend per award year as of the export and each later batch.

    Every year that ever has a notice gets a row for every batch, including batches with no
    changes. Totals are zero while a year has no notices. The history is pre-aggregated by validity
    interval, so only those few aggregates are replicated per batch.
    """
    batch_numbers = [
        row.batch_no for row in updates.select("batch_no").distinct().collect()
    ]
    is_valid = _is_valid_as_of(F.col("as_of_batch"))
    contract_count = F.sum(F.when(is_valid, F.col("total_contracts")).otherwise(0))
    spend = F.when(contract_count == 0, 0.0).otherwise(
        F.sum(F.when(is_valid, F.col("total_value_eur")))
    )
    return (
        marts.in_scope(history.withColumn("award_year", F.year("award_date")))
        .groupBy("award_year", "from_batch", "to_batch")
        .agg(*marts.measures("total_contracts", "total_value_eur"))
        .withColumn("as_of_batch", F.explode(F.lit([EXPORT_BATCH_NO, *batch_numbers])))
        .groupBy("as_of_batch", "award_year")
        .agg(contract_count.alias("total_contracts"), spend.alias("total_value_eur"))
    )


def _is_valid_as_of(batch_no: Column) -> Column:
    is_expired = F.coalesce(F.col("to_batch") <= batch_no, F.lit(False))
    return (F.col("from_batch") <= batch_no) & ~is_expired


def union_batches(export: DataFrame, updates: DataFrame) -> DataFrame:
    """Append all batches to the export without deduplicating, and add a 0-based ``row_index``."""
    indexed_export = with_dense_index(export, "row_no", "row_index", start=0)
    indexed_export = indexed_export.withColumn("batch_no", F.lit(EXPORT_BATCH_NO))
    # Duplicates are identical, so their order is irrelevant. Breaking ties by partition id lets
    # the sort spread them across tasks.
    tagged_updates = updates.withColumn("origin", F.spark_partition_id())
    order_by = ["batch_no", "update_no", "origin"]
    indexed_updates = with_row_number(
        tagged_updates, order_by, "row_index", start=export.count()
    )
    columns = ["row_index", "batch_no", *SOURCE_COLUMNS]
    return cleaning.nans_to_nulls(
        indexed_export.select(columns).unionByName(indexed_updates.select(columns))
    )
