"""Append-only streams that deduplicate rows no matter how late the duplicates arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tenderlens.functions.categories import cpv_division
from tenderlens.functions.numbers import is_positive
from tenderlens.operators.quantiles import exact_quantiles
from tenderlens.plans import cleaning
from tenderlens.plans.deliveries import deduplicate_updates
from tenderlens.schema import AWARD_UPDATES_SCHEMA
from tenderlens.scratch import checkpoint
from tenderlens.sources.keyed_table import KeyedTable
from tenderlens.sources.parquet import read_parquet, write_parquet
from tenderlens.streaming.runner import StreamJob, deduplicate_stream

LOT_VALUE_COLUMN = "award_value_euro_fin_1"


class CleanAwardsStream(StreamJob):
    """Cleans award rows as they arrive. Versions of a notice are not merged.

    Each micro-batch writes its new rows to its own partition, then commits their ``update_no``
    values to a deduplication table. A batch interrupted before that commit is rewritten on retry.
    """

    def writer(self) -> DataStreamWriter:
        return self.arrivals(AWARD_UPDATES_SCHEMA).writeStream.foreachBatch(
            self._append
        )

    def result(self) -> DataFrame:
        return read_parquet(self.spark, self.table_folder).drop("micro_batch")

    def _append(self, updates_df: DataFrame, batch_id: int) -> None:
        dedup_table = KeyedTable(
            self.spark, f"{self.folder}/seen", ["update_no"], self.partitions
        )
        last_commit = dedup_table.last_commit()
        if last_commit is not None and last_commit >= batch_id:
            return
        active_df = cleaning.drop_sparse_columns(
            cleaning.filter_cancelled(updates_df)
        ).drop("received_at")
        new_df = deduplicate_updates(active_df)
        if last_commit is not None:
            new_df = new_df.join(
                dedup_table.look_up(active_df.select("update_no").distinct()),
                "update_no",
                "anti",
            )
        partition_path = f"{self.table_folder}/micro_batch={batch_id}"
        write_result = write_parquet(cleaning.clean_fields(new_df), partition_path)
        dedup_table.upsert(write_result.read(self.spark).select("update_no"), batch_id)
        dedup_table.expire(batch_id)


@dataclass(frozen=True, kw_only=True)
class ValueAlertStream(StreamJob):
    """Emits an alert for each incoming lot whose value exceeds its CPV division's threshold."""

    thresholds: DataFrame

    def writer(self) -> DataStreamWriter:
        # Broadcast the thresholds, as there are at most 109 divisions. Filter before deduplicating
        # so that the state store holds only alerts.
        alerts_df = deduplicate_stream(
            _filter_valid_lots(self.arrivals(AWARD_UPDATES_SCHEMA))
            .join(F.broadcast(self.thresholds), "cpv_division")
            .filter(F.col(LOT_VALUE_COLUMN) > F.col("threshold_eur"))
            .select(
                "update_no",
                "id_notice_can",
                "cpv_division",
                LOT_VALUE_COLUMN,
                "threshold_eur",
            )
        )
        return alerts_df.writeStream.format("parquet").option("path", self.table_folder)

    def result(self) -> DataFrame:
        return read_parquet(self.spark, self.table_folder)


def compute_alert_thresholds(
    history_df: DataFrame, quantile: float = 0.99
) -> DataFrame:
    """Compute the exact quantile of uncapped lot values per CPV division from a raw export."""
    lots_df = _filter_valid_lots(history_df)
    thresholds_df = exact_quantiles(
        lots_df, ["cpv_division"], LOT_VALUE_COLUMN, {"threshold_eur": quantile}
    )
    return checkpoint(thresholds_df)


def _filter_valid_lots(df: DataFrame) -> DataFrame:
    return (
        cleaning.filter_cancelled(df)
        .filter(F.col("cpv").isNotNull() & is_positive(F.col(LOT_VALUE_COLUMN)))
        .withColumn("cpv_division", cpv_division(F.col("cpv")))
    )
