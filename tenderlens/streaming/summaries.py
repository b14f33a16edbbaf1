"""Streaming jobs that maintain summary tables regardless of batching, ordering or duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tenderlens.functions.dates import parse_short_date, utc_day
from tenderlens.functions.numbers import capped_value, nan_to_null
from tenderlens.jobs.merge import NoticeTable
from tenderlens.plans import cleaning
from tenderlens.plans.marts import in_scope, sum_measures
from tenderlens.plans.staging import ENRICHED_NOTICES
from tenderlens.schema import (
    AWARD_ROWS_SCHEMA,
    AWARD_UPDATES_SCHEMA,
    STUDY_YEARS,
    VALUE_CAP_EUR,
)
from tenderlens.sources.keyed_table import KeyedTable
from tenderlens.streaming.runner import (
    RETAINED_COMMITS,
    StreamJob,
    deduplicate_stream,
    upsert_into,
)


class FirstAwardsStream(StreamJob):
    """Maintain one row per notice from a streamed export, using the lowest row_no seen so far.

    Map-side aggregation limits state updates to one per task, even for the largest notice.
    """

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.table_folder, ["notice_id"], self.partitions)

    def writer(self) -> DataStreamWriter:
        payload = F.struct(
            "dt_award", "iso_country_code", "top_type", "value_euro_fin_2", "win_name"
        )
        first_value = F.col("first.value_euro_fin_2")
        notices = (
            cleaning.filter_cancelled(self.arrivals(AWARD_ROWS_SCHEMA))
            .groupBy(F.col("id_notice_can").alias("notice_id"))
            .agg(
                F.min("row_no").alias("first_row_no"),
                F.count("*").alias("award_count"),
                F.min_by(payload, "row_no").alias("first"),
            )
            .withColumns(
                {
                    "award_date": parse_short_date(F.col("first.dt_award")),
                    "buyer_country": F.col("first.iso_country_code"),
                    "procedure_type": F.col("first.top_type"),
                    "contract_value_eur": capped_value(first_value, VALUE_CAP_EUR),
                    "vendor_name": F.col("first.win_name"),
                }
            )
            .drop("first")
        )
        return notices.writeStream.outputMode("update").foreachBatch(
            upsert_into(self._table)
        )

    def result(self) -> DataFrame:
        return self._table.read()


class FeedMonitorStream(StreamJob):
    """Track the delivery feed's row counts and source test violations per UTC day.

    There is no watermark, so late rows always count towards the day they were received.
    """

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.table_folder, ["received_day"])

    def writer(self) -> DataStreamWriter:
        updates = self.arrivals(AWARD_UPDATES_SCHEMA)
        day = utc_day(F.col("received_at")).alias("received_day")
        metric_cols = (
            condition.alias(name) for name, condition in _feed_metrics().items()
        )
        delivered = updates.select(day, F.lit(True).alias("delivered_rows"))
        deduplicated = deduplicate_stream(
            updates.select("update_no", day, *metric_cols)
        )
        flags = delivered.unionByName(deduplicated, allowMissingColumns=True)
        counts = flags.groupBy("received_day").agg(
            *(
                F.count_if(name).alias(name)
                for name in ("delivered_rows", *_feed_metrics())
            )
        )
        return counts.writeStream.outputMode("update").foreachBatch(
            upsert_into(self._table)
        )

    def result(self) -> DataFrame:
        return self._table.read()


def _feed_metrics() -> dict[str, Column]:
    """Return the conditions counted over deduplicated rows, keyed by metric name."""
    is_active = ~cleaning.is_cancelled()
    has_null_key = (
        F.isnull("id_notice_can") | F.isnull("year") | F.isnull("iso_country_code")
    )
    value = nan_to_null(F.col("value_euro_fin_2"))
    return {
        "distinct_rows": F.lit(True),
        "cancelled_rows": ~is_active,
        "null_key_rows": is_active & has_null_key,
        "null_procedure_rows": is_active & F.isnull("top_type"),
        "bad_year_rows": is_active & ~F.col("year").isin(*STUDY_YEARS),
        "bad_value_rows": is_active & ((value <= 0) | (value > VALUE_CAP_EUR)),
    }


class MonthlyTrendsStream(StreamJob):
    """Maintain monthly contract counts and spend, retracting corrected and withdrawn notices.

    A streaming aggregate cannot retract rows, so each micro-batch is merged into a notice table
    and the resulting deltas are applied to the totals. Both steps are idempotent: the merge through
    its precedence rules, and the totals because they reuse the notice table's commit number.
    """

    GROUP = ("award_year", "award_month", "procedure_category")

    @property
    def _notices(self) -> NoticeTable:
        return NoticeTable(self.spark, f"{self.folder}/notices", self.partitions)

    @property
    def _totals(self) -> KeyedTable:
        return KeyedTable(self.spark, self.table_folder, self.GROUP)

    def writer(self) -> DataStreamWriter:
        return self.arrivals(AWARD_UPDATES_SCHEMA).writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        spend = F.when(
            F.col("valued_contracts") > 0, F.col("exact_value_eur").cast("double")
        )
        return (
            self._totals.read()
            .filter(F.col("total_contracts") > 0)
            .select(
                *self.GROUP,
                "total_contracts",
                spend.alias("total_value_eur"),
                "sme_contracts",
                "single_bidder_contracts",
            )
        )

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        self._notices.merge(updates)
        target_commit = self._notices.last_commit()
        applied_commit = self._totals.last_commit()
        if applied_commit is None:
            notices = ENRICHED_NOTICES.apply(self._notices.read(target_commit))
            self._totals.upsert(
                self._tally(notices.withColumn("sign", F.lit(1))), target_commit
            )
        elif applied_commit < target_commit:
            deltas = self._tally(self._notices.changes(applied_commit, target_commit))
            measures = [name for name in deltas.columns if name not in self.GROUP]
            totals = (
                self._totals.read()
                .unionByName(deltas)
                .groupBy(*self.GROUP)
                .agg(*sum_measures(*measures))
            )
            self._totals.upsert(totals, target_commit)
            self._notices.expire(target_commit)
            self._totals.expire(target_commit - RETAINED_COMMITS)

    def _tally(self, signed_notices: DataFrame) -> DataFrame:
        """Aggregate signed notices per group, using decimals so that retractions cancel exactly."""
        sign = F.col("sign")
        value = F.col("contract_value_eur")

        def signed_count(condition: Column) -> Column:
            return F.sum(F.when(condition, sign).otherwise(0))

        groups = in_scope(signed_notices).groupBy(*self.GROUP)
        return groups.agg(
            F.sum(sign).alias("total_contracts"),
            signed_count(value.isNotNull()).alias("valued_contracts"),
            F.sum((sign * value).cast("decimal(38,16)")).alias("exact_value_eur"),
            signed_count(F.col("is_sme_bool")).alias("sme_contracts"),
            signed_count(F.col("number_of_offers") == 1).alias(
                "single_bidder_contracts"
            ),
        )
