"""Physical plan tests for column pruning, predicate pushdown, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tenderlens.jobs import queries as jobs
from tenderlens.operators.joins import broadcast_if_small
from tenderlens.operators.ordering import with_row_number
from tenderlens.plans import queries
from tenderlens.quality import drift
from tenderlens.quality import queries as quality
from tenderlens.scratch import checkpoint, checkpoint_as_parquet
from tenderlens.session import MAX_BROADCAST_BYTES, default_settings
from tests.plans import assert_scalable_plan, physical_plan


def test_unpartitioned_window_is_detected(spark):
    numbered_df = spark.range(10).select(
        F.row_number().over(Window.orderBy(F.desc("id")))
    )
    with pytest.raises(AssertionError):
        assert_scalable_plan(numbered_df)


@pytest.mark.parametrize(
    "store", [checkpoint, checkpoint_as_parquet, broadcast_if_small]
)
def test_cartesian_product_is_detected_when_materialized(spark, at_scale, store):
    with pytest.raises(AssertionError, match="CartesianProduct"):
        store(spark.range(3).crossJoin(spark.range(3).toDF("other")))


def test_notices_are_partially_deduplicated_before_single_shuffle(spark, sample_dir):
    plan = physical_plan(queries.notices(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert re.search(
        r"hashpartitioning\(id_notice_can.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_mart_scan_prunes_columns_and_pushes_down_filter(spark, sample_dir):
    plan = physical_plan(queries.mart_procedure_trends(spark, sample_dir))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert set(re.findall(r"(\w+)#", scanned_columns)) == {
        "row_no",
        "id_notice_can",
        "cancelled",
        "year",
        "iso_country_code",
        "top_type",
        "value_euro_fin_2",
        "number_offers",
        "dt_award",
    }
    assert "PushedFilters: [Not(EqualNullSafe(cancelled,1))]" in plan


def test_cleaning_does_not_shuffle_wide_rows(spark, sample_dir):
    assert "hashpartitioning" not in physical_plan(
        queries.staged_awards(spark, sample_dir)
    )


def test_views_on_loaded_table_use_filtered_scan_without_shuffle(spark, sample_dir):
    plan = physical_plan(jobs.layered_tables(spark, sample_dir))
    assert "Exchange" not in plan
    assert re.search(r"PushedFilters: \[[^\]]*is_first_award", plan)


def test_drift_detection_splits_columns_across_scans(spark, odd_dir, monkeypatch):
    checkpointed_plans = []

    def capture_plan_and_checkpoint(df):
        checkpointed_plans.append(physical_plan(df))
        return checkpoint_as_parquet(df)

    monkeypatch.setattr(drift, "checkpoint_as_parquet", capture_plan_and_checkpoint)
    with default_settings(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        report_plan = physical_plan(quality.delivery_drift(spark, odd_dir))
    (count_plan,) = (plan for plan in checkpointed_plans if "Generate" in plan)
    scans = re.findall(r"FileScan parquet \[(.*?)\]", count_plan)
    assert scans and all(
        ("id_award" in scan) != ("value_euro" in scan) for scan in scans
    )
    assert "column_name" not in count_plan
    assert re.search(
        r"Filter .*is_sent.*\n(.*ColumnarToRow.*\n)?.*FileScan", report_plan
    )


def test_broadcast_depends_on_byte_size_not_row_count(spark):
    def get_join_plan(text_length: int) -> str:
        df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), text_length))
        return physical_plan(spark.range(100).join(broadcast_if_small(df), "id"))

    limits = {MAX_BROADCAST_BYTES: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with default_settings(spark, limits):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "BroadcastHashJoin" not in get_join_plan(1000)


def test_skew_join_is_used_when_table_is_too_large_to_broadcast(spark, at_scale):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, F.sha1(F.col("id").cast("string"))
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with default_settings(spark, skew_conf):
        joined_df = df.join(broadcast_if_small(df.groupBy("key").count()), "key")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in physical_plan(joined_df)


def test_row_number_distributes_hot_key_across_partitions(spark, at_scale):
    df = spark.range(40_000).withColumn("key", F.greatest(F.col("id"), F.lit(30_000)))
    counts_df = (
        with_row_number(df, ["key", "id"], "number")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in counts_df.collect()) < 10_000
