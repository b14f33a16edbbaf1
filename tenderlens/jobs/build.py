"""Modelling job that builds staging views and mart tables from the loaded awards."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.jobs.parallel import run_in_parallel
from tenderlens.operators.joins import union_by_name
from tenderlens.plans.marts import MARTS, Mart, sum_measures
from tenderlens.plans.reports import REPORTS
from tenderlens.plans.staging import ENRICHED_NOTICES, STAGING_MODELS
from tenderlens.sources.warehouse import AWARDS_TABLE, Warehouse

logger = logging.getLogger(__name__)


def create_views(warehouse: Warehouse, source: str = AWARDS_TABLE) -> None:
    """Create the chain of staging views, starting from a raw-layer table."""
    table = warehouse.raw_table(source)
    table.attach()
    upstream = table.identifier
    for model in STAGING_MODELS:
        upstream = warehouse.create_view(model.name, model.sql(upstream))


def build_marts(warehouse: Warehouse, source: str = AWARDS_TABLE) -> None:
    """Create the staging views and materialise the five marts, overwriting existing ones."""
    create_views(warehouse, source)
    enriched_df = warehouse.read_view(ENRICHED_NOTICES.name)
    tables = {mart: warehouse.mart_table(mart.name) for mart in MARTS}

    def write_mart(mart: Mart) -> None:
        tables[mart].replace(mart.build(enriched_df, is_stored=True))
        logger.info("Stored %s", tables[mart].identifier)

    run_in_parallel(warehouse.spark, write_mart, MARTS)


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Return the row count, contract count and total value of each warehouse view and mart."""

    def get_metrics(
        name: str, layer: str, stored_as: str, df: DataFrame, *exprs: str
    ) -> DataFrame:
        # Add a zero-count row so that empty models still appear in the result.
        zero_df = warehouse.spark.range(1, numPartitions=1).selectExpr(
            "0L", "0L", "double(NULL)"
        )
        metrics_df = df.selectExpr("1L", *exprs).union(zero_df).toDF(*metric_cols)
        return metrics_df.withColumns(
            dict(zip(group_cols, map(F.lit, (name, layer, stored_as))))
        )

    group_cols = ("model", "layer", "stored_as")
    metric_cols = ("row_count", "total_contracts", "total_value_eur")
    notice_exprs = ("bigint(notice_id IS NOT NULL)", "contract_value_eur")
    view_dfs = [
        get_metrics(
            model.name,
            "STAGING",
            "view",
            warehouse.read_view(model.name),
            *notice_exprs
        )
        for model in STAGING_MODELS
    ]
    mart_dfs = [
        get_metrics(
            mart.name,
            "MARTS",
            "table",
            warehouse.mart_table(mart.name).read(),
            *metric_cols[1:]
        )
        for mart in MARTS
    ]
    names = [model.name for model in (*STAGING_MODELS, *MARTS)]
    summary_df = (
        union_by_name([*view_dfs, *mart_dfs])
        .groupBy(*group_cols)
        .agg(*sum_measures(*metric_cols))
    )
    return summary_df.orderBy(F.array_position(F.lit(names), F.col("model"))).limit(
        len(names)
    )


def read_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Build a predefined report from its mart table."""
    build_report, mart = REPORTS[name]
    return build_report(warehouse.mart_table(mart.name).read())
