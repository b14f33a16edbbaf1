"""Vendor entity and network queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.plans.queries import enriched_notices
from tenderlens.scratch import checkpoint
from tenderlens.sources import datasets
from tenderlens.vendors import entities, networks, winners


def award_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per award and winning firm, with the firm's share of the award value."""
    return winners.award_winners(datasets.award_rows(spark, data_dir))


def _winner_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return winners.winner_totals(datasets.award_rows(spark, data_dir))


def vendor_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of vendor names in the same country that are one edit apart."""
    return entities.find_name_matches(_winner_totals(spark, data_dir))


def vendor_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve vendor name spellings to firms."""
    return entities.resolve_entities(_winner_totals(spark, data_dir))


def resolved_top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 firms after splitting consortia and resolving entities."""
    members = checkpoint(_winner_totals(spark, data_dir))
    return entities.top_firms(members, checkpoint(entities.resolve_entities(members)))


def consortium_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of firms linked by joint awards."""
    return networks.consortium_groups(datasets.award_rows(spark, data_dir))


def buyer_vendor_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank centrality of each buyer and vendor in the contract award graph."""
    return networks.buyer_vendor_rank(enriched_notices(spark, data_dir))
