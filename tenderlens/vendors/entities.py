"""Entity resolution for vendors, since unmerged name variants understate spend concentration.

``winners`` always refers to the output of :func:`tenderlens.vendors.winners.winner_totals`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.graphs import connected_components
from tenderlens.operators.joins import broadcast_if_small, merge_summaries
from tenderlens.operators.ranking import share_of_total
from tenderlens.operators.similarity import find_one_edit_pairs
from tenderlens.scratch import checkpoint
from tenderlens.vendors.winners import SPELLING_KEYS

FIRM_KEYS = ("member_country", "entity_key")

# Shorter names that are one edit apart are too often different firms.
MIN_MATCH_LENGTH = 8


def find_name_matches(winners: DataFrame) -> DataFrame:
    """Return pairs of names in the same country that are one edit apart, with their row counts."""
    spellings = checkpoint(
        winners.groupBy(*SPELLING_KEYS).agg(F.sum("awards").alias("awards"))
    )
    return _find_typo_pairs(spellings).select(
        "a.member_country",
        F.col("a.name_key").alias("name_key_a"),
        F.col("b.name_key").alias("name_key_b"),
        F.col("a.awards").alias("rows_a"),
        F.col("b.awards").alias("rows_b"),
    )


def resolve_entities(winners: DataFrame) -> DataFrame:
    """Map each spelling to its firm's entity key (the minimum name key) and spelling count.

    Spellings in the same country match if they share a national ID or are one edit apart.
    Matches are transitive.
    """
    spelling_ids = checkpoint(winners.select(*SPELLING_KEYS, "national_id").distinct())
    spellings = spelling_ids.select(*SPELLING_KEYS).distinct()
    spellings = checkpoint(
        spellings.withColumn("node", F.monotonically_increasing_id())
    )
    typo_edges = _find_typo_pairs(spellings).selectExpr("a.node AS a", "b.node AS b")
    labels = connected_components(
        _link_by_national_id(spelling_ids, spellings).unionByName(typo_edges)
    )
    labelled = checkpoint(
        spellings.join(labels, "node", "left").withColumn(
            "entity", F.coalesce("component", "node")
        )
    )
    entities = labelled.groupBy("entity").agg(
        F.min("name_key").alias("entity_key"), F.count("*").alias("entity_size")
    )
    resolved = labelled.join(broadcast_if_small(entities), "entity")
    return resolved.select(*SPELLING_KEYS, "entity_key", "entity_size")


def _find_typo_pairs(spellings: DataFrame) -> DataFrame:
    candidates = spellings.filter(F.length("name_key") >= MIN_MATCH_LENGTH)
    return find_one_edit_pairs(candidates, ["member_country"], "name_key")


def _link_by_national_id(spelling_ids: DataFrame, spellings: DataFrame) -> DataFrame:
    """Connect spellings that share a national ID by linking each to the group's minimum node."""
    id_keys = ["member_country", "national_id"]
    with_id = spelling_ids.filter(F.col("national_id").isNotNull())
    nodes = checkpoint(
        with_id.join(spellings, list(SPELLING_KEYS)).select(*id_keys, "node")
    )
    min_nodes = nodes.groupBy(*id_keys).agg(F.min("node").alias("a"))
    edges = nodes.join(broadcast_if_small(min_nodes), id_keys).select(
        "a", F.col("node").alias("b")
    )
    return edges.filter(F.col("a") != F.col("b"))


def top_firms(winners: DataFrame, entities: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` firms by total value, each labelled with its most frequent name."""
    with_value = winners.filter(F.col("share_eur").isNotNull())
    firms = checkpoint(
        with_value.groupBy(*SPELLING_KEYS)
        .agg(F.sum("share_eur").alias("value"))
        .join(entities, list(SPELLING_KEYS))
        .groupBy(*FIRM_KEYS)
        .agg(F.sum("value").alias("total_value_eur"))
    )
    sort_key = (-F.round("total_value_eur", 2)).alias("shortfall")
    top_k = checkpoint(
        firms.select(sort_key, *FIRM_KEYS, "total_value_eur")
        .withColumn("pct_of_total_spend", share_of_total(firms, "total_value_eur"))
        .orderBy("shortfall", *FIRM_KEYS)
        .limit(k)
        .agg(F.sort_array(F.collect_list(F.struct("*"))).alias("ranking"))
        .select(F.posexplode("ranking"))
        .select((F.col("pos") + 1).alias("vendor_rank"), "col.*")
    )

    # Count names and awards for the top k firms only.
    top_spellings = entities.join(F.broadcast(top_k), list(FIRM_KEYS), "left_semi")
    top_awards = checkpoint(
        with_value.join(broadcast_if_small(top_spellings), list(SPELLING_KEYS))
    )
    distinct_awards = top_awards.select(
        *FIRM_KEYS, "row_no", "valued_awards"
    ).distinct()
    award_counts = distinct_awards.groupBy(*FIRM_KEYS).agg(
        F.sum("valued_awards").alias("award_count")
    )
    names = (
        top_awards.groupBy(*FIRM_KEYS, "member_name")
        .agg(F.sum("valued_awards").alias("uses"))
        .groupBy(*FIRM_KEYS)
        .agg(
            F.min_by("member_name", F.struct(-F.col("uses"), "member_name")).alias(
                "vendor_name"
            ),
            F.count("*").alias("name_count"),
        )
    )
    return (
        merge_summaries([top_k, names, award_counts], FIRM_KEYS)
        .select(
            "vendor_rank",
            *FIRM_KEYS,
            "vendor_name",
            "name_count",
            "award_count",
            "total_value_eur",
            "pct_of_total_spend",
        )
        .orderBy("vendor_rank")
    )
