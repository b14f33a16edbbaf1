"""Graph analysis of vendor consortia and buyer-vendor relationships."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.analysis.scope import filter_in_scope
from tenderlens.operators.graphs import connected_components, page_rank
from tenderlens.operators.joins import broadcast_if_small
from tenderlens.operators.ordering import with_row_number
from tenderlens.operators.positions import pack_positions
from tenderlens.schema import MEMBER_SEPARATOR
from tenderlens.scratch import checkpoint
from tenderlens.vendors.winners import SPELLING_KEYS, winner_totals


def consortium_groups(raw: DataFrame) -> DataFrame:
    """Return the partner count and connected component of each firm with a joint award.

    A team is the set of firms on one award row. A component is labelled by its minimum firm key.
    """
    joint_awards = raw.filter(F.col("win_name").contains(MEMBER_SEPARATOR))
    firms, memberships = _index_team_members(winner_totals(joint_awards))
    hubs = memberships.groupBy("row_no").agg(F.min("firm_no").alias("captain"))
    # Linking each member to one hub per team gives the same components as linking every pair.
    edges = memberships.join(hubs, "row_no").selectExpr("captain AS a", "firm_no AS b")
    labels = connected_components(edges.filter(F.col("a") != F.col("b")).distinct())
    members = checkpoint(
        firms.join(labels.withColumnRenamed("node", "firm_no"), "firm_no")
    )
    groups = members.groupBy("component").agg(
        F.min(F.struct(*SPELLING_KEYS)).alias("first"), F.count("*").alias("group_size")
    )
    return (
        members.join(_count_distinct_partners(memberships), "firm_no")
        .join(broadcast_if_small(groups), "component")
        .select(
            *SPELLING_KEYS,
            "partner_count",
            F.col("first.member_country").alias("group_country"),
            F.col("first.name_key").alias("group_key"),
            "group_size",
        )
    )


def _index_team_members(winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return team members indexed by ``firm_no``, and their (``row_no``, ``firm_no``) memberships.

    Firms are ordered by their largest team, so members of a large team get adjacent indices.
    """
    award_firms = checkpoint(winners.select("row_no", *SPELLING_KEYS).distinct())
    teams = award_firms.groupBy("row_no").count().filter(F.col("count") > 1)
    members = checkpoint(award_firms.join(teams, "row_no"))
    largest_team = F.max(F.struct("count", "row_no"))["row_no"].alias("home")
    largest_team_by_firm = members.groupBy(*SPELLING_KEYS).agg(largest_team)
    firms = with_row_number(largest_team_by_firm, ["home", *SPELLING_KEYS], "firm_no")
    firms = broadcast_if_small(firms.drop("home"))
    return firms, checkpoint(
        members.join(firms, list(SPELLING_KEYS)).select("row_no", "firm_no")
    )


def _count_distinct_partners(memberships: DataFrame) -> DataFrame:
    """Count each firm's distinct partners exactly, without materialising pairs of firms.

    Each team is a bitset over firm indices, needing only one word per 64 members when indices are
    adjacent. A firm's partner count is the popcount of its teams' union, minus one for itself.
    """
    team_bitsets = pack_positions(memberships, "firm_no", within=["row_no"])
    return (
        memberships.join(team_bitsets, "row_no")
        .groupBy("firm_no", "_word")
        .agg(F.bit_or("_mask").alias("met"))
        .groupBy("firm_no")
        .agg((F.sum(F.bit_count("met")) - 1).alias("partner_count"))
    )


def buyer_vendor_rank(enriched: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank centrality for buyers and vendors, weighting edges by contract count."""

    def build_node(kind: str) -> Column:
        return F.struct(
            F.lit(kind).alias("node_kind"),
            F.col(f"{kind}_name").alias("node_name"),
            F.col(f"{kind}_country").alias("node_country"),
        )

    edges = (
        filter_in_scope(enriched, "buyer_name", "vendor_name")
        .groupBy(build_node("buyer").alias("a"), build_node("vendor").alias("b"))
        .agg(F.count("*").alias("weight"))
    )
    ranked = page_rank(edges, iterations)
    return ranked.select("node.*", F.col("weight").alias("total_contracts"), "score")
