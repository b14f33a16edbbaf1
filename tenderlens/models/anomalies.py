"""Rank notices by how anomalous they are within their peer groups, to prioritise audits.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Five facets of a notice
are each binned. A facet's score is the log ratio of the peer group's highest bin frequency to that
of the notice's bin, and the facet scores are summed. Several mild anomalies can therefore outrank
a single strong one, and each score can be broken down by facet.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.text import name_key
from tenderlens.operators.joins import broadcast_if_small, union_by_name
from tenderlens.operators.ordering import with_row_number
from tenderlens.scratch import checkpoint

# Pseudo-count added to each peer group, following the global distribution, so that outliers in a
# small group do not look normal.
SMOOTHING_NOTICES = 20

DISPLAY_COLUMNS = (
    "notice_id",
    "buyer_country",
    "buyer_name",
    "cpv_division",
    "procedure_category",
    "contract_value_eur",
    "number_of_offers",
    "days_to_publish",
    "vendor_name",
)


@dataclass(frozen=True)
class Facet:
    """A binned feature of a notice: its bin (null if unknown) and its peer group columns."""

    name: str
    level: Column
    peers: Sequence[str]

    def cell(self) -> Column:
        return F.struct(
            F.lit(self.name).alias("facet"),
            F.xxhash64(*self.peers).alias("peers"),
            self.level.cast("string").alias("level"),
        )


def _build_facets() -> list[Facet]:
    def log2_bin(value: Column) -> Column:
        return F.signum(value).cast("int") * F.ceil(F.log2(F.abs(value) + 1))

    market_keys = ("buyer_country", "cpv_division")
    is_foreign = F.upper(F.nullif("vendor_country", F.lit(""))) != F.col(
        "buyer_country"
    )
    vendor_type = F.concat_ws(
        ",", is_foreign.eqNullSafe(True), F.col("vendor_wins") == 1
    )
    return [
        Facet("value", F.floor(2 * F.log10("contract_value_eur")), market_keys),
        Facet(
            "procedure", F.col("procedure_category"), ("buyer_country", "value_band")
        ),
        Facet(
            "offers",
            log2_bin(F.col("number_of_offers")),
            (*market_keys, "procedure_category"),
        ),
        Facet("timing", log2_bin(F.col("days_to_publish") / 7), ("buyer_country",)),
        Facet(
            "vendor", F.when(F.col("vendor_name").isNotNull(), vendor_type), market_keys
        ),
    ]


def notice_anomaly_scores(enriched: DataFrame) -> DataFrame:
    """Return the facet scores, total score, main reason and rank of each notice with an id.

    The facets are the value within its national market, the procedure for a contract of that
    size, the offer count for that procedure, the delay from award to publication, and whether the
    vendor is foreign or has no other win in the CPV division. An unknown facet scores 0.
    """
    notices = checkpoint(_with_vendor_wins(enriched))
    facets = _build_facets()
    rarity_scores = broadcast_if_small(_compute_rarity_scores(notices, facets))
    for facet in facets:
        joined = notices.join(rarity_scores, facet.cell() == F.col("cell"), "left")
        notices = joined.withColumn(
            f"{facet.name}_score", F.coalesce("rarity", F.lit(0.0))
        )
        notices = notices.drop("cell", "rarity")

    scores = [(facet.name, F.col(f"{facet.name}_score")) for facet in facets]
    reasons = (
        F.struct(score.alias("score"), F.lit(name).alias("facet"))
        for name, score in scores
    )
    top_reason = F.greatest(*reasons)
    scored = notices.select(
        *DISPLAY_COLUMNS,
        *(score for _, score in scores),
        sum(score for _, score in scores).alias("anomaly_score"),
        F.when(top_reason["score"] > 0, top_reason["facet"]).alias("main_reason"),
    )
    order_by = [F.desc("anomaly_score"), "notice_id"]
    return with_row_number(checkpoint(scored), order_by, "anomaly_rank")


def _with_vendor_wins(enriched: DataFrame) -> DataFrame:
    """Return the notices with their vendor's win count in the same CPV division."""
    notices = checkpoint(
        enriched.filter(F.col("notice_id").isNotNull())
        .withColumn("days_to_publish", F.datediff("dispatch_date", "award_date"))
        .withColumn("trade", F.xxhash64(name_key(F.col("vendor_name")), "cpv_division"))
        .select(*DISPLAY_COLUMNS, "vendor_country", "value_band", "trade")
    )
    has_vendor = F.col("vendor_name").isNotNull()
    with_vendor = notices.filter(has_vendor)
    wins = with_vendor.groupBy("trade").agg(F.count("*").alias("vendor_wins"))
    return union_by_name(
        [
            with_vendor.join(broadcast_if_small(wins), "trade"),
            notices.filter(~has_vendor),
        ]
    )


def _compute_rarity_scores(notices: DataFrame, facets: Sequence[Facet]) -> DataFrame:
    """Score each bin in each peer group. The windows run over aggregated counts, not notices."""
    counts = (
        notices.select(F.inline(F.array(*(facet.cell() for facet in facets))))
        .filter(F.col("level").isNotNull())
        .groupBy("facet", "peers", "level")
        .count()
    )
    n_bin, n_facet = (
        F.sum("count").over(Window.partitionBy(*keys))
        for keys in (["facet", "level"], ["facet"])
    )
    smoothed = counts.withColumn(
        "height", F.col("count") + SMOOTHING_NOTICES * n_bin / n_facet
    )
    max_height = F.max("height").over(Window.partitionBy("facet", "peers"))
    return smoothed.select(
        F.struct("facet", "peers", "level").alias("cell"),
        F.ln(max_height / F.col("height")).alias("rarity"),
    )
