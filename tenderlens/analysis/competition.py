"""Competition metrics: bidding levels, price savings and indicators of avoided competition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.analysis.scope import BUYER_KEYS, filter_in_scope
from tenderlens.functions.categories import DIRECT
from tenderlens.functions.numbers import percent
from tenderlens.operators.joins import broadcast_if_small
from tenderlens.operators.ordering import with_lag
from tenderlens.operators.quantiles import aggregate_with_quantiles
from tenderlens.plans.marts import measures, sum_measures
from tenderlens.schema import VALUE_CAP_EUR
from tenderlens.scratch import checkpoint


def single_bidder_rates(enriched: DataFrame) -> DataFrame:
    """Compute each buyer's actual and expected single-bidder rate in competitive procedures.

    The expected rate averages the national product market rates, weighted by the buyer's contracts.
    """
    market_keys = ["buyer_country", "cpv_category_name"]
    contract_count = F.sum("total_contracts")
    single_bid_count = F.sum("single_bidder_contracts")
    buyer_markets = checkpoint(
        filter_in_scope(enriched, *BUYER_KEYS)
        .filter(
            (F.col("procedure_category") != DIRECT) & (F.col("number_of_offers") >= 1)
        )
        .groupBy(*market_keys, "buyer_name")
        .agg(*measures("total_contracts", "single_bidder_contracts"))
    )
    market_rates = buyer_markets.groupBy(*market_keys).agg(
        (single_bid_count / contract_count).alias("market_rate")
    )
    expected_single_bid_count = F.sum(F.col("total_contracts") * F.col("market_rate"))
    buyers = checkpoint(
        buyer_markets.join(broadcast_if_small(market_rates), market_keys)
        .groupBy(*BUYER_KEYS)
        .agg(
            *sum_measures("total_contracts", "single_bidder_contracts"),
            percent(single_bid_count, contract_count).alias("single_bidder_pct"),
            percent(expected_single_bid_count, contract_count).alias("expected_pct"),
        )
    )

    # Tied buyers share a rank, so sort only the much smaller set of distinct rates.
    rank_keys = ["buyer_country", "single_bidder_pct"]
    rank_window = Window.partitionBy("buyer_country").orderBy(
        F.desc("single_bidder_pct")
    )
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        buyers.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, rank.alias("country_rank"))
    )
    return buyers.join(broadcast_if_small(ranks), rank_keys).select(
        *buyers.columns, "country_rank"
    )


def savings_by_competition(
    cleaned: DataFrame, value_cap: float = VALUE_CAP_EUR
) -> DataFrame:
    """Compare award prices with their estimates by COVID period and competition level."""
    estimate = F.col("award_est_value_euro")
    price = F.col("award_value_euro")
    keys = ["covid_period", "competition_level"]
    valid_awards = cleaned.filter(
        (estimate > 0) & (estimate <= value_cap) & (price > 0) & (price <= value_cap)
    )
    summary = aggregate_with_quantiles(
        valid_awards.withColumn("price_ratio", F.try_divide(price, estimate)),
        keys,
        value="price_ratio",
        quantiles={"median_price_ratio": 0.5},
        measures=[
            F.count("*").alias("award_count"),
            (F.sum(price) / F.sum(estimate)).alias("weighted_price_ratio"),
            percent(F.count_if(price > estimate), F.count("*")).alias("overrun_pct"),
        ],
    )
    return summary.select(
        *keys,
        "award_count",
        "median_price_ratio",
        "weighted_price_ratio",
        "overrun_pct",
    )


def direct_award_bursts(enriched: DataFrame, window_days: int = 90) -> DataFrame:
    """Return direct awards whose buyer-vendor pair has another in the trailing ``window_days``.

    Notices are pre-aggregated by day, so a window holds at most one row per day of the study.
    """
    pair_keys = [*BUYER_KEYS, "vendor_name"]
    direct_awards = checkpoint(
        filter_in_scope(enriched, *pair_keys)
        .filter(F.col("procedure_category") == DIRECT)
        .select("notice_id", *pair_keys, "award_date", "contract_value_eur")
    )
    rolling_window = (
        Window.partitionBy(*pair_keys)
        .orderBy(F.unix_date("award_date"))
        .rangeBetween(1 - window_days, 0)
    )
    bursts = (
        direct_awards.groupBy(*pair_keys, "award_date")
        .agg(*measures("total_contracts", "total_value_eur"))
        .select(
            *pair_keys,
            "award_date",
            F.sum("total_contracts").over(rolling_window).alias("window_contracts"),
            F.sum("total_value_eur").over(rolling_window).alias("window_value_eur"),
        )
        .filter(F.col("window_contracts") > 1)
    )
    burst_awards = direct_awards.join(
        broadcast_if_small(bursts), [*pair_keys, "award_date"]
    )
    return burst_awards.select("notice_id", *bursts.columns)


def incumbent_wins(enriched: DataFrame) -> DataFrame:
    """Compute how often a buyer's next contract in a CPV division goes to its previous vendor."""
    series_keys = [*BUYER_KEYS, "cpv_division"]
    sort_keys = [*series_keys, "award_date", "notice_id"]
    notices = filter_in_scope(enriched, *series_keys, "vendor_name").select(
        *sort_keys, "vendor_name", "award_year", "procedure_category"
    )
    lag_value = F.struct(F.struct(*series_keys).alias("series"), "vendor_name")
    is_incumbent = F.col("previous.vendor_name") == F.col("vendor_name")
    return (
        with_lag(notices, sort_keys, lag_value, "previous")
        .filter(F.col("previous.series") == F.struct(*series_keys))
        .groupBy("award_year", "procedure_category")
        .agg(
            F.count("*").alias("follow_ups"),
            F.count_if(is_incumbent).alias("incumbent_contracts"),
        )
        .withColumn(
            "incumbent_pct", percent(F.col("incumbent_contracts"), F.col("follow_ups"))
        )
    )
