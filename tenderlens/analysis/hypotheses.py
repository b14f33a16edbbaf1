"""Significance tests for changes in procurement during and after COVID.

Notices are stratified by buyer and CPV division so that a shift in the purchasing mix is not
mistaken for a change in behaviour. Strata are pooled with the Mantel-Haenszel method.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.analysis.scope import BUYER_KEYS, filter_in_scope
from tenderlens.functions.numbers import ratio
from tenderlens.operators.joins import merge_summaries

STRATUM_KEYS = (*BUYER_KEYS, "cpv_division")
BASE_PERIOD = "pre_covid"
LATER_PERIODS = ("covid", "post_covid")

# SQL predicate for each outcome; evaluates to null for ineligible notices.
OUTCOMES = {
    "direct": "procedure_category = 'direct'",
    "single_bidder": "if(number_of_offers >= 1, number_of_offers = 1, NULL)",
    "sme": "is_sme_bool",
}

_TEST_KEYS = ("outcome", "covid_period")


def covid_hypothesis_tests(enriched: DataFrame, z_critical: float = 1.96) -> DataFrame:
    """Estimate the common odds ratio for each outcome and later period, relative to pre-COVID.

    Only strata with eligible notices in both periods are included. The confidence interval is
    +/- ``z_critical`` standard errors on the log scale, using the Robins-Breslow-Greenland
    variance. Every test returns a row; undefined statistics are null.
    """
    tests = list(product(OUTCOMES, LATER_PERIODS))
    contingency_tables = (
        filter_in_scope(enriched, *STRATUM_KEYS)
        .groupBy(*STRATUM_KEYS)
        .agg(F.array(*(_contingency_table(*test) for test in tests)).alias("tables"))
        .select(F.inline("tables"))
        .filter("later_yes + later_no > 0 AND base_yes + base_no > 0")
    )
    a, b, c, d = (
        F.col(name).cast("double")
        for name in ("later_yes", "later_no", "base_yes", "base_no")
    )
    n = a + b + c + d
    r = a * d / n
    s = b * c / n
    p = (a + d) / n
    q = (b + c) / n
    sum_r, sum_s = F.sum(r), F.sum(s)
    variance = (
        ratio(F.sum(p * r), 2 * sum_r * sum_r)
        + ratio(F.sum(p * s + q * r), 2 * sum_r * sum_s)
        + ratio(F.sum(q * s), 2 * sum_s * sum_s)
    )
    odds_ratio = ratio(sum_r, sum_s)
    ci_factor = F.exp(z_critical * F.sqrt(variance))
    pooled = contingency_tables.groupBy(*_TEST_KEYS).agg(
        F.count("*").alias("stratum_count"),
        F.sum(n).cast("bigint").alias("total_contracts"),
        odds_ratio.alias("odds_ratio"),
        (odds_ratio / ci_factor).alias("ci_low"),
        (odds_ratio * ci_factor).alias("ci_high"),
    )
    one_row = enriched.sparkSession.range(1, numPartitions=1)
    all_tests = one_row.select(
        F.inline(F.array(*(F.struct(*_test_key_columns(*test)) for test in tests)))
    )
    return merge_summaries([all_tests, pooled], _TEST_KEYS).fillna(
        0, ["stratum_count", "total_contracts"]
    )


def _test_key_columns(outcome: str, period: str) -> list[Column]:
    return [F.lit(outcome).alias("outcome"), F.lit(period).alias("covid_period")]


def _contingency_table(outcome: str, period: str) -> Column:
    has_outcome = F.expr(OUTCOMES[outcome])
    cells = (
        F.count_if((F.col("covid_period") == period_name) & condition).alias(
            f"{prefix}_{suffix}"
        )
        for prefix, period_name in (("later", period), ("base", BASE_PERIOD))
        for suffix, condition in (("yes", has_outcome), ("no", ~has_outcome))
    )
    return F.struct(*_test_key_columns(outcome, period), *cells)
