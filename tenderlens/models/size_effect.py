"""Estimate the change in contract size with COVID, controlling for buyer and CPV division.

The model is a least-squares regression of log value on buyer, division and period fixed effects.
Buyer effects are absorbed by demeaning within each buyer (Frisch-Waugh-Lovell). Spark aggregates
the normal equations for the remaining terms: at most 109 divisions and 3 periods, regardless of
the number of notices and buyers.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.analysis.scope import BUYER_KEYS, filter_known_period, filter_in_scope
from tenderlens.functions.categories import COVID_PERIODS, PRE_COVID
from tenderlens.scratch import checkpoint

# Eigenvalues below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-12


def estimate_covid_size_effect(enriched: DataFrame) -> DataFrame:
    """Estimate each period's contract size as a ratio to pre-COVID; null if not identifiable."""
    cells = checkpoint(
        filter_known_period(
            filter_in_scope(enriched, *BUYER_KEYS, "cpv_division", "contract_value_eur")
        )
        .groupBy(*BUYER_KEYS, "cpv_division", "covid_period")
        .agg(
            F.count("*").alias("notices"),
            F.sum(F.ln("contract_value_eur")).alias("size"),
        )
    )
    terms, gram, moments = _build_normal_equations(cells)
    size_ratio = F.when(F.col("covid_period") == PRE_COVID, 1.0)
    for period in COVID_PERIODS[1:]:
        contrast = np.array(
            [(term == period) - (term == PRE_COVID) for term in terms], dtype=float
        )
        effect = F.lit(_estimate_contrast(contrast, gram, moments)).cast("double")
        size_ratio = size_ratio.when(F.col("covid_period") == period, F.exp(effect))
    period_totals = cells.groupBy("covid_period").agg(
        F.sum("notices").alias("total_contracts")
    )
    return period_totals.withColumn("size_ratio", size_ratio)


def _build_normal_equations(
    cells: DataFrame,
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the terms (divisions and periods), and X'X and X'y after demeaning by buyer."""
    cells = cells.withColumn("terms", F.array("cpv_division", "covid_period"))
    by_term = cells.withColumn("term", F.explode("terms"))
    raw_products = by_term.withColumn("other", F.explode("terms")).select(
        "term",
        "other",
        F.col("notices").alias("product"),
        _diagonal_moment(F.col("size")),
    )

    # The demeaning correction uses the outer product of each buyer's term counts (at most 112).
    # Each notice has two terms, so a buyer's totals are half of the sums over its terms.
    buyer_stats = (
        by_term.groupBy(*BUYER_KEYS, "term")
        .agg(F.sum("notices").alias("notices"), F.sum("size").alias("size"))
        .groupBy(*BUYER_KEYS)
        .agg(
            F.collect_list(F.struct("term", "notices")).alias("counts"),
            (F.sum("notices") / 2).alias("buyer_notices"),
            (F.sum("size") / F.sum("notices")).alias("mean_size"),
        )
    )
    corrections = (
        buyer_stats.select("*", F.inline("counts"))
        .select("*", F.inline("counts").alias("other", "other_notices"))
        .select(
            "term",
            "other",
            F.expr("-notices * (other_notices / buyer_notices)").alias("product"),
            _diagonal_moment(-F.col("notices") * F.col("mean_size")),
        )
    )

    summed = (
        raw_products.unionByName(corrections)
        .groupBy("term", "other")
        .sum("product", "moment")
    )
    entries = summed.collect()
    terms = sorted({*COVID_PERIODS, *(entry.term for entry in entries)})
    gram = np.zeros((len(terms), len(terms)))
    moments = np.zeros(len(terms))
    for term, other_term, product, moment in entries:
        gram[terms.index(term), terms.index(other_term)] = product
        moments[terms.index(term)] += moment
    return terms, gram, moments


def _diagonal_moment(value: Column) -> Column:
    return F.when(F.col("term") == F.col("other"), value).otherwise(0.0).alias("moment")


def _estimate_contrast(
    contrast: np.ndarray, gram: np.ndarray, moments: np.ndarray
) -> float | None:
    """Return the least-squares estimate of a contrast, or None if it is not identifiable."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    nonzero = eigvals > _RANK_TOLERANCE * max(eigvals.max(), 1.0)
    loadings = eigvecs.T @ contrast
    if not np.allclose(loadings[~nonzero], 0.0, atol=1e-6):
        return None
    return float(
        loadings[nonzero] @ ((eigvecs.T @ moments)[nonzero] / eigvals[nonzero])
    )
