"""A regression on notice features, adjusted by a per-buyer or per-vendor effect.

Features are hashed into a fixed-length vector, so the regression's size is independent of the data
and unseen values need no special handling. There can be millions of parties, so their effects stay
in a DataFrame. Each effect is the party's mean residual, shrunk towards zero based on its notice
count (Bühlmann credibility, with the shrinkage strength estimated from the data).
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators.joins import broadcast_if_small, union_by_name
from tenderlens.scratch import checkpoint

logger = logging.getLogger(__name__)

HASHED_FEATURES = 2**14

# The solver runs until the relative change in loss is below this, with no iteration limit.
TOLERANCE = 1e-4
_UNLIMITED_STEPS = 2**31 - 1

# Ridge penalty, in rows: a feature seen about this many times has its coefficient halved.
PRIOR_ROWS = 4.0


@dataclass(frozen=True)
class CredibilityModel:
    """Expects ``label``, ``party`` (null if unknown) and feature columns."""

    regression: PipelineModel
    party_effects: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], binary: bool
    ) -> "CredibilityModel":
        """Fit on at least one row. String features are categorical; numeric ones are continuous."""
        # Collapse rows with identical features into one weighted row to speed up solver passes.
        grouped = train_df.groupBy(*features, *(["label"] if binary else []))
        mean_label = [] if binary else [F.avg("label").alias("label")]
        weighted = checkpoint(grouped.agg(F.count("*").alias("weight"), *mean_label))
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
        )
        estimator = (
            LogisticRegression(family="binomial") if binary else LinearRegression()
        )
        estimator.setParams(
            weightCol="weight",
            regParam=PRIOR_ROWS / train_df.count(),
            standardization=False,
            maxIter=_UNLIMITED_STEPS,
            tol=TOLERANCE,
        )
        regression = Pipeline(stages=[hasher, estimator]).fit(weighted)
        iterations = regression.stages[-1].summary.totalIterations
        logger.info("The regression converged after %d iterations", iterations)

        residual = F.col("label") - F.col("expected")
        party_stats = checkpoint(
            _with_expected(regression, train_df.filter(F.col("party").isNotNull()))
            .groupBy("party")
            .agg(
                F.count("*").alias("n"),
                F.sum(residual).alias("total"),
                F.sum(residual**2).alias("squares"),
            )
        )
        effect = F.col("total") / (
            F.col("n") + _estimate_credibility_constant(party_stats)
        )
        return cls(
            regression, party_stats.select("party", effect.alias("party_effect"))
        )

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add the model's ``estimate`` of the label."""
        scored = _with_expected(self.regression, df)
        has_party = F.col("party").isNotNull()
        adjusted = F.col("expected") + F.coalesce("party_effect", F.lit(0.0))
        effects = broadcast_if_small(self.party_effects)
        # Null join keys bypass the join to avoid skew: they would all land in one partition.
        joined = scored.filter(has_party).join(effects, "party", "left")
        with_effects = union_by_name([joined, scored.filter(~has_party)])
        return with_effects.select(*df.columns, adjusted.alias("estimate"))

    def save(self, model_dir: str) -> None:
        """Save the model to a new directory. An existing model is not overwritten."""
        self.regression.save(f"{model_dir}/regression")
        self.party_effects.write.parquet(f"{model_dir}/party_effects")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "CredibilityModel":
        regression = PipelineModel.load(f"{model_dir}/regression")
        return cls(regression, spark.read.parquet(f"{model_dir}/party_effects"))


def _with_expected(regression: PipelineModel, df: DataFrame) -> DataFrame:
    scored = regression.transform(df)
    is_binary = "probability" in scored.columns
    expected = (
        vector_to_array(F.col("probability"))[1] if is_binary else F.col("prediction")
    )
    return scored.select(*df.columns, expected.alias("expected"))


def _estimate_credibility_constant(party_stats: DataFrame) -> float:
    """Estimate the ratio of within-party to between-party residual variance.

    Between-party variance is the mean product of two distinct residuals of the same party; if it
    is undefined or not positive, the result is infinite. Parties with at least two rows are
    weighted equally, so that one very large party cannot dominate the estimate.
    """
    n = F.col("n").cast("double")
    mean_product = (F.col("total") ** 2 - F.col("squares")) / (n * (n - 1))
    eligible = party_stats.filter(n > 1)
    between_var, total_var = eligible.agg(
        F.avg(mean_product), F.avg(F.col("squares") / n)
    ).first()
    if between_var is None or between_var <= 0:
        return float("inf")
    return max(total_var - between_var, 0.0) / between_var
