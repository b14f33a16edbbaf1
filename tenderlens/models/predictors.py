"""Notice-level predictors, trained on earlier years and evaluated on later ones."""

import logging
import math
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.text import name_key
from tenderlens.models.credibility import CredibilityModel
from tenderlens.operators.quantiles import exact_quantiles
from tenderlens.plans.cleaning import filter_cancelled
from tenderlens.schema import VALUE_CAP_EUR
from tenderlens.scratch import checkpoint

logger = logging.getLogger(__name__)

TRAINING_YEARS = range(2018, 2022)

# Features available before any offer is received.
TENDER_FEATURES = (
    "buyer_country",
    "buyer_type",
    "cpv_division",
    "contract_type",
    "procedure_type",
    "procedure_category",
    "is_framework_bool",
    "award_criteria",
    "is_eu_funded",
)


class Predictor(ABC):
    """Base class defining a prediction target and its features for enriched notices."""

    binary: bool

    # Fallback label estimate, used when there is no training data.
    uninformed: float

    @abstractmethod
    def known(self) -> Column:
        """Return the observed outcome, aliased to its output column name."""

    @abstractmethod
    def label(self, observed: Column) -> Column:
        """Transform the observed outcome to the scale used for modelling."""

    @abstractmethod
    def prediction(self, estimate: Column) -> Column:
        """Convert a label estimate to the final prediction, aliased to its output column name."""

    @abstractmethod
    def error(self, label: Column, prediction: Column) -> Column:
        """Return the per-row prediction error."""

    @abstractmethod
    def baseline(self, train_df: DataFrame) -> Column:
        """Return a simple baseline estimate of the label to compare the model against."""

    def traits(self) -> dict[str, Column]:
        return _categorical_features(*TENDER_FEATURES)

    def party(self) -> Column:
        return F.when(
            F.col("buyer_name").isNotNull(), F.xxhash64("buyer_country", "buyer_name")
        )

    def applies(self) -> Column:
        return F.col("notice_id").isNotNull()

    def is_scored(self, is_training: Column) -> Column:
        return ~is_training

    def train_and_score(self, enriched: DataFrame, model_dir: str) -> DataFrame:
        """Fit a model, save it and its test error to ``model_dir``, and score held-out notices."""
        examples = checkpoint(self._examples(enriched))
        train_df = examples.filter("is_training")
        holdout_df = examples.filter("is_scored")
        if train_df.isEmpty():
            logger.warning(
                "%s has nothing to learn from, and stores no model", type(self).__name__
            )
            return self._result(
                holdout_df.withColumn("estimate", F.lit(self.uninformed))
            )

        model = CredibilityModel.fit(train_df, list(self.traits()), self.binary)
        model.save(model_dir)
        scored = checkpoint(model.estimate(holdout_df))
        evaluation = checkpoint(self._evaluate(scored, train_df))
        evaluation.write.json(f"{model_dir}/evaluation")
        logger.info("%s: %s", type(self).__name__, evaluation.first().asDict())
        return self._result(scored)

    def score(self, enriched: DataFrame, model_dir: str) -> DataFrame:
        """Score notices from any year with the model saved in ``model_dir``."""
        model = CredibilityModel.load(enriched.sparkSession, model_dir)
        return self._result(model.estimate(self._examples(enriched)))

    def _examples(self, enriched: DataFrame) -> DataFrame:
        label = self.label(self.known())
        is_training = (
            label.isNotNull() & F.col("pub_year").isin(*TRAINING_YEARS)
        ).eqNullSafe(True)
        return enriched.filter(self.applies()).select(
            F.struct("notice_id", self.known()).alias("stated"),
            label.alias("label"),
            is_training.alias("is_training"),
            self.is_scored(is_training).alias("is_scored"),
            self.party().alias("party"),
            *(feature.alias(name) for name, feature in self.traits().items()),
        )

    def _result(self, scored: DataFrame) -> DataFrame:
        return scored.select("stated.*", self.prediction(F.col("estimate")))

    def _evaluate(self, scored: DataFrame, train_df: DataFrame) -> DataFrame:
        def mean_error(estimate: Column) -> Column:
            return F.avg(self.error(F.col("label"), self.prediction(estimate)))

        return scored.agg(
            F.count("label").alias("test_notices"),
            mean_error(F.col("estimate")).alias("model_error"),
            mean_error(self.baseline(train_df)).alias("baseline_error"),
        )


class _BinaryPredictor(Predictor):
    """Predicts the probability of a binary outcome, evaluated by mean squared error."""

    binary = True
    uninformed = 0.5

    def label(self, observed: Column) -> Column:
        return observed.cast("double")

    def prediction(self, estimate: Column) -> Column:
        return _clamp(estimate, 0.01, 0.99).alias("probability")

    def error(self, label: Column, prediction: Column) -> Column:
        return (label - prediction) ** 2

    def baseline(self, train_df: DataFrame) -> Column:
        return F.lit(train_df.agg(F.avg("label")).first()[0])


class SingleBidderPredictor(_BinaryPredictor):
    """Predicts whether a tender receives only one offer, using features known at issue time."""

    SCORED_YEARS = range(2022, 2024)

    def known(self) -> Column:
        offers = F.col("number_of_offers")
        return F.when(offers >= 1, offers == 1).alias("is_single_bidder")

    def is_scored(self, is_training: Column) -> Column:
        return F.col("pub_year").isin(*self.SCORED_YEARS)

    def baseline(self, train_df: DataFrame) -> Column:
        """Return the training single-bidder rate for the notice's procedure category (of five)."""
        rate = super().baseline(train_df)
        for category, group_rate in (
            train_df.groupBy("procedure_category").avg("label").collect()
        ):
            rate = F.when(
                F.col("procedure_category") == category, group_rate
            ).otherwise(rate)
        return rate


class SmeStatusPredictor(_BinaryPredictor):
    """Predicts whether the winning vendor is an SME, mainly from the vendor's other notices."""

    def known(self) -> Column:
        return F.col("is_sme_bool")

    def applies(self) -> Column:
        return super().applies() & F.col("vendor_name").isNotNull()

    def traits(self) -> dict[str, Column]:
        return _categorical_features(
            "value_band",
            "cpv_division",
            "contract_type",
            "is_framework_bool",
            "vendor_country",
        )

    def party(self) -> Column:
        return F.xxhash64(name_key(F.col("vendor_name")))


class ContractValuePredictor(Predictor):
    """Predicts missing contract values, evaluated by mean absolute error on the log scale.

    Requires the ``award_count`` column added by :func:`with_award_count`.
    """

    binary = False
    uninformed = math.log(250_000)

    def known(self) -> Column:
        return F.col("contract_value_eur")

    def label(self, observed: Column) -> Column:
        return F.ln(observed)

    def traits(self) -> dict[str, Column]:
        award_features = {
            "competition_level": F.col("competition_level"),
            "lots": F.ln("award_count"),
        }
        return super().traits() | award_features

    def prediction(self, estimate: Column) -> Column:
        return _clamp(F.exp(estimate), 0.01, VALUE_CAP_EUR).alias("predicted_value_eur")

    def error(self, label: Column, prediction: Column) -> Column:
        return F.abs(label - F.ln(prediction))

    def baseline(self, train_df: DataFrame) -> Column:
        return F.lit(exact_quantiles(train_df, [], "label", {"median": 0.5}).first()[0])


def with_award_count(enriched: DataFrame, raw: DataFrame) -> DataFrame:
    """Add the number of non-cancelled award rows for each notice."""
    awards_by_notice = filter_cancelled(raw).groupBy(
        F.col("id_notice_can").alias("notice_id")
    )
    return enriched.join(
        awards_by_notice.agg(F.count("*").alias("award_count")), "notice_id"
    )


def _categorical_features(*names: str) -> dict[str, Column]:
    return {name: F.col(name).cast("string") for name in names}


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
