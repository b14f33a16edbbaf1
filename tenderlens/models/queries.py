"""Queries that fit models on a data directory. Reusable models are saved to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.models import anomalies, predictors, segments, size_effect
from tenderlens.plans.queries import enriched_notices
from tenderlens.scratch import new_scratch_dir
from tenderlens.sources import datasets


def covid_size_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in contract size during and after COVID, within buyers and divisions."""
    return size_effect.estimate_covid_size_effect(enriched_notices(spark, data_dir))


def single_bidder_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the single-bidder probability for each notice from 2022 and 2023."""
    notices = enriched_notices(spark, data_dir)
    return predictors.SingleBidderPredictor().train_and_score(
        notices, new_scratch_dir(spark, "single-bidder")
    )


def sme_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the winning vendor is an SME for held-out notices."""
    notices = enriched_notices(spark, data_dir)
    return predictors.SmeStatusPredictor().train_and_score(
        notices, new_scratch_dir(spark, "sme-status")
    )


def contract_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the contract value for held-out notices."""
    raw = datasets.award_rows(spark, data_dir)
    notices = predictors.with_award_count(enriched_notices(spark, data_dir), raw)
    return predictors.ContractValuePredictor().train_and_score(
        notices, new_scratch_dir(spark, "contract-value")
    )


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into six segments by purchasing profile."""
    return segments.segment_buyers(enriched_notices(spark, data_dir))


def notice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank notices by how anomalous they are relative to their peers."""
    return anomalies.notice_anomaly_scores(enriched_notices(spark, data_dir))
