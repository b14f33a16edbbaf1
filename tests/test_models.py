"""Model tests using reference calculations, held-out notices and synthetic data."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tenderlens.models import (
    anomalies,
    credibility,
    predictors,
    queries,
    segments,
    size_effect,
)
from tenderlens.models.predictors import (
    ContractValuePredictor,
    SingleBidderPredictor,
    SmeStatusPredictor,
)
from tenderlens.plans import staging
from tenderlens.schema import VALUE_CAP_EUR
from tenderlens.sources import datasets
from tests.builders import award, awards
from tests.comparison import assert_same_rows, connect, reference_subquery


def table(data_dir: str, name: str, condition: str = "true") -> pd.DataFrame:
    with connect(data_dir) as connection:
        result = connection.sql(
            f"FROM {reference_subquery(name)} WHERE notice_id IS NOT NULL AND {condition}"
        )
        return result.df()


def build_model_input(raw_df):
    return predictors.with_award_count(staging.enriched_notices(raw_df), raw_df)


def test_size_effect_is_null_for_periods_without_shared_buyers(spark):
    raw_df = awards(
        spark,
        award(1, year=2018, value_euro_fin_2=100.0),
        award(2, year=2020, value_euro_fin_2=50.0),
        award(3, year=2020, value_euro_fin_2=9e6, cae_name="Lone buyer"),
        award(4, year=2022, cae_name="Newcomer"),
        award(5, year=2023, cae_name="Newcomer", cpv=72000000),
    )
    effects = size_effect.estimate_covid_size_effect(staging.enriched_notices(raw_df))
    assert_same_rows(
        effects, [("pre_covid", 1, 1.0), ("covid", 2, 0.5), ("post_covid", 2, None)]
    )
    effects = size_effect.estimate_covid_size_effect(
        staging.enriched_notices(raw_df.where("year > 2018"))
    )
    assert_same_rows(effects, [("covid", 2, None), ("post_covid", 2, None)])


def fit_and_split(spark, data_dir, predictor, model_dir, label_sql: str):
    """Fit the predictor and return the labelled training set, scored test set and metrics."""
    notices = build_model_input(datasets.award_rows(spark, data_dir))
    scored = predictor.train_and_score(notices, str(model_dir))
    with connect(data_dir) as connection:
        labelled = connection.sql(
            f"""SELECT *, ({label_sql})::DOUBLE AS label FROM {reference_subquery("enriched_notices")}
                WHERE notice_id IS NOT NULL AND label IS NOT NULL"""
        ).df()
    labelled["predicted"] = labelled.notice_id.map(
        {row[0]: row[2] for row in scored.collect()}
    )
    train_df = labelled[labelled.pub_year.isin(predictors.TRAINING_YEARS)]
    assert train_df.predicted.isna().all()
    report = spark.read.json(str(model_dir / "evaluation")).first()
    return train_df, labelled.dropna(subset="predicted"), report


def assert_report_metrics(report, test_df, error: float, baseline: float) -> None:
    assert report.test_notices == len(test_df) >= 500
    assert (report.model_error, report.baseline_error) == pytest.approx(
        (error, baseline)
    )


@pytest.mark.parametrize(
    "predictor", [SingleBidderPredictor, SmeStatusPredictor, ContractValuePredictor]
)
def test_training_converges_before_max_iter(
    spark, sample_dir, tmp_path, monkeypatch, predictor
):
    models = []
    monkeypatch.setattr(
        credibility.CredibilityModel, "save", lambda model, _: models.append(model)
    )
    predictor().train_and_score(
        build_model_input(datasets.award_rows(spark, sample_dir)), str(tmp_path)
    )
    regression = models[0].regression.stages[-1]
    *_, previous_loss, final_loss = regression.summary.objectiveHistory
    assert regression.summary.totalIterations < regression.getMaxIter()
    assert final_loss == pytest.approx(previous_loss, rel=credibility.TOLERANCE)


@pytest.mark.parametrize(
    "predictor, outcome, other_outcome, highest",
    [
        (SingleBidderPredictor(), "number_offers", 1.0, 1),
        (SmeStatusPredictor(), "b_contractor_sme", "N", 1),
        (ContractValuePredictor(), "value_euro_fin_2", 77.0, VALUE_CAP_EUR),
    ],
    ids=["single_bidder", "sme_status", "contract_value"],
)
def test_holdout_labels_do_not_leak_into_saved_model(
    spark, odd_dir, tmp_path, predictor, outcome, other_outcome, highest
):
    raw_df = datasets.award_rows(spark, odd_dir)
    altered = F.when(F.col("year") >= 2022, other_outcome).otherwise(F.col(outcome))
    notices = build_model_input(raw_df)
    altered_notices = build_model_input(raw_df.withColumn(outcome, altered))
    scored = predictor.train_and_score(altered_notices, str(tmp_path / "a"))
    predictor.train_and_score(notices, str(tmp_path / "b"))
    expected = {
        row[0]: row[2]
        for row in predictor.score(notices, str(tmp_path / "b")).collect()
    }
    predictions = {row[0]: row[2] for row in scored.collect()}
    assert predictions == pytest.approx(
        {notice: expected[notice] for notice in predictions}
    )
    assert predictions and all(0 < value <= highest for value in expected.values())


def test_predictor_handles_empty_and_single_row_training_sets(spark, tmp_path):
    holdout = award(2, year=2023, cpv=None, iso_country_code="XX", cae_name=None)
    predictor = SingleBidderPredictor()
    default_scores = predictor.train_and_score(
        build_model_input(awards(spark, holdout)), str(tmp_path / "a")
    )
    assert default_scores.collect() == [(2, None, 0.5)]
    raw_df = awards(spark, award(1, number_offers=1.0), holdout)
    trained_scores = predictor.train_and_score(
        build_model_input(raw_df), str(tmp_path / "b")
    )
    assert trained_scores.first().probability > 0.5


def test_segmentation_handles_one_or_no_eligible_buyers(spark):
    notices = staging.enriched_notices(awards(spark, *map(award, range(5))))
    assert segments.segment_buyers(notices).select("distance").collect() == [(0.0,)]
    assert segments.segment_buyers(notices.limit(4)).collect() == []


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    rng = random.Random(7)

    def make_notice(notice_id: int | None, **overrides) -> dict:
        defaults = {
            "value_euro_fin_2": rng.uniform(1e5, 3e5),
            "number_offers": rng.choice([2.0, 3.0, 4.0]),
            "dt_dispatch": f"{rng.randint(1, 20)}/04/20",
            "win_name": rng.choice(["Alpha", "Beta"]),
        }
        return award(notice_id, **(defaults | overrides))

    outliers = {
        "value": {"value_euro_fin_2": 9e7},
        "procedure": {"top_type": "AWP"},
        "offers": {"number_offers": 200.0},
        "timing": {"dt_dispatch": "01/01/23"},
        "vendor": {"win_name": "Stranger", "win_country_code": "PT"},
    }
    rows = [make_notice(notice_id) for notice_id in range(100, 400)]
    rows += [
        make_notice(notice_id, **fields)
        for notice_id, fields in enumerate(outliers.values())
    ]
    multi_outlier = make_notice(50, **outliers["offers"], **outliers["timing"])
    id_only = {"id_notice_can": 9}
    rows += [multi_outlier, id_only, make_notice(None)]
    scores = anomalies.notice_anomaly_scores(
        staging.enriched_notices(awards(spark, *rows))
    )
    ranked = scores.orderBy("anomaly_rank").collect()

    assert [row.anomaly_rank for row in ranked] == list(range(1, len(rows)))
    assert ranked[0].notice_id == 50
    assert {row.notice_id: row.main_reason for row in ranked[1:6]} == dict(
        enumerate(outliers)
    )
    assert scores.where("notice_id = 9").select(
        "anomaly_score", "main_reason"
    ).first() == (0, None)
