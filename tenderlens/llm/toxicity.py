"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration.

A fixed list of insults covers one language at best, so the lexicon is extended with words and
stems learnt from the labelled data. Scoring is a single pass without a shuffle.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm import toxic_features
from tenderlens.llm.batches import Words, splitmix64, map_text_partitions, text_udf
from tenderlens.llm.frames import (
    sample_labels,
    deterministic_uniform,
    unused_column_name,
)
from tenderlens.operators.joins import union_by_name
from tenderlens.operators.ranking import first_per_group
from tenderlens.scratch import checkpoint, checkpoint_as_parquet

# Assumed share of clean documents among those with a toxic term, relative to their overall share.
_CLEAN_USE = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for the labelled sample and the lexicon, and model hyperparameters."""

    max_labels: int = 20_000
    max_terms: int = 100_000
    n_trees: int = 16
    max_depth: int = 3
    step_size: float = 0.3
    calibration_share: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, classifier and calibrator, or only a base rate if labels are too few."""

    base_rate: float
    lexicon: pa.Table | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Fit a model predicting ``toxic`` from the ``text`` of at most ``max_labels`` documents.

        Null and conflicting labels are ignored, and near-duplicates are removed. The classifier and
        calibrator are fitted on separate splits. If the training split lacks either class, every
        text is scored with the sample's toxic base rate, which is 0 when there are no labels.
        """
        sample = _build_training_sample(docs, labels, config)
        class_counts = sample.groupBy("label", "calibrates").count().collect()
        n_toxic = sum(row["count"] for row in class_counts if row.label)
        base_rate = n_toxic / max(1, sum(row["count"] for row in class_counts))
        if sum(not row.calibrates for row in class_counts) < 2:
            return cls(base_rate)

        # Contribution of one toxic or clean document containing a term to that term's
        # log-likelihood ratio (toxic vs. neutral).
        llr_weights = {
            True: math.log((1 - _CLEAN_USE * (1 - base_rate)) / base_rate),
            False: math.log(_CLEAN_USE),
        }
        lexicon = _learn_lexicon(sample, llr_weights, config.max_terms)
        # Subtract each document's own contribution (leave-one-out) to avoid target leakage.
        examples = union_by_name(
            sample.filter(F.col("label") == label).select(
                F.col("label").cast("double"),
                "calibrates",
                _feature_vector(lexicon, -weight),
            )
            for label, weight in llr_weights.items()
        )
        examples = checkpoint(examples.hint("rebalance"))
        trees = GBTClassifier(
            maxIter=config.n_trees,
            maxDepth=config.max_depth,
            stepSize=config.step_size,
            minInstancesPerNode=2,
            seed=config.seed,
        ).fit(examples.filter("NOT calibrates"))
        return cls(
            base_rate, lexicon, trees, _calibrate(trees, examples.filter("calibrates"))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted``, replacing existing columns with those names.

        The full ``text`` is the only input, and null is treated as empty. Rows are scored
        independently, so identical texts get the same score. Empty input returns an empty result.
        """
        if self.trees is None:
            scored = docs.withColumn("score", F.lit(self.base_rate))
        else:
            tmp_col = unused_column_name(docs)
            raw_scores = _with_raw_scores(
                self.trees,
                docs.withColumn(tmp_col, _feature_vector(self.lexicon)),
                tmp_col,
            )
            calibration = (
                self.calibration.copy()
                .setFeaturesCol(tmp_col)
                .setPredictionCol("score")
            )
            scored = calibration.transform(raw_scores.drop("score")).drop(tmp_col)
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    sample = sample_labels(labels, "toxic", config.max_labels, config.seed)
    labelled = docs.select("doc_id", "text").join(sample, "doc_id")
    unique_docs = first_per_group(labelled, ["doc_id"], ["text"])
    # Drop near-duplicates: many copies of one toxic text would make its rarer words look toxic.
    hashed_docs = unique_docs.withColumn(
        "signature", text_udf(_min_trigram_hash, "long", "text")
    )
    split_value = deterministic_uniform(config.seed, "calibration", "doc_id")
    return checkpoint_as_parquet(
        first_per_group(hashed_docs, ["signature", "label"], ["doc_id"]).select(
            "text",
            "label",
            (split_value < config.calibration_share).alias("calibrates"),
        )
    )


def _min_trigram_hash(texts: pa.Array) -> pa.Array:
    """Return the MinHash of each text's word trigrams, which most near-duplicates share."""
    words = Words.of(texts)
    hashes = word_hashes = words.hashes()
    has_previous = np.diff(words.owners, prepend=-1) == 0
    for _ in range(2):
        hashes = splitmix64(np.roll(hashes, 1) * has_previous) + word_hashes
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, words.owners, hashes.view(np.int64))
    return pa.array(min_hashes)


def _learn_lexicon(
    sample: DataFrame, llr_weights: dict[bool, float], max_terms: int
) -> pa.Table:
    """Return the top terms by ``evidence``, down to one clean document below the threshold."""
    count_terms = partial(map, toxic_features.count_terms)
    term_evidence = union_by_name(
        map_text_partitions(
            sample.filter(F.col("label") == label), count_terms, "term string, n long"
        ).withColumn("evidence", F.col("n") * weight)
        for label, weight in llr_weights.items()
    )
    return (
        term_evidence.groupBy("term")
        .agg(F.round(F.sum("evidence"), 6).alias("evidence"))
        .filter(F.col("evidence") - llr_weights[False] >= toxic_features.SUSPECTED)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )


def _feature_vector(lexicon: pa.Table, evidence_offset: float = 0.0) -> Column:
    adjusted = lexicon.set_column(
        1, "evidence", pc.add(lexicon["evidence"], evidence_offset)
    )
    extract_features = partial(toxic_features.measure, lexicon=adjusted)
    return array_to_vector(text_udf(extract_features, "array<double>", "text")).alias(
        "features"
    )


def _with_raw_scores(
    trees: GBTClassificationModel, df: DataFrame, features_col: str
) -> DataFrame:
    """Replace the vectors in ``features_col`` with the uncalibrated toxicity probability."""
    prob_col = unused_column_name(df)
    model = trees.copy().setFeaturesCol(features_col).setProbabilityCol(prob_col)
    scored = model.setRawPredictionCol("").setPredictionCol("").transform(df)
    return scored.withColumn(features_col, vector_to_array(F.col(prob_col))[1]).drop(
        prob_col
    )


def _calibrate(
    trees: GBTClassificationModel, examples: DataFrame
) -> IsotonicRegressionModel:
    """Fit an isotonic regression from raw scores to labels, anchored at (0, 0) and (1, 1)."""
    anchors = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id)", "double(id)"
    )
    points = _with_raw_scores(trees, examples, "features").select("features", "label")
    return IsotonicRegression().fit(points.union(anchors))
