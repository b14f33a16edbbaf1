"""Tests for importance resampling against its definition and held-out labels."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderlens.llm.importance import ImportanceModel, classify_quality, resample
from tenderlens.llm.queries import read_table
from tests.builders import make_df
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

UNIFORM_MODEL = ImportanceModel(np.zeros(8), horizon=256)


def test_small_sample_matches_target_distribution(spark):
    raw = documents(spark, ["rare"] * 8_000 + ["common"] * 32_000)
    model = ImportanceModel.fit(
        raw, documents(spark, ["rare", "common"] * 10_000), buckets=61
    )
    sample = resample(raw, model, share=0.02).where("kept").toPandas()
    assert len(sample) == 800
    assert (sample.text == "rare").mean() == pytest.approx(0.5, abs=0.06)
    log_ratios = {"rare": math.log(0.5 / 0.2), "common": math.log(0.5 / 0.8)}
    assert dict(zip(sample.text, sample.log_weight)) == pytest.approx(
        log_ratios, abs=0.02
    )


def test_keeps_exactly_top_gumbel_keys_regardless_of_partitioning(spark, at_scale):
    rng = Random(4)
    regular_texts = [prose(rng, 30) for _ in range(93)]
    docs = documents(spark, [*EDGE_CASE_TEXTS, prose(rng, 200_000), *regular_texts])
    model = ImportanceModel.fit(docs, docs.where("doc_id % 2 = 0"))
    first, second = (
        resample(docs.repartition(n), model, 0.3)
        .drop("text")
        .orderBy("gumbel_key")
        .collect()
        for n in (1, 5)
    )
    assert first == second
    assert [row.kept for row in first] == [False] * 70 + [True] * 30
    assert {row.log_weight for row in first if row.doc_id < 3} == {0}


def test_duplicate_rows_are_kept_or_dropped_together(spark):
    docs = make_df(
        spark, "doc_id long, text string", [(None, None)] * 3 + [(1, "a")] * 3
    )
    kept_counts = [
        resample(docs, UNIFORM_MODEL, share).where("kept").count()
        for share in (0, 0.1, 1)
    ]
    assert kept_counts == [0, 3, 6]


def test_quality_classifier_generalises_to_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    classified = classify_quality(docs, labels.where(~is_held_out))
    held_out = classified.join(labels.where(is_held_out), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.15


def test_detects_noise_by_structure_in_out_of_vocabulary_text(spark):
    # Synthetic noise: all-caps exclamations, menu-style separators and repeated words.
    corruptions = [
        lambda w: f"{w.upper()}!",
        lambda w: f"{w} |",
        lambda w: f"{w} {w} {w}",
    ]
    rng = Random(7)
    clean = [prose(rng, 80) for _ in range(200)]
    noisy = [
        " ".join(map(corrupt, text.split()))
        for corrupt in corruptions
        for text in clean[:10]
    ]
    model = ImportanceModel.fit(
        documents(spark, clean + noisy), documents(spark, clean)
    )

    oov_words = [f"qx{word}" for word in prose(rng, 80).split()]
    texts = [" ".join(map(corrupt, oov_words)) for corrupt in (str, *corruptions)]
    scored = documents(spark, texts).select("doc_id", model.log_weight("text"))
    clean_weight, *noisy_weights = (weight for _, weight in sorted(scored.collect()))
    assert clean_weight > max(noisy_weights) + 30


def test_keeps_all_rows_without_positive_labels(spark):
    docs = corpus.with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS), ["kept", "log_weight"]
    )
    classified = classify_quality(
        docs, make_df(spark, "doc_id long, quality int", [(0, 0), (99, 1)])
    )
    corpus.assert_input_columns_preserved(classified)
    assert classified.where("kept").count() == len(EDGE_CASE_TEXTS)


def test_empty_input_returns_empty_result(spark):
    labels = make_df(spark, "doc_id long, quality int", [(0, 1)])
    assert classify_quality(documents(spark, []), labels).isEmpty()
