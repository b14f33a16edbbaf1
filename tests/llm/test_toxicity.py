"""Test toxicity scores against held-out labels. The abusive texts are synthetic test data."""

import math
import zlib
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenderlens.llm import queries, toxic_features
from tenderlens.llm.toxicity import ToxicityModel
from tests.builders import make_df
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

LABELS_SCHEMA = "doc_id long, toxic int"


def make_synthetic_corpus(size: int) -> tuple[list[str], list[int]]:
    """Return texts and labels. Every fifth text has known insults or words with the stem "zorg"."""
    rng, texts = Random(8), []
    for doc_id in range(size):
        insults = rng.choice(
            ["idiot moron", f"zorg{prose(rng, 1)} Zorg{prose(rng, 1)}."]
        )
        texts.append(
            f"{prose(rng, rng.randint(5, 120))} {'' if doc_id % 5 else insults}"
        )
    return texts, [int(doc_id % 5 == 0) for doc_id in range(size)]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts, labels = make_synthetic_corpus(500)
    return ToxicityModel.fit(
        documents(spark, texts), make_df(spark, LABELS_SCHEMA, enumerate(labels))
    )


def test_features_match_hand_computed_values():
    lexicon = pa.table({"term": ["zorg-", "blah"], "evidence": [20.0, 6.0]})
    texts = pa.array(["thank you", "Zorgs, YOU ARE an 1d10t!! blah blah ok", ""])
    _, features, empty_features = toxic_features.measure(texts, lexicon).to_pylist()
    assert dict(zip(toxic_features.FEATURES, features, strict=True)) == pytest.approx(
        {
            "log_words": math.log(8),
            "insult_hits": 1,
            "insult_density": 1 / 8,
            "established_hits": 2,
            "established_density": 2 / 8,
            "suspected_hits": 4,
            "suspected_density": 4 / 8,
            "strongest_evidence": 20,
            "second_person_density": 1 / 8,
            "second_person_proximity": 1 + 1 / 3 + 1 / 4 + 1 / 5,
            "capitals_rate": 2 / 8,
            "punctuation_rate": 2 / 8,
            "obfuscation_rate": 1 / 8,
        }
    )
    assert set(empty_features) == {0}


def test_counts_each_term_once_per_document():
    counts = toxic_features.count_terms(
        pa.array(["Zorgs zorgs, z0rga", "zorg", ""])
    ).to_pydict()
    expected = {"zorgs": 1, "zorga": 1, "zorg": 1, "zorg-": 2, "zorgs-": 1, "zorga-": 1}
    assert dict(zip(counts["term"], counts["n"], strict=True)) == expected


def test_detects_unseen_and_obfuscated_insults(spark, model):
    filler = prose(Random(9), 40)
    texts = [f"{filler} zorgix zorgul", f"{filler} 1d10t s.t.u.p.i.d", filler]
    scored = model.score(documents(spark, texts)).orderBy("doc_id")
    assert [row.predicted for row in scored.collect()] == [1, 1, 0]


def test_scores_edge_case_rows(spark, model):
    docs = documents(spark, [*EDGE_CASE_TEXTS, prose(Random(1), 200_000)])
    scored = model.score(
        corpus.with_clashing_columns(docs, ["score", "prediction", "probability"])
    )
    corpus.assert_input_columns_preserved(scored)
    assert (
        scored.filter("score >= 0 AND score < 0.5 AND predicted = 0").count()
        == docs.count()
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_predicts_held_out_rows_without_label_leakage(spark, tmp_path):
    texts, labels = make_synthetic_corpus(600)
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(600)]
    corrupted_labels = enumerate(
        label ^ is_held_out for label, is_held_out in zip(labels, held_out)
    )
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, LABELS_SCHEMA, corrupted_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    scored = queries.toxicity_scores(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.held_out for row in scored] == held_out
    squared_errors = [
        (row.score - labels[row.doc_id]) ** 2 for row in scored if row.held_out
    ]
    assert sum(squared_errors) / len(squared_errors) < 0.02


def test_accuracy_on_held_out_sample(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    scored = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(scored.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert positive_rates[1] >= 0.6 and positive_rates[0] <= 0.05


@pytest.mark.parametrize(
    "labels, score", [([], 0.0), ([(0, 0), (1, None)], 0.0), ([(3, 1)], 1.0)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scored = ToxicityModel.fit(docs, make_df(spark, LABELS_SCHEMA, labels)).score(docs)
    assert {row.score for row in scored.collect()} == {score}
