"""Test the language model against a brute-force suffix tree and probability invariants."""

import math
import pickle
import subprocess
import sys
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tenderlens import scratch
from tenderlens.llm import packets, queries, suffix_tree
from tenderlens.llm.suffix_tree import LanguageModel, TreeSettings
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lower_ascii, prose, split_words

END_TOKEN = None


class BruteForceTree:
    """Brute-force reference implementation of LanguageModel."""

    def __init__(self, texts: list[str | None], settings: TreeSettings):
        self.depth = settings.max_depth
        self.counts = Counter(
            (*history[start:], token)
            for text in texts
            for history, token in self.events(text)
            for start in range(len(history) + 1)
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
        self.estimates = defaultdict(dict)
        for (*context, token), count in self.counts.items():
            if context and self.counts[*context,] >= settings.min_count:
                self.estimates[*context,][token] = (count - 0.75) / self.counts[
                    *context,
                ]

        self.states = {()}
        for context, probs in self.estimates.items():
            divergence = (1 - sum(probs.values())) * math.log(self.backoff(context))
            divergence += sum(
                p * math.log(p / self.chance(context[1:], t)) for t, p in probs.items()
            )
            bic_penalty = len(probs) * math.log(self.total) / 2 / self.counts[context]
            if divergence >= max(settings.min_divergence, bic_penalty):
                self.states |= {context[start:] for start in range(len(context))}

    def events(self, text: str | None) -> list[tuple[tuple, str | None]]:
        tokens = (END_TOKEN, *split_words(lower_ascii(text)), END_TOKEN)
        return [
            (tokens[max(0, i - self.depth) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def backoff(self, context: tuple) -> float:
        probs = self.estimates[context]
        return (1 - sum(probs.values())) / (
            1 - sum(self.chance(context[1:], t) for t in probs)
        )

    def chance(self, context: tuple, token: str | None) -> float:
        if not context:
            return (self.counts[token,] + 0.1) / self.total
        prob = self.estimates[context].get(token)
        return prob or self.backoff(context) * self.chance(context[1:], token)

    def scores(self, text: str | None) -> tuple:
        def find_state(history: tuple) -> tuple:
            return history if history in self.states else find_state(history[1:])

        events = self.events(text)
        n_known = sum(self.counts[token,] > 0 for _, token in events)
        base_score = sum(math.log10(self.chance((), token)) for _, token in events)
        score = sum(
            math.log10(self.chance(find_state(history), token))
            for history, token in events
        )
        return len(events), n_known, self.tokens, base_score, score


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate random texts in which some words depend on the word three positions earlier."""
    rng = Random(7)

    def sample_phrase() -> str:
        return rng.choice(
            ["If X y then", "unless x Y else", prose(rng, 5), prose(rng, 2)]
        )

    regular_texts = [
        " ".join(sample_phrase() for _ in range(rng.randrange(20))) for _ in range(300)
    ]
    return regular_texts + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(
    "settings", [TreeSettings(), TreeSettings(2, hot_frequency=0.002)]
)
def test_scores_match_brute_force(spark, at_scale, texts, settings):
    model = LanguageModel.fit(documents(spark, texts[40:]), settings)
    reference = BruteForceTree(texts[40:], settings)
    assert (
        1
        < len(reference.states) - 1
        == model.contexts().count()
        < len(reference.estimates)
    )
    expected = [(i, *reference.scores(text)) for i, text in enumerate(texts)]
    assert_same_rows(model.score(documents(spark, texts)), expected)


@pytest.mark.parametrize("max_depth", [0, 3])
def test_fit_scores_training_rows_with_duplicate_and_null_ids(
    spark, texts, monkeypatch, max_depth
):
    monkeypatch.setattr(packets, "RECORDS_PER_BUCKET", 200)
    monkeypatch.setattr(packets, "RECORDS_PER_WAVE", 8000)
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "b a"),
        (None, None),
        (None, "If X y then"),
    ]
    docs = make_df(spark, "doc_id long, text string", rows)
    settings = TreeSettings(max_depth)
    model = LanguageModel.fit(docs, settings, with_scores=True)
    reference = BruteForceTree([text for _, text in rows], settings)
    assert model.pairs.trunk.depths[-1] == max_depth
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    assert_same_rows(model.train_scores, expected)
    assert_same_rows(model.score(docs), expected)


def test_routes_each_token_to_its_branch_at_most_once(
    spark, texts, tmp_path, monkeypatch
):
    sent_counts = []
    original_send = suffix_tree._BranchRouter._send

    def count_and_send(*args, **kwargs):
        tokens = original_send(*args, **kwargs)
        sent_counts.append(len(packets.unpack(tokens.toArrow(), "token", np.int32)))
        return tokens

    monkeypatch.setattr(suffix_tree._BranchRouter, "_send", count_and_send)
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    scored = queries.language_model_scores(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in scored) == list(range(len(texts)))
    assert 0 < sum(sent_counts) <= sum(row.n_tokens for row in scored)


def test_fit_skips_lookup_of_already_counted_pairs(spark, monkeypatch):
    monkeypatch.setattr(
        suffix_tree, "_meet", lambda *_: pytest.fail("Pairs were sent again.")
    )
    model = LanguageModel.fit(documents(spark, ["a b", "a"]), with_scores=True)
    assert_same_rows(model.train_scores.select("doc_id", "n_known"), [(0, 3), (1, 2)])


def test_retains_rare_context_in_large_corpus(spark):
    predictive_phrases = ["if x y then", "unless x y else"]
    texts = ["a b " * 50_000] * 25 + predictive_phrases * 12 + ["open sesame"] * 4
    reference = BruteForceTree(texts, TreeSettings())
    assert ("open",) in reference.states
    eval_texts = [*predictive_phrases, "open sesame", "open a b"]
    expected = [(i, *reference.scores(text)) for i, text in enumerate(eval_texts)]
    model = LanguageModel.fit(documents(spark, texts))
    assert_same_rows(model.score(documents(spark, eval_texts)), expected)


def test_retains_context_with_only_rare_successors_across_batches(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(packets, "RECORDS_PER_WAVE", 8000)
    texts, settings = texts + ["either this", "either that"] * 3, TreeSettings(
        2, 4, 0.002
    )
    reference = BruteForceTree(texts, settings)
    assert (
        "either",
    ) in reference.states and reference.tokens > packets.RECORDS_PER_WAVE
    docs = documents(spark, texts)
    expected = [(i, *reference.scores(text)) for i, text in enumerate(texts)]
    assert_same_rows(LanguageModel.fit(docs, settings).score(docs), expected)


def test_scratch_usage_stays_below_twice_input_size(spark, tmp_path, monkeypatch):
    rng = Random(3)
    scratch_sizes = []
    original_write = DataFrameWriter.parquet
    texts = [
        " ".join(f"w{rng.randrange(2000)}" for _ in range(500)) for _ in range(150)
    ] * 4

    def write_and_measure(*args, **kwargs):
        original_write(*args, **kwargs)
        scratch_sizes.append(
            sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        )

    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    docs = documents(spark, texts)
    reference = BruteForceTree(texts, TreeSettings())
    expected = [(i, *reference.scores(text)) for i, text in enumerate(texts)]
    assert_same_rows(LanguageModel.fit(docs).score(docs), expected)
    assert 0 < max(scratch_sizes) < 2 * sum(map(len, texts))


def test_tasks_unpickle_without_tenderlens_installed(spark, monkeypatch):
    payloads, original_dumps = [], cloudpickle.dumps

    def dump_and_capture(*args):
        payloads.append(original_dumps(*args))
        return payloads[-1]

    monkeypatch.setattr(cloudpickle, "dumps", dump_and_capture)
    docs = documents(spark, ["a b"])
    model = LanguageModel.fit(docs)
    assert model.contexts().isEmpty() and model.score(docs).count() == 1 and payloads
    assert LanguageModel.fit(docs, with_scores=True).train_scores.count() == 1
    script = (
        "import pickle, sys; sys.modules['tenderlens'] = None;"
        "list(map(pickle.loads, pickle.load(sys.stdin.buffer)))"
    )
    subprocess.run(
        [sys.executable, "-c", script], input=pickle.dumps(payloads), check=True
    )


@pytest.mark.parametrize("max_depth", [0, 4])
def test_small_model_scores_larger_corpus_in_small_buckets(
    spark, texts, monkeypatch, max_depth
):
    monkeypatch.setattr(packets, "RECORDS_PER_BUCKET", 60)
    monkeypatch.setattr(packets, "RECORDS_PER_WAVE", 4000)
    settings = TreeSettings(max_depth)
    model = LanguageModel.fit(documents(spark, texts[:60]), settings)
    reference = BruteForceTree(texts[:60], settings)
    counts = [(reference.counts[state],) for state in reference.states if state]
    assert_same_rows(model.contexts().select("count"), counts)
    expected = [(i, *reference.scores(text)) for i, text in enumerate(texts)]
    assert_same_rows(model.score(documents(spark, texts)), expected)


@pytest.mark.parametrize(
    "values", [[], [0], [255, 1], [256, 2**24], [2**40], [-1, 2**63 - 1]]
)
def test_compression_round_trips_integers_of_any_width(values):
    assert (
        packets.decompress(packets.compress(np.array(values, np.int64))).tolist()
        == values
    )


@pytest.mark.parametrize("large", [9, 2**60 - 1, 2**62])
def test_counts_keys_of_any_width(large):
    result = suffix_tree._tally(np.array([large, 0, large, 3]))
    assert [column.tolist() for column in result] == [
        [0, 3, large],
        [2, 0, 2, 1],
        [1, 1, 2],
    ]


def test_probabilities_sum_to_one_and_only_predictive_long_contexts_are_retained(texts):
    reference = BruteForceTree(texts, TreeSettings())
    assert ("if", "x", "y") in reference.states and (
        "then",
        "if",
        "x",
    ) not in reference.states
    tokens = [
        "an unknown word",
        *(ngram[0] for ngram in reference.counts if len(ngram) == 1),
    ]
    for state in reference.states:
        assert sum(reference.chance(state, token) for token in tokens) == pytest.approx(
            1
        )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scored = queries.language_model_scores(spark, sample_dir).filter("held_out")
    count, base_score, score = scored.agg(
        F.count("*"), F.sum("base_score"), F.sum("score")
    ).first()
    assert count > 50 and base_score < score < 0


def test_handles_null_ids_very_long_text_and_clashing_columns(spark):
    rows = [(None, "a b " * 400_000), (None, "b a"), (None, "b a")]
    docs = make_df(spark, "doc_id long, text string", rows)
    scored = LanguageModel.fit(docs).score(
        corpus.with_clashing_columns(docs, ["score", "word"])
    )
    corpus.assert_input_columns_preserved(scored)
    assert_same_rows(
        scored.filter("score < 0").select("n_known"), [(800_001,), (3,), (3,)]
    )


def test_fit_with_scores_preserves_input_columns(spark):
    docs = corpus.with_clashing_columns(
        documents(spark, ["a b", None]), ["score", "row", "slice"]
    )
    model = LanguageModel.fit(docs, with_scores=True)
    corpus.assert_input_columns_preserved(model.train_scores)
    assert model.train_scores.schema == model.score(docs).schema


def test_handles_empty_input(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert_same_rows(model.score(documents(spark, ["a b"])), [(0, 3, 0, 0, 0.0, 0.0)])
    assert model.score(documents(spark, [])).isEmpty()
    assert LanguageModel.fit(
        documents(spark, []), with_scores=True
    ).train_scores.isEmpty()
