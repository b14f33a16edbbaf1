"""Test repetition metrics against a brute-force reference."""

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from tenderlens.llm.repetition import NGRAM_COVERAGE_LIMITS, measure_repetition
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, split_words
from tests.plans import physical_plan


def brute_force_repetition_stats(text: str | None) -> tuple:
    words = split_words(text)
    word_chars = sum(map(len, words))

    def find_repeated_positions(n: int, include_first: bool) -> set[int]:
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        first_index = {g: i for i, g in reversed(list(enumerate(ngrams)))}
        starts = (
            i
            for i, g in enumerate(ngrams)
            if counts[g] > 1 and (include_first or i > first_index[g])
        )
        return {start + offset for start in starts for offset in range(n)}

    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    line_chars = sum(
        (n - 1) * len("".join(split_words(line))) for line, n in line_counts.items()
    )
    ngram_chars = [
        sum(len(words[i]) for i in find_repeated_positions(n, False))
        for n in NGRAM_COVERAGE_LIMITS
    ]
    coverages = [
        repeated_chars / max(word_chars, 1)
        for repeated_chars in (line_chars, *ngram_chars)
    ]
    n_repeated_words = len(find_repeated_positions(5, True))
    base_failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    within_limits = all(
        c <= limit
        for c, limit in zip(coverages, [0.2, *NGRAM_COVERAGE_LIMITS.values()])
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        word_chars,
        n_symbols,
        line_counts.total() - len(line_counts),
        n_repeated_words,
    )
    return (*counts, base_failed, within_limits and not base_failed, *coverages)


def test_metrics_match_brute_force(spark):
    rng = Random(1)
    fragments = ["a ", "bé ", "#|c ", "\n", "\r\n", "a b c d e ", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)),
    ]
    texts += [prose(rng, 60)] * 2 + [prose(rng, 200_000) + " x" * 40]
    metrics = measure_repetition(documents(spark, texts)).drop("text")
    assert_same_rows(
        metrics,
        [(i, *brute_force_repetition_stats(text)) for i, text in enumerate(texts)],
    )


def test_each_rule_rejects_independently(spark):
    def make_distinct_words(count: int) -> str:
        return " ".join(f"w{i}" for i in range(count))

    long_phrase = " ".join(letter * 30 for letter in "abcde")
    expected_flags = {
        make_distinct_words(9): (True, False),
        make_distinct_words(10): (False, True),
        f"a b c d e {make_distinct_words(40)} a b c d e": (False, True),
        f"a b c d e {make_distinct_words(39)} a b c d e": (True, False),
        f"{long_phrase} {make_distinct_words(60)} {long_phrase}": (False, False),
        f"{'x' * 50}\n{make_distinct_words(20)}\n{'x' * 50}": (False, False),
    }
    metrics = measure_repetition(documents(spark, expected_flags)).collect()
    assert {row.text: (row.base_failed, row.kept) for row in metrics} == expected_flags


def test_filter_evaluates_udf_once_without_shuffle(spark):
    docs = spark.range(3).select(F.col("id").cast("string").alias("text"))
    plan = physical_plan(measure_repetition(docs).filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_invalid_utf8_clashing_columns_and_empty_input(spark):
    invalid_docs = spark.range(1).selectExpr("string(x'61ff2062') AS text")
    metrics = measure_repetition(
        corpus.with_clashing_columns(invalid_docs, ["n_words", "kept"])
    )
    corpus.assert_input_columns_preserved(metrics)
    assert metrics.select("n_words", "word_chars", "kept").collect() == [(2, 3, False)]
    assert measure_repetition(documents(spark, [])).isEmpty()
