"""Test source targets against exact water-filling, and sample sizes against those targets."""

from collections import Counter
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest

from tenderlens.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from tests.plans import physical_plan

SCHEMA = "doc_id long, text string, source string"


def water_fill(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        level = Fraction(
            remaining_budget,
            sum(w for source, w in weights.items() if source not in capped),
        )
        over_cap = {
            source for source in sizes if weights[source] * level > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {s: float(min(3 * sizes[s], weights[s] * level)) for s in sizes}
        capped |= over_cap


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(3)
    counts = {
        "Z": 900,
        "a": 5,
        "b": 130,
        "é": 40,
        "\N{REPLACEMENT CHARACTER}": 300,
        "😀": 200,
    }
    sources = [
        source for source, count in (counts | {None: 60}).items() for _ in range(count)
    ]
    regular_rows = [
        (i, "w " * rng.randrange(80), source) for i, source in enumerate(sources)
    ]
    return [
        *regular_rows,
        *((None, text, "b") for text in EDGE_CASE_TEXTS),
        (-1, None, "without words"),
    ]


def test_plan_meets_water_filling_targets_within_tolerance(spark, at_scale, rows):
    docs = make_df(spark, SCHEMA, rows).repartition(5)
    plan = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    assert not any(
        name in physical_plan(plan) for name in ("Python", "Arrow", "Pandas")
    )

    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = [*sorted(set(sizes) - {None}), None]
    targets = water_fill(sizes, dict(zip(sorted_sources, cycle((1, 2, 3)))))
    assert (
        1
        < sum(targets[source] == 3 * size > 0 for source, size in sizes.items())
        < len(sizes)
    )

    plan_rows = plan.collect()
    assert len(plan_rows) == len(rows)
    for row in plan_rows:
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 40 for source, target in targets.items()
    )


def test_sampling_depends_on_seed_not_partitioning(spark, rows):
    docs = make_df(spark, SCHEMA, rows)
    weights = make_df(spark, "source string, weight int", [("Z", 1)])

    def sample_doc_ids(n_partitions: int, seed: int) -> list[int]:
        mixed = mix_sources(
            docs.repartition(n_partitions), weights, MixConfig(budget=0.2, seed=seed)
        )
        return sorted(row.doc_id for row in mixed.collect())

    assert (
        sample_doc_ids(1, seed=0)
        == sample_doc_ids(6, seed=0)
        != sample_doc_ids(6, seed=1)
    )


def test_budget_above_all_caps_repeats_rows_for_max_epochs(spark):
    docs = make_df(
        spark, SCHEMA, [(1, "a b", "x"), (1, "a b", "x"), (2, "c", None), (3, "d", "y")]
    )
    weights = make_df(
        spark, "source string, weight double", [("x", 1.0), (None, 9.0), ("y", 0.0)]
    )
    clashing_docs = corpus.with_clashing_columns(docs, ["size", "target", "copies"])
    mixed = mix_sources(clashing_docs, weights, MixConfig(budget=50, max_epochs=2))
    corpus.assert_input_columns_preserved(mixed)
    assert_same_rows(
        mixed.select("doc_id", "epoch"), [(i, e) for i in (1, 1, 2) for e in (0, 1)]
    )


def test_handles_empty_input(spark):
    docs = make_df(spark, SCHEMA, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3))).isEmpty()
