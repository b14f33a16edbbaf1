"""Tests comparing the generic operators with brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderlens.operators import (
    graphs,
    joins,
    ordering,
    positions,
    quantiles,
    similarity,
)
from tenderlens.vendors.queries import buyer_vendor_rank
from tests.builders import make_df
from tests.comparison import assert_same_rows


@pytest.fixture(params=["small", "at_scale"])
def either_path(request) -> None:
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


def test_quantiles_match_numpy(spark, either_path):
    rng = random.Random(1)
    groups = {
        "spread": [rng.lognormvariate(10, 4) for _ in range(500)],
        "signed": [rng.gauss(0, 1e-3) for _ in range(101)] + [0.0, -0.0],
        "crowded": [1 + n * 2**-50 for n in range(300)] + [1.001],
        "tied": [5.0] * 400 + [1.0, 9.0],
        "single": [3.0],
        None: [-1e300, 1e300, 2.0, 4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {"least": 0.0, "median": 0.5, "p99": 0.99, "most": 1.0}
    result = quantiles.aggregate_with_quantiles(
        make_df(spark, "key string, value double", [*rows, ("empty", None)]),
        ["key"],
        "value",
        probabilities,
        [F.count("value").alias("n")],
    )
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(result, [*expected, ("empty", 0, None, None, None, None)])


def test_exact_quantiles_distinguish_adjacent_doubles(spark, at_scale):
    values = [1 + n * 2**-52 for n in range(2001)] + [0.999, 1.001, -math.inf, math.inf]
    df = make_df(spark, "value double", zip(values))
    assert (
        quantiles.exact_quantiles(df, [], "value", {"median": 0.5}).first()[0]
        == values[1000]
    )


def test_row_number_running_totals_and_lag(spark, either_path):
    rng = random.Random(2)
    rows = sorted(
        (rng.choice("aaab"), key, rng.random()) for key in rng.sample(range(999), 200)
    )
    df = make_df(
        spark, "kind string, key bigint, amount double", rng.sample(rows, len(rows))
    )
    order_by = ["kind", "key"]

    def append_column(values) -> list[tuple]:
        return [(*row, value) for row, value in zip(rows, values)]

    assert_same_rows(
        ordering.with_row_number(df, order_by, "n", start=5),
        append_column(itertools.count(5)),
    )
    totals_df = ordering.with_running_totals(df, order_by, {"total": F.col("amount")})
    assert_same_rows(
        totals_df, append_column(itertools.accumulate(row[2] for row in rows))
    )
    lagged_df = ordering.with_lag(df, order_by, F.col("key"), "previous", block_bits=2)
    assert_same_rows(lagged_df, append_column([None, *(row[1] for row in rows)]))


def test_dense_index_and_first_row_flags(spark, either_path):
    rng = random.Random(3)
    row_positions = sorted(
        {-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1, *rng.sample(range(400), 150)}
    )
    rows = [(rng.choice("abc"), position) for position in row_positions]
    df = make_df(spark, "key string, place bigint", rng.sample(rows, len(rows)))
    counters = defaultdict(lambda: itertools.count(1))
    indexed_by_key = [(key, position, next(counters[key])) for key, position in rows]

    assert_same_rows(
        positions.with_dense_index(df, "place", "n", within=["key"]), indexed_by_key
    )
    indexed_globally = [(*row, index) for index, row in enumerate(rows)]
    assert_same_rows(
        positions.with_dense_index(df, "place", "n", start=0), indexed_globally
    )
    flagged = [(key, position, index == 1) for key, position, index in indexed_by_key]
    assert_same_rows(
        positions.flag_first_rows(df, ["key"], "place", "is_first"), flagged
    )


def test_merge_summaries_and_null_safe_join_match_null_keys(spark):
    left = make_df(spark, "key string, x int", [("a", 1), (None, 2)])
    right = make_df(spark, "key string, y int", [("b", 3), (None, 4)])
    expected = [("a", 1, None), ("b", None, 3), (None, 2, 4)]
    assert_same_rows(joins.merge_summaries([left, right], ["key"]), expected)
    assert_same_rows(joins.null_safe_join(left, right, ["key"]), [(None, 2, 4)])


def test_connected_components_of_chain_star_and_ring(spark, either_path):
    chain = range(60)
    star = range(100, 160)
    ring = range(-5, 0)
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *itertools.pairwise([*ring, *ring]),
        (900, 900),
    ]
    components = defaultdict(list)
    for node, label in graphs.connected_components(
        make_df(spark, "a long, b long", edges)
    ).collect():
        components[label].append(node)
    assert sorted(map(sorted, components.values())) == [
        list(ring),
        list(chain),
        list(star),
        [900],
    ]


def brute_force_page_rank(weights: dict[tuple, int], iterations: int) -> list[tuple]:
    edges = [
        (*edge, weight)
        for pair, weight in weights.items()
        for edge in (pair, pair[::-1])
    ]
    strength = Counter()
    for node, _, weight in edges:
        strength[node] += weight
    scores = dict.fromkeys(strength, 1 / len(strength))
    for _ in range(iterations):
        previous_scores, scores = scores, dict.fromkeys(strength, 0.15 / len(strength))
        for source, target, weight in edges:
            scores[target] += 0.85 * previous_scores[source] * weight / strength[source]
    return [(node, strength[node], score) for node, score in scores.items()]


def test_page_rank_with_salted_hub_node(spark, at_scale):
    weights = {(0, leaf): leaf for leaf in range(1, 30)} | {(1, 2): 4, (40, 41): 1}
    edges = make_df(
        spark, "a long, b long, weight long", [(*k, w) for k, w in weights.items()]
    )
    ranked = graphs.page_rank(edges, iterations=5, links_per_part=4)
    assert_same_rows(ranked, brute_force_page_rank(weights, 5))


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_pairs_for_dense_isolated_and_long_words(spark, either_path):
    rng = random.Random(4)
    dense = {
        (rng.choice("xy"), "".join(rng.choices("aж\U00010428", k=rng.randint(1, 6))))
        for _ in range(300)
    }
    # Put each edit in its own group so that the pair cannot be found through a third word.
    word = "abcdefghij"
    edits = [
        word[:i] + "z" + word[i + skip :]
        for i in range(len(word) + 1)
        for skip in (0, 1)
    ]
    isolated = {(edited, text) for edited in edits for text in (word, edited)}
    words = sorted(dense | isolated | {("long", "x" * 3000), ("long", "x" * 2999)})

    df = make_df(spark, "kind string, word string", words)
    pairs = similarity.find_one_edit_pairs(df, ["kind"], "word")
    expected = [
        (kind, a, b)
        for (kind, a), (other_kind, b) in itertools.combinations(words, 2)
        if kind == other_kind and is_one_edit_apart(a, b)
    ]
    assert_same_rows(pairs.select("a.kind", "a.word", "b.word"), expected)
