"""Tests that approximate statistics stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderlens.profiling import estimates, queries
from tenderlens.sources import datasets
from tests.builders import write_data_folder
from tests.comparison import assert_same_rows, reference_subquery, fetch_rows


@pytest.fixture(params=["sample_dir", "odd_dir", "empty"])
def data_dir(request, tmp_path) -> str:
    is_empty = request.param == "empty"
    return (
        write_data_folder(tmp_path)
        if is_empty
        else request.getfixturevalue(request.param)
    )


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    values_by_scope = defaultdict(list)
    query = f"SELECT year, value_euro_fin_2 AS v FROM {reference_subquery('raw_rows')} WHERE v > 0"
    for year, value in fetch_rows(data_dir, query):
        for scope in ["all"] if year is None else ["all", str(year)]:
            values_by_scope[scope].append(value)

    result = queries.approx_value_quantiles(spark, data_dir).collect()
    counts = [
        (s, p, len(values))
        for s, values in values_by_scope.items()
        for p in estimates.PERCENTILES
    ]
    assert_same_rows([row[:3] for row in result], counts)
    for scope, percentile, count, estimate in result:
        values = np.array(values_by_scope[scope])
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


def test_approx_column_cardinality_is_within_tolerance(spark, data_dir):
    query = f"""SELECT column_name, count(value_text), count(DISTINCT value_text)
                FROM {reference_subquery("raw_cells")} GROUP BY ALL"""
    counts_by_column = {name: counts for name, *counts in fetch_rows(data_dir, query)}
    result = queries.approx_column_cardinality(spark, data_dir).collect()
    assert len(result) == 38
    for name, non_null_count, estimate in result:
        exact_non_null, exact_distinct = counts_by_column.get(name, (0, 0))
        assert non_null_count == exact_non_null and is_within_tolerance(
            estimate, exact_distinct
        )


def assert_frequent_items_match(result, exact: Counter) -> None:
    total = exact.total()
    approx_counts = {name: estimate for name, estimate, _ in result}
    assert {row.named_rows for row in result} <= {total}
    assert {name for name, count in exact.items() if count >= 0.002 * total} <= set(
        approx_counts
    )
    for name, estimate in approx_counts.items():
        assert (
            exact[name] >= 0.001 * total
            and abs(estimate - exact[name]) <= 0.001 * total
        )


def test_approx_frequent_vendors_are_within_tolerance(spark, data_dir):
    query = "SELECT win_name, count(*) FROM award_rows WHERE win_name IS NOT NULL GROUP BY ALL"
    result = queries.approx_frequent_vendors(spark, data_dir).collect()
    assert_frequent_items_match(result, Counter(dict(fetch_rows(data_dir, query))))


def test_frequent_vendors_when_cardinality_exceeds_sketch_capacity(spark):
    name = (
        F.when(F.col("id") % 500 < 3, F.col("id") % 500)
        .otherwise(F.col("id"))
        .cast("string")
    )
    result_df = estimates.frequent_vendors(
        spark.range(200_000).select(name.alias("win_name"))
    )
    exact = Counter(str(n % 500 if n % 500 < 3 else n) for n in range(200_000))
    assert_frequent_items_match(result_df.collect(), exact)


def test_stratified_sample_is_uniform_and_deterministic(spark, data_dir):
    counts_by_year = defaultdict(dict)
    ref_sql = """SELECT year, id_notice_can, count(*) FROM award_rows
                 WHERE year IS NOT NULL AND id_notice_can IS NOT NULL GROUP BY ALL"""
    for year, notice_id, row_count in fetch_rows(data_dir, ref_sql):
        counts_by_year[year][notice_id] = row_count

    sample = queries.year_stratified_sample(spark, data_dir).collect()
    assert {row.year for row in sample} == set(counts_by_year)
    for year, counts in counts_by_year.items():
        sampled = {row.id_notice_can: row[2:] for row in sample if row.year == year}
        assert len(sampled) == min(len(counts), 200)
        assert sampled == {
            n: (counts[n], len(counts), len(counts) / len(sampled)) for n in sampled
        }
        if len(sampled) < len(counts):
            assert (
                0.35
                <= np.mean(np.array(list(sampled)) < np.median(list(counts)))
                <= 0.65
            )

    raw_df = datasets.award_rows(spark, data_dir)
    resampled_df = estimates.year_stratified_sample(raw_df.union(raw_df).repartition(5))
    assert_same_rows(
        resampled_df.select("year", "id_notice_can"), [row[:2] for row in sample]
    )
