"""Approximate nearest-neighbour search by cosine similarity, using a random-projection forest.

The forest is fitted on a bounded sample and assigns every row to one leaf per tree. Each query
probes leaves in priority order, is shuffled to the candidates in those leaves, and scores them
exactly. The number of leaves to probe depends on the data, so it is calibrated beforehand.

To handle skew, leaves with many rows or queries are split into a grid of bounded blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.llm.frames import bounded_sample
from tenderlens.llm.projection_forest import Forest
from tenderlens.operators.joins import broadcast_if_small
from tenderlens.scratch import checkpoint_as_parquet

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_VECTORS_PER_STEP = 1024


@dataclass(frozen=True)
class ForestSearchConfig:
    """Settings for building and searching the forest.

    The forest is fitted on at most ``sample_rows`` rows, which also bounds its size.
    ``leaves_per_query`` defaults to the smallest value that reaches ``target_recall`` against
    brute-force search on at most ``calibration_queries`` queries. The block sizes limit the work
    per group and do not affect results.
    """

    n_trees: int = 4
    sample_rows: int = 2**16
    leaves_per_query: int | None = None
    target_recall: float = 0.97
    calibration_queries: int = 256
    block_rows: int = 2048
    block_queries: int = 1024
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: ForestSearchConfig = ForestSearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    cosine similarity in double precision. Ranks start at 1, with ties broken by the smaller id.
    Rows with the query's own id are excluded. A query returns fewer than ``k`` rows only if no
    more exist.

    Rows are dropped if the id is null, if the vector is null, zero or has a null or non-finite
    component, or if its dimension is not the most common one. Duplicate ids count once, with their
    best score. If either input is empty, the result is empty.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    dimension_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dimensions, n_vectors = dimension_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    has_expected_dimensions = F.size("embedding") == dimensions
    vectors = vectors.filter(has_expected_dimensions)
    queries = queries.filter(has_expected_dimensions)

    sample = bounded_sample(
        vectors, "vec_id", config.sample_rows, n_vectors, config.seed
    ).toArrow()
    sample = sample.take(np.unique(sample["vec_id"], return_index=True)[1])
    # A leaf size of about 2 * sqrt(n_vectors) balances traversal cost against scoring cost.
    depth = math.ceil(math.log2(max(2, min(math.sqrt(n_vectors) / 2, len(sample) / 8))))
    forest = Forest.grow(
        _to_unit_vectors(sample["embedding"], dimensions),
        config.n_trees,
        depth,
        config.seed,
    )
    n_leaves = config.leaves_per_query or _estimate_leaves_for_recall(
        vectors, queries, k, forest, config
    )

    def select_probe_leaves(block: np.ndarray) -> list[list[int]]:
        return [forest.best_leaves(query, n_leaves, min_rows=k + 1) for query in block]

    def rerank(block: pa.Table) -> pa.Table:
        is_query = block["is_query"]
        return _top_matches(
            block.filter(is_query), block.filter(pc.invert(is_query)), k, dimensions
        )

    indexed_vectors = _checkpoint_with_leaves(vectors, dimensions, forest.leaves)
    probes = _checkpoint_with_leaves(queries, dimensions, select_probe_leaves)
    blocks = _build_join_blocks(indexed_vectors, probes, config).groupBy(
        "leaf", "row_part", "query_part"
    )
    return _merge_and_rank_matches(blocks.applyInArrow(rerank, _MATCH_SCHEMA), k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_vectors = df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.select(F.col("vec_id").cast("long"), "embedding")


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two so squares cannot overflow."""
    values = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(-1, dimensions)
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    return np.ldexp(values, -exponents)


def _to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    vectors = _to_scaled_matrix(embeddings, dimensions)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _checkpoint_with_leaves(
    df: DataFrame, dimensions: int, find_leaves: Callable[[np.ndarray], Iterable]
) -> DataFrame:
    """Checkpoint rows with their ``leaves`` and a ``salt`` that differs even between duplicates."""

    def assign_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_STEP):
                vectors = _to_unit_vectors(
                    batch[start : start + _VECTORS_PER_STEP], dimensions
                )
                yield pa.array(list(find_leaves(vectors)), pa.list_(pa.int32()))

    leaves = F.arrow_udf(assign_leaves, "array<int>")("embedding")
    salt = F.xxhash64(F.monotonically_increasing_id())
    return checkpoint_as_parquet(df.withColumns({"leaves": leaves, "salt": salt}))


def _build_join_blocks(
    indexed_vectors: DataFrame, probes: DataFrame, config: ForestSearchConfig
) -> DataFrame:
    """Salt each leaf into a grid of blocks, with each of its row-query pairs in exactly one."""
    is_query = F.col("is_query")
    entries = (
        indexed_vectors.withColumn("is_query", F.lit(False))
        .union(probes.withColumn("is_query", F.lit(True)))
        .select(
            "vec_id", "embedding", "is_query", "salt", F.explode("leaves").alias("leaf")
        )
    )
    grid_sizes = broadcast_if_small(
        entries.groupBy("leaf")
        .agg(
            F.ceil(F.count_if(~is_query) / config.block_rows).alias("row_parts"),
            F.ceil(F.count_if(is_query) / config.block_queries).alias("query_parts"),
        )
        .filter("row_parts > 0 AND query_parts > 0")
    )

    def salt_or_replicate(count_column: str, is_salted: Column) -> Column:
        salted_part = F.array(F.pmod("salt", count_column))
        return F.explode(
            F.when(is_salted, salted_part).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    return (
        entries.join(grid_sizes, "leaf")
        .withColumn("row_part", salt_or_replicate("row_parts", ~is_query))
        .withColumn("query_part", salt_or_replicate("query_parts", is_query))
        .drop("row_parts", "query_parts", "salt")
    )


def _top_matches(
    queries: pa.Table, candidates: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Score all query-candidate pairs and return each query's top ``k`` distinct ids."""
    candidates = candidates.sort_by("vec_id")
    query_matrix, candidate_matrix = (
        _to_scaled_matrix(table["embedding"], dimensions)
        for table in (queries, candidates)
    )
    # Unlike matmul, einsum sums every pair in the same order, so identical vectors tie exactly.
    scores = np.einsum("qd,rd->qr", query_matrix, candidate_matrix)
    scores /= np.outer(
        np.linalg.norm(query_matrix, axis=1), np.linalg.norm(candidate_matrix, axis=1)
    )

    query_ids = queries["vec_id"].to_numpy()
    candidate_ids, first_indices = np.unique(
        candidates["vec_id"].to_numpy(), return_index=True
    )
    if len(candidate_ids) < len(candidates):
        scores = np.maximum.reduceat(scores, first_indices, axis=1)
    scores[query_ids[:, None] == candidate_ids] = -np.inf

    matches = []
    query_indices = np.arange(len(query_ids))
    for _ in range(min(k, len(candidate_ids))):
        best = scores.argmax(axis=1)
        columns = {
            "query_id": query_ids,
            "vec_id": candidate_ids[best],
            "score": scores[query_indices, best],
        }
        matches.append(pa.table(columns).filter(np.isfinite(columns["score"])))
        scores[query_indices, best] = -np.inf
    return pa.concat_tables(matches).combine_chunks()


def _merge_and_rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Deduplicate matches, as several trees may find the same row, and rank each query's top ``k``."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _estimate_leaves_for_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    forest: Forest,
    config: ForestSearchConfig,
) -> int:
    """Estimate from a sample of queries how many leaves to probe to reach the target recall."""
    sample_size = config.calibration_queries
    sample = bounded_sample(
        queries, "vec_id", sample_size, queries.count(), config.seed
    ).toArrow()

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _top_matches(
                sample, pa.table(batch), k, forest.dimensions
            ).to_batches()

    ground_truth = F.broadcast(
        _merge_and_rank_matches(
            vectors.mapInArrow(search_brute_force, _MATCH_SCHEMA), k
        )
    )
    true_neighbours = (
        vectors.join(ground_truth, "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .toArrow()
    )
    query_ids = true_neighbours["query_id"].to_numpy()
    neighbour_leaves = forest.leaves(
        _to_unit_vectors(true_neighbours["embedding"], forest.dimensions)
    )
    query_vectors = _to_unit_vectors(sample["embedding"], forest.dimensions)
    required_probes = [config.n_trees]
    for query_id, query in zip(sample["vec_id"].to_numpy(), query_vectors):
        leaf_ranks = np.argsort(list(forest.visit(query))) + 1
        required_probes.extend(
            leaf_ranks[neighbour_leaves[query_ids == query_id]].min(axis=1)
        )
    return max(
        config.n_trees,
        int(np.quantile(required_probes, config.target_recall, method="higher")),
    )
