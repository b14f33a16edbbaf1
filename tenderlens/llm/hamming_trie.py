"""Hamming distance self-join of 64-bit fingerprints using binary tries.

Trie nodes are traversed in pairs. A pair's distance grows by one whenever its nodes take different
branches, and a pair that exceeds the distance limit is pruned along with its descendants.

Fingerprints within ``d`` bits differ in at most ``d // 2`` bits of one of their halves. Two tries
are therefore built, one starting with each half, and the tighter limit applies to the first 32
levels (Mihov and Schulz, 2004). This finds every match while visiting about 1% of the node pairs.

The upper levels are traversed with Spark joins while either node of a pair is too large for one
task, so dense regions are partitioned more finely than sparse ones. The remaining levels are
traversed locally within tasks.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.joins import broadcast_if_small, union_by_name
from tenderlens.scratch import checkpoint_as_parquet

BITS = 64
_HALF_BITS = BITS // 2
_LEVELS_PER_JOIN = 4
_PAIRS_PER_STEP = 2**16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_keys_per_node: int = 2**16
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning each cluster of distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance``. Each task
    reduces its pairs to one star graph per component, so the edge count of a dense cluster is
    linear rather than quadratic in its size. A task holds two nodes of at most
    ``max_keys_per_node`` fingerprints each; this limit does not affect the components.
    """
    fingerprint = F.col("fingerprint")
    swapped = F.shiftleft(fingerprint, _HALF_BITS).bitwiseOR(
        F.shiftrightunsigned(fingerprint, _HALF_BITS)
    )
    keys = fingerprints.select(
        F.posexplode(F.array(fingerprint, swapped)).alias("trie", "key")
    )
    pairs = fingerprints.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS trie", "0L AS low", "0L AS high"
    )
    task_inputs = []
    for depth in range(_LEVELS_PER_JOIN, BITS + 1, _LEVELS_PER_JOIN):
        keys = keys.withColumn("node", F.shiftrightunsigned("key", BITS - depth))
        nodes = _build_trie_nodes(keys, max_keys_per_node)
        pairs = _child_pairs(pairs, _max_distance_at_depth(depth, max_distance))
        for side in ("low", "high"):
            pairs = pairs.join(nodes.toDF("trie", side, f"{side}_keys"), ["trie", side])

        fits_in_task = F.col("low_keys").isNotNull() & F.col("high_keys").isNotNull()
        task_inputs.append(pairs.filter(fits_in_task).withColumn("depth", F.lit(depth)))
        if nodes.filter(F.col("keys").isNull()).isEmpty():
            break
        pairs = checkpoint_as_parquet(
            pairs.filter(~fits_in_task).select("trie", "low", "high")
        )
        frontier = pairs.select("trie", F.explode(F.array("low", "high")).alias("node"))
        keys = keys.join(
            broadcast_if_small(frontier.distinct()), ["trie", "node"], "semi"
        )

    find_edges = partial(_link_node_pairs, max_distance=max_distance)
    return (
        union_by_name(task_inputs)
        .repartition("trie", "low", "high")
        .mapInArrow(find_edges, "a long, b long")
    )


def _max_distance_at_depth(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed between node prefixes at ``depth``."""
    return max_distance // 2 if depth <= _HALF_BITS else max_distance


def _build_trie_nodes(keys: DataFrame, max_keys_per_node: int) -> DataFrame:
    """Collect the ``keys`` of each ``trie`` and ``node``, using null for oversized nodes."""
    node_sizes = broadcast_if_small(keys.groupBy("trie", "node").count())
    small_node_key = F.when(F.col("count") <= max_keys_per_node, F.col("key"))
    nodes = keys.join(node_sizes, ["trie", "node"]).groupBy("trie", "node")
    node_keys = F.collect_list(small_node_key)
    return checkpoint_as_parquet(
        nodes.agg(F.when(F.size(node_keys) > 0, node_keys).alias("keys"))
    )


def _child_pairs(pairs: DataFrame, max_distance: int) -> DataFrame:
    """Return unique descendant pairs ``_LEVELS_PER_JOIN`` levels down, within ``max_distance``."""

    def explode_descendants(side: str) -> Column:
        first = F.shiftleft(side, _LEVELS_PER_JOIN)
        return F.explode(F.sequence(first, first + (2**_LEVELS_PER_JOIN - 1)))

    low, high = F.col("low"), F.col("high")
    return (
        pairs.withColumn("apart", low != high)
        .withColumn("low", explode_descendants("low"))
        .withColumn("high", explode_descendants("high"))
        .filter(
            (F.col("apart") | (low <= high))
            & (F.bit_count(low.bitwiseXOR(high)) <= max_distance)
        )
        .drop("apart")
    )


def _link_node_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node_pair in batch.to_struct_array():
            low, high = (
                node_pair[f"{side}_keys"].values.to_numpy() for side in ("low", "high")
            )
            keys = np.union1d(low.view(np.uint64), high.view(np.uint64))
            depth = node_pair["depth"].as_py()
            distance = (int(keys[0] ^ keys[-1]) >> (BITS - depth)).bit_count()
            root = np.array(
                [[0], [len(low)], [len(keys) - len(high)], [len(keys)], [distance]]
            )

            parents = np.arange(len(keys))
            for a, b in _find_near_pairs(keys, root, depth, max_distance):
                parents = _union_components(parents, a, b)
            if node_pair["trie"].as_py():
                keys = (keys << np.uint64(_HALF_BITS)) | (keys >> np.uint64(_HALF_BITS))
            children = np.flatnonzero(parents != np.arange(len(keys)))
            signed_keys = keys.view(np.int64)
            yield pa.record_batch(
                {"a": signed_keys[parents[children]], "b": signed_keys[children]}
            )


def _find_near_pairs(
    keys: np.ndarray, root: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices into sorted ``keys`` for the pairs within ``max_distance`` under ``root``.

    A node is a range of keys. Each node pair is an array column holding the start and stop of both
    ranges and the distance between their prefixes. Node pairs are traversed depth-first in batches
    of bounded size.
    """

    @cache
    def get_bit_prefix_sums(level: int) -> np.ndarray:
        bits = (keys >> np.uint64(BITS - 1 - level)) & np.uint64(1)
        return np.concatenate([[0], np.cumsum(bits)]).astype(np.int32)

    stack = [(depth, root)]
    while stack:
        level, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        is_match = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= max_distance)
        yield a[is_match], b[is_match]
        if not is_leaf_pair.all():
            distance_limit = _max_distance_at_depth(level + 1, max_distance)
            children = _expand_node_pairs(
                pairs[:, ~is_leaf_pair], get_bit_prefix_sums(level), distance_limit
            )
            for start in range(0, children.shape[1], _PAIRS_PER_STEP):
                stack.append((level + 1, children[:, start : start + _PAIRS_PER_STEP]))


def _expand_node_pairs(
    pairs: np.ndarray, bit_prefix_sums: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return non-empty child pairs within ``max_distance``, excluding symmetric duplicates."""

    def split_nodes(
        start: np.ndarray, stop: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        middle = stop - (bit_prefix_sums[stop] - bit_prefix_sums[start])
        return [(start, middle), (middle, stop)]

    children = []
    b_branches = split_nodes(pairs[2], pairs[3])
    for a_bit, (a_start, a_stop) in enumerate(split_nodes(pairs[0], pairs[1])):
        for b_bit, (b_start, b_stop) in enumerate(b_branches):
            distances = pairs[4] + (a_bit != b_bit)
            is_valid = (a_start < a_stop) & (b_start < b_stop) & (a_start <= b_start)
            indices = np.flatnonzero(is_valid & (distances <= max_distance))
            children.append(
                [row[indices] for row in (a_start, a_stop, b_start, b_stop, distances)]
            )
    return np.hstack(children)


def _union_components(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Apply union-find to the edges, pointing each member to its component's lowest index."""
    while (is_unmerged := parents[a] != parents[b]).any():
        a = parents[a[is_unmerged]]
        b = parents[b[is_unmerged]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
    return parents
