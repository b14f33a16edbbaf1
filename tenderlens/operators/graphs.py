"""Graph algorithms implemented as joins and aggregations on an edge DataFrame."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.joins import broadcast_if_small
from tenderlens.scratch import checkpoint, checkpoint_as_parquet
from tenderlens.session import MAX_EDGES_PER_TASK, get_size_limit

_CHECKPOINT_INTERVAL = 4


def symmetrise_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each edge (``a``, ``b``) into one (``node``, ``neighbour``) row per direction."""
    directions = [
        F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))
        for node, neighbour in ("ab", "ba")
    ]
    return edges.select(F.inline(F.array(*directions)), *extra_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given bigint edge endpoints ``a`` and ``b``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the
    member of its neighbourhood with the lowest hash, and the process repeats on the contracted
    graph. Each iteration is expected to remove a constant fraction of the nodes, regardless of
    graph diameter. Overhead would dominate the final iterations, so once the edge count is small
    enough, the remaining graph is labelled with union-find in a single task.
    """
    max_edges = get_size_limit(edges.sparkSession, MAX_EDGES_PER_TASK)
    mappings = []
    edges = checkpoint(edges)
    while not mappings or edges.count() > max_edges:
        representatives = broadcast_if_small(
            _choose_representatives(edges, seed=len(mappings))
        )
        mappings.append(representatives)
        edges = checkpoint_as_parquet(_contract_edges(edges, representatives))

    labels = _run_union_find(edges)
    for mapping in reversed(mappings):
        parent_labels = broadcast_if_small(labels.withColumnRenamed("node", "leader"))
        component = F.coalesce("component", "leader").alias("component")
        labels = mapping.join(parent_labels, "leader", "left").select("node", component)
    return checkpoint(labels)


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: Column) -> Column:
        return F.xxhash64(F.lit(seed), node)

    node = F.col("node")
    neighbour = F.col("neighbour")
    candidate = F.when(hash_node(neighbour) < hash_node(node), neighbour).otherwise(
        node
    )
    representative = F.min_by(candidate, hash_node(candidate)).alias("leader")
    return symmetrise_edges(edges).groupBy("node").agg(representative)


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = edges.join(representatives, F.col(endpoint) == F.col("node"))
        edges = edges.withColumn(endpoint, F.col("leader")).select("a", "b")
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") < F.col("b")).distinct()


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Label components with union-find. The caller must check that the graph fits in one task."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node: int) -> int:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node], node = parents[parent], parent
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parents[max_root] = min_root
        columns = (list(parents), [find_root(node) for node in parents])
        yield pa.record_batch(
            [pa.array(c, pa.int64()) for c in columns], ["node", "component"]
        )

    return edges.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_part: int = 100_000,
) -> DataFrame:
    """Compute weighted PageRank on undirected edges (``a``, ``b``, ``weight``).

    Returns ``node``, ``weight`` and ``score``. To avoid join skew, the links of a high-degree node
    are salted into buckets of about ``links_per_part``, and its score is replicated to each bucket.
    """
    edges = checkpoint(edges)
    nodes = broadcast_if_small(
        symmetrise_edges(edges, "weight")
        .groupBy("node")
        .agg(
            F.sum("weight").alias("node_weight"),
            F.ceil(F.count("*") / links_per_part).cast("int").alias("parts"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )
    targets = nodes.selectExpr(
        "node AS neighbour", "id AS target", "parts AS target_parts"
    )
    links = checkpoint(
        symmetrise_edges(edges, "weight")
        .join(nodes, "node")
        .join(targets, "neighbour")
        .select(
            "id",
            F.pmod(F.hash("target"), "parts").alias("part"),
            "target",
            "target_parts",
            (F.col("weight") / F.col("node_weight")).alias("share"),
        )
    )

    node_count, max_salt_buckets = nodes.agg(F.count("*"), F.max("parts")).first()
    uniform_score = 1 / max(node_count, 1)
    # Without salting, the scores are already partitioned by the join key, halving the shuffles.
    join_keys = ["id"] if max_salt_buckets == 1 else ["id", "part"]
    salt = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("share")
    )

    scores = checkpoint(
        nodes.select("id", "parts", F.lit(uniform_score).alias("score"))
    )
    for iteration in range(1, iterations + 1):
        scores = (
            links.join(
                scores.select("id", salt, "score").hint("shuffle_hash"), join_keys
            )
            .groupBy(F.col("target").alias("id"))
            .agg(F.max("target_parts").alias("parts"), new_score.alias("score"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = checkpoint(scores)
    return scores.join(nodes, "id").select(
        "node", F.col("node_weight").alias("weight"), "score"
    )
