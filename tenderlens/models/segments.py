"""Buyer segmentation by purchasing profile, for peer comparison."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.analysis.scope import BUYER_KEYS, filter_in_scope
from tenderlens.functions.categories import CPV_CATEGORIES
from tenderlens.operators.ranking import top_k
from tenderlens.scratch import checkpoint

Centroids = Mapping[int, Sequence[float]]


def build_buyer_profiles(enriched: DataFrame, min_contracts: int = 5) -> DataFrame:
    """Build each buyer's ``profile``: the fraction of its notices in each CPV category."""
    names = CPV_CATEGORIES.names
    counts = F.array(
        *(F.count_if(F.col("cpv_category_name") == name) for name in names)
    )
    main_index = F.array_position("counts", F.array_max("counts")).cast("int")
    return (
        filter_in_scope(enriched, *BUYER_KEYS)
        .groupBy(*BUYER_KEYS)
        .agg(F.count("*").alias("total_contracts"), counts.alias("counts"))
        .filter(F.col("total_contracts") >= min_contracts)
        .select(
            *BUYER_KEYS,
            "total_contracts",
            F.element_at(F.lit(names), main_index).alias("main_category"),
            F.transform("counts", lambda count: count / F.col("total_contracts")).alias(
                "profile"
            ),
        )
    )


def segment_buyers(
    enriched: DataFrame, n_segments: int = 6, tolerance: float = 0.01
) -> DataFrame:
    """Cluster buyer profiles with k-means and add each buyer's distance to its centroid.

    Clusters are initialised by main category, which Spark ML's k-means does not support. Each
    iteration improves on the last, so the result is deterministic and never worse than the initial
    assignment. Stops when the fraction of buyers that would be reassigned is at most ``tolerance``.
    """
    buyers = checkpoint(build_buyer_profiles(enriched))
    segment = _segment_by_main_category(buyers, n_segments)
    centroids, _ = _compute_centroids(buyers, segment, segment)
    while True:
        nearest = _nearest_centroid(centroids)
        next_centroids, reassignment_rate = _compute_centroids(buyers, nearest, segment)
        if reassignment_rate <= tolerance:
            break
        segment, centroids = nearest, next_centroids

    centroid_distance = F.sqrt(
        F.element_at(_squared_distances(centroids), F.col("segment"))
    )
    assigned = buyers.withColumn("segment", segment)
    return assigned.withColumn("distance", centroid_distance).drop("profile")


def _segment_by_main_category(buyers: DataFrame, n_segments: int) -> Column:
    """Assign a segment to each of the most frequent main categories, and segment 0 to the rest."""
    category_counts = buyers.groupBy("main_category").count()
    top_categories = top_k(category_counts, "count", ["main_category"], n_segments - 1)
    names = F.lit([row.main_category for row in top_categories.collect()]).cast(
        "array<string>"
    )
    return F.array_position(names, F.col("main_category")).cast("int")


def _compute_centroids(
    buyers: DataFrame, segment: Column, prev_segment: Column
) -> tuple[Centroids, float]:
    """Return each segment's centroid and the fraction of buyers that changed segment."""
    means = F.array(
        *(F.avg(F.col("profile")[i]) for i in range(len(CPV_CATEGORIES.names)))
    )
    stats = (
        buyers.select(
            "profile", segment.alias("segment"), prev_segment.alias("earlier")
        )
        .groupBy("segment")
        .agg(
            means.alias("centre"),
            F.count("*").alias("buyers"),
            F.count_if(F.col("segment") != F.col("earlier")).alias("moved"),
        )
        .collect()
    )
    reassignment_rate = sum(row.moved for row in stats) / max(
        sum(row.buyers for row in stats), 1
    )
    return {row.segment: row.centre for row in sorted(stats)}, reassignment_rate


def _squared_distances(centroids: Centroids) -> Column:
    """Return a map from each segment to the profile's squared distance to its centroid.

    Built as one SQL expression so that Spark uses codegen; array lambdas would be interpreted.
    """

    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow(profile[{i}] - {share!r}d, 2)" for i, share in enumerate(centroid)
        )

    entries = (
        f"{segment}, {squared_distance_sql(centroid)}"
        for segment, centroid in centroids.items()
    )
    return F.expr(f"map({', '.join(entries)})").cast("map<int,double>")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = F.map_values(_squared_distances(centroids))
    nearest_index = F.array_position(distances, F.array_min(distances)).cast("int")
    return F.element_at(F.lit(list(centroids)).cast("array<int>"), nearest_index)
