"""Cluster similar courses by running k-means on the catalog's TF-IDF vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from aulario.functions.scoring import desc_rounded
from aulario.learning.features import SEED, hashed_vectors, ml_vector
from aulario.operators.ordering import top
from aulario.operators.partitioning import SizedFrame
from aulario.operators.weighting import Corpus
from aulario.session import run_concurrently
from aulario.sources.scratch import checkpoint, checkpoint_and_aggregate

NUM_FEATURES = 1 << 15
# Convergence threshold: stop once at most this fraction of courses is closer to another cluster's centroid.
MAX_MISASSIGNED_FRACTION = 0.03


def fit_clusters(corpus: Corpus, n_clusters: int = 16) -> tuple[DataFrame, DataFrame]:
    """Return assignments (``course_id, cluster_no, distance``) and centroids (``cluster_no, n_courses, term, mean``).

    Clusters are initialized on hashed vectors of all terms, then refined on the unhashed terms. Each iteration
    lowers the sum of squared distances, so the loop terminates. The initial clusters usually need no refinement.
    """
    weights = checkpoint(corpus.weights().select("course_id", "term", "weight"))
    assignments = _fit_initial_clusters(corpus, weights, n_clusters)
    while True:
        centroids = checkpoint(_compute_centroids(weights, assignments))
        scored, stats = checkpoint_and_aggregate(
            assign_clusters(weights, centroids).join(assignments, "course_id"),
            misplaced="coalesce(avg(int(distances[nearest] < distances[cluster_no] - 1e-9)), 0)",
        )
        if stats["misplaced"] <= MAX_MISASSIGNED_FRACTION:
            return (
                scored.selectExpr(
                    "course_id", "cluster_no", "distances[cluster_no] AS distance"
                ),
                centroids,
            )
        assignments = scored.selectExpr("course_id", "nearest AS cluster_no")


def assign_clusters(weights: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each course's squared ``distances`` to the centroids, keyed by cluster, and its ``nearest`` cluster.

    To assign new courses to saved centroids, compute their weights with the saved vocabulary.
    """
    by_term = centroids.groupBy("term").agg(
        expr("map_from_entries(collect_list(struct(cluster_no, mean))) AS means")
    )
    means, squared_norms = run_concurrently(
        centroids.sparkSession,
        lambda: SizedFrame.of(by_term),
        centroids.groupBy("cluster_no").agg(expr("sum(mean * mean)")).collect,
    )
    distance_exprs = [
        f"{cluster_no}, greatest({squared_norm!r}D + sum(weight * (weight - 2 * coalesce(means[{cluster_no}], 0))), 0D)"
        for cluster_no, squared_norm in sorted(squared_norms) or [(0, 0.0)]
    ]
    return (
        means.attach_to(weights, "term", how="left")
        .groupBy("course_id")
        .agg(expr(f"map({', '.join(distance_exprs)}) AS distances"))
        .withColumn(
            "nearest",
            expr(
                "array_min(transform(map_entries(distances), e -> struct(e.value, e.key))).key"
            ),
        )
    )


def describe_clusters(centroids: DataFrame, n_terms: int = 10) -> DataFrame:
    """Return each cluster's size and top terms by mean weight."""
    top_terms = top(centroids, ["cluster_no"], [desc_rounded("mean"), "term"], n_terms)
    return top_terms.groupBy("cluster_no", "n_courses").agg(
        expr("sort_array(collect_list(struct(rank, term))).term AS terms")
    )


def _fit_initial_clusters(
    corpus: Corpus, weights: DataFrame, n_clusters: int
) -> DataFrame:
    """Compute the initial assignments with cosine k-means.

    With Euclidean distance, an initial centroid near the origin would attract nearly all sparse vectors.
    """
    if not corpus.vocabulary.n_rows:
        return weights.selectExpr("course_id", "0 AS cluster_no")
    vectors = hashed_vectors(weights, "weight", NUM_FEATURES, corpus.n_courses)
    features = checkpoint(
        vectors.select("course_id", ml_vector("vector", NUM_FEATURES).alias("features"))
    )
    k_means = KMeans(
        k=n_clusters,
        distanceMeasure="cosine",
        maxIter=12,
        seed=SEED,
        predictionCol="cluster_no",
    )
    return checkpoint(k_means.fit(features).transform(features).drop("features"))


def _compute_centroids(weights: DataFrame, assignments: DataFrame) -> DataFrame:
    sizes = assignments.groupBy("cluster_no").agg(expr("count(*) AS n_courses"))
    sums = (
        weights.join(assignments, "course_id")
        .groupBy("cluster_no", "term")
        .agg(expr("sum(weight) AS total"))
    )
    # Safe to broadcast: one row per cluster.
    sums_with_sizes = sums.join(broadcast(sizes), "cluster_no")
    return sums_with_sizes.selectExpr(
        "cluster_no", "n_courses", "term", "total / n_courses AS mean"
    )
