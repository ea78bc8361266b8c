"""K-means clustering of embeddings (Lloyd's algorithm) in exact integer arithmetic. Runs entirely in the JVM.

The centroids are array literals in the query plan, so an iteration is one scan of the vectors, and each task
shuffles one row of column sums per cluster. Integer arithmetic makes the result independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    call_function,
    col,
    concat,
    count,
    expr,
    flatten,
    inline,
    lit,
    sha2,
    shiftright,
    struct,
    transform,
    try_sum,
    zip_with,
)

from aulario.functions.constants import collection_literal
from aulario.sources.scratch import checkpoint, checkpoint_and_aggregate

# Squared distances use 64-bit integers where they fit, and 38-digit decimals otherwise.
_NARROW, _WIDE = "bigint", "decimal(38, 0)"
_NARROW_LIMIT = (1 << 63) - 1
_WIDE_LIMIT = 10**38 - 1

Centroid = tuple[int, ...]


@dataclass(frozen=True)
class Clustering:
    """The final ``centroids``, and ``members``: ``vec_id, cluster, distance, cluster_inertia, inertia`` per vector."""

    centroids: list[Centroid]
    members: DataFrame


def cluster_embeddings(
    embeddings: DataFrame,
    n_clusters: int,
    n_dimensions: int,
    max_iter: int = 10,
    scale: int = 1024,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clustering:
    """Cluster the vectors that have ``n_dimensions`` finite components, each quantized to ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``. Each iteration assigns
    every vector to the nearest centroid, breaking ties by lowest index, and moves the centroid of each non-empty
    cluster to the floor of its mean. ``distance`` is the squared Euclidean distance, and the inertias are its sums.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped. Duplicate
    rows are counted and returned, and a row with a null id becomes an initial centroid only if there are too few
    others. With fewer vectors than clusters, each vector gets a centroid. A distance or inertia that overflows
    64 bits is null, and components large enough for a distance to exceed 38 digits are clamped. Other columns
    are ignored, and empty input produces no centroids and no rows.
    """
    if n_clusters < 1 or n_dimensions < 1:
        raise ValueError("There must be at least one cluster and one dimension.")
    vectors = embeddings.select(
        col(id_column).alias("vec_id"),
        col(vector_column).cast("array<double>").alias("x"),
    )
    vectors, stats = checkpoint_and_aggregate(
        _quantize_vectors(vectors, n_dimensions, scale),
        n_rows="count(*)",
        largest="coalesce(max(greatest(array_max(vector), -array_min(vector))), 0)",
        longest="coalesce(sqrt(max(aggregate(vector, 0D, (total, x) -> total + double(x) * x))), 0)",
    )
    distance_type = _select_numeric_type(n_dimensions * (2 * stats["largest"]) ** 2)
    sum_type = _select_numeric_type(stats["n_rows"] * stats["largest"])

    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_vectors = vectors.orderBy(id_hash.asc_nulls_last(), "vector").limit(
        n_clusters
    )
    centroids = [tuple(row.vector) for row in initial_vectors.collect()]
    for _ in range(max_iter if centroids else 0):
        assignments = assign_to_nearest(
            vectors, centroids, distance_type, stats["longest"]
        )
        prev_centroids = centroids
        centroids = _update_centroids(assignments, centroids, sum_type)
        if centroids == prev_centroids:
            break

    members = assign_to_nearest(
        vectors, centroids or [(0,) * n_dimensions], distance_type, stats["longest"]
    )
    return Clustering(centroids, _with_inertias(checkpoint(members.drop("vector"))))


def assign_to_nearest(
    vectors: DataFrame,
    centroids: Sequence[Centroid],
    numeric_type: str = _NARROW,
    longest: float | None = None,
) -> DataFrame:
    """Add the ``cluster`` of the centroid nearest to each integer ``vector``, and the squared ``distance`` to it.

    The distance is ``dot(x, x) - 2 * dot(x, c) + dot(c, c)``, so only the middle term is computed for every pair.
    ``longest``, the maximum vector norm, bounds these dot products. If several fit into 64 bits, their centroids
    are bit-packed into one array literal, one lane each, and a single pass over a vector computes them all exactly.
    """
    lane_width = (
        _lane_bit_width(centroids, longest)
        if longest is not None and numeric_type == _NARROW
        else 64
    )
    n_lanes = max(63 // lane_width, 1)
    lane_type = f"struct<cluster: int, square: {numeric_type}, rounding: bigint, bits_above: int>"
    packed_groups = [
        _pack_centroids(group, lane_width)
        for group in batched(enumerate(centroids), n_lanes)
    ]
    centroids_literal = collection_literal(
        packed_groups, f"array<struct<at: array<bigint>, lanes: array<{lane_type}>>>"
    )

    def dot(
        left: Column, right: Column, finish: Callable[[Column], Column] | None = None
    ) -> Column:
        products = zip_with(left, right, lambda x, y: x * y)
        return aggregate(
            products, lit(0).cast(numeric_type), lambda acc, x: acc + x, finish
        )

    def score_lane(product: Column, lane: Column) -> Column:
        if n_lanes > 1:
            left_aligned = call_function(
                "shiftleft", product + lane.rounding, lane.bits_above
            )
            product = shiftright(left_aligned, 64 - lane_width)
        return struct(lane.square - 2 * product, lane.cluster)

    def find_nearest(point: Column) -> Column:
        def score_group(group: Column) -> Column:
            return dot(
                point,
                group.at,
                lambda total: transform(
                    group.lanes, lambda lane: score_lane(total, lane)
                ),
            )

        return array_min(flatten(transform(centroids_literal, score_group)))

    # Bind the vector to a lambda variable so that it is unpacked once rather than once per centroid.
    vector = transform("vector", lambda x: x.cast(numeric_type))
    assignments = vectors.select(
        "*", inline(transform(array(vector), find_nearest)).alias("distance", "cluster")
    )
    return assignments.withColumn("distance", col("distance") + dot(vector, vector))


def _lane_bit_width(centroids: Sequence[Centroid], longest: float) -> int:
    """Return the bits, including the sign, needed for any dot product or partial sum (Cauchy-Schwarz bound)."""
    bound = max(longest, 1) * max(math.hypot(*centroid) for centroid in centroids)
    return math.ceil(bound * (1 + 1e-6)).bit_length() + 1


def _pack_centroids(
    indexed_centroids: Sequence[tuple[int, Centroid]], lane_width: int
) -> dict:
    """Pack centroids into lanes of ``lane_width`` bits. Adding a lane's ``rounding`` cancels borrows by lower lanes."""
    packed, lanes = [0] * len(indexed_centroids[0][1]), []
    for shift, (cluster, centroid) in zip(range(0, 64, lane_width), indexed_centroids):
        packed = [acc + (x << shift) for acc, x in zip(packed, centroid)]
        squared_norm = sum(x * x for x in centroid)
        lanes.append(
            {
                "cluster": cluster,
                "square": squared_norm,
                "rounding": (1 << shift) // 2,
                "bits_above": 64 - lane_width - shift,
            }
        )
    return {"at": packed, "lanes": lanes}


def _quantize_vectors(vectors: DataFrame, n_dimensions: int, scale: int) -> DataFrame:
    bound = 0.49 * (_WIDE_LIMIT / n_dimensions) ** 0.5
    is_finite = "coalesce(abs(value) < double('inf'), false)"
    valid_vectors = vectors.filter(
        f"array_size(x) = {n_dimensions:d} AND forall(x, value -> {is_finite})"
    )
    quantize_expr = (
        f"floor(greatest(least({scale:d} * value, {bound!r}D), {-bound!r}D))"
    )
    return valid_vectors.selectExpr(
        "vec_id", f"transform(x, value -> {quantize_expr}) AS vector"
    )


def _select_numeric_type(max_value: int) -> str:
    return _NARROW if max_value <= _NARROW_LIMIT else _WIDE


def _update_centroids(
    assignments: DataFrame, centroids: list[Centroid], sum_type: str
) -> list[Centroid]:
    column_sums = ", ".join(
        f"sum(CAST(vector[{dim}] AS {sum_type}))" for dim in range(len(centroids[0]))
    )
    totals = (
        assignments.groupBy("cluster")
        .agg(count("*"), expr(f"array({column_sums})"))
        .collect()
    )
    means = {
        cluster: tuple(int(total) // n_members for total in sums)
        for cluster, n_members, sums in totals
    }
    return [means.get(cluster, centroid) for cluster, centroid in enumerate(centroids)]


def _with_inertias(members: DataFrame) -> DataFrame:
    sums = dict(
        members.groupBy("cluster").agg(try_sum(col("distance").cast(_WIDE))).collect()
    )
    inertias = [sums.get(cluster, 0) for cluster in range(1 + max(sums, default=0))]
    inertias = [
        _WIDE_LIMIT if inertia is None else int(inertia) for inertia in inertias
    ]
    *per_cluster, overall = [
        inertia if inertia <= _NARROW_LIMIT else None
        for inertia in [*inertias, sum(inertias)]
    ]
    return members.select(
        "vec_id",
        "cluster",
        col("distance").try_cast(_NARROW).alias("distance"),
        collection_literal(per_cluster, "array<bigint>")[col("cluster")].alias(
            "cluster_inertia"
        ),
        lit(overall).cast(_NARROW).alias("inertia"),
    )
