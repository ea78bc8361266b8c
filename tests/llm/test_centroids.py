import hashlib
import math
import random
from itertools import product

import pytest

from aulario.llm import jobs, jobs_sql
from aulario.llm.centroids import assign_to_nearest, cluster_embeddings
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, explain_plan, rows


def table(spark, data):
    return with_clashing_columns(
        spark.createDataFrame(data, "vec_id bigint, embedding array<double>")
    ).selectExpr("*", "1 AS vector", "2 AS x", "3 AS cluster", "4 AS distance")


def reference_kmeans(data, n_clusters, n_dimensions, n_rounds=10):
    def null_on_overflow(value):
        return value if value < 1 << 63 else None

    def init_sort_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"0:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest(vector):
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, c)), i)
            for i, c in enumerate(centroids)
        )

    vectors = [
        (vec_id, tuple(math.floor(1024 * x) for x in vector))
        for vec_id, vector in data
        if vector
        and len(vector) == n_dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    centroids = [
        vector for _, vector in sorted(vectors, key=init_sort_key)[:n_clusters]
    ]
    for _ in range(n_rounds):
        groups = [
            [vector for _, vector in vectors if find_nearest(vector)[1] == i]
            for i in range(len(centroids))
        ]
        centroids = [
            tuple(sum(xs) // len(xs) for xs in zip(*group)) or old
            for group, old in zip(groups, centroids)
        ]
    assignments = [(vec_id, *find_nearest(vector)) for vec_id, vector in vectors]
    return centroids, [
        {
            "vec_id": vec_id,
            "cluster": cluster,
            "distance": null_on_overflow(distance),
            "cluster_inertia": null_on_overflow(
                sum(d for _, d, other in assignments if other == cluster)
            ),
            "inertia": null_on_overflow(sum(d for _, d, _ in assignments)),
        }
        for vec_id, distance, cluster in assignments
    ]


def assert_matches_reference(spark, data, *kmeans_args):
    result = cluster_embeddings(table(spark, data), *kmeans_args)
    expected_centroids, expected_members = reference_kmeans(data, *kmeans_args)
    assert result.centroids == expected_centroids
    assert_same_rows(result.members, expected_members)


@pytest.mark.parametrize("n_rounds", [0, 3])
def test_clusters_match_brute_force(spark, n_rounds):
    rng = random.Random(1)
    data = [
        (i, [rng.gauss(i % 3 - 1, 1) for _ in range(5)] if i % 3 else [0.5] * 5)
        for i in range(200)
    ]
    assert_matches_reference(spark, data, 6, 5, n_rounds)


def test_ties_pick_first_centroid_and_empty_clusters_keep_their_centroid(spark):
    assert_matches_reference(
        spark, [(i, [(i % 3 - 1) / 1024]) for i in range(12)], 5, 1
    )


def test_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 100_000,
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
    ]
    valid = [
        (None, [-0.0001, 0.0]),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (20, [0.0, 2.0]),
        (-(1 << 63), [0.0, 0.0]),
    ]
    assert_matches_reference(spark, [*enumerate(invalid), *valid], 8, 2)


def test_large_components_are_compared_exactly(spark):
    data = [
        (i, [sign * 3e13 + i, 1.0]) for i, sign in enumerate([1, 1, -1, -1, 0, 0, 0.5])
    ]
    assert_matches_reference(spark, data, 3, 2)
    overflow_result = cluster_embeddings(
        table(spark, [(1, [1e308, 0.0]), (2, [-1e308, 0.0])]), 1, 2
    )
    assert [row["distance"] for row in rows(overflow_result.members)] == [None, None]


@pytest.mark.parametrize("largest", [0, 1, 11, 511, 512, 16_383, 16_384, 1 << 20])
def test_packed_dot_products_are_exact_up_to_norm_bound(spark, largest):
    rng = random.Random(largest)
    corners = list(product((-largest, largest), repeat=4))
    vectors = corners + [
        tuple(rng.randint(-largest, largest) for _ in range(4)) for _ in range(60)
    ]
    centroids = rng.sample(corners, 7) + vectors[-4:]
    df = spark.createDataFrame(
        [(list(vector),) for vector in vectors], "vector array<bigint>"
    )
    for vector, distance, cluster in assign_to_nearest(
        df, centroids, longest=2.0 * largest
    ).collect():
        distances = [
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        ]
        assert (distance, cluster) == (min(distances), distances.index(min(distances)))


def test_empty_input(spark):
    result = cluster_embeddings(table(spark, []), 8, 2)
    assert (result.centroids, rows(result.members)) == ([], [])


def test_assignment_uses_no_python_udf_or_shuffle(spark):
    plan = explain_plan(
        assign_to_nearest(
            spark.range(9).selectExpr("array(id) AS vector"), [(1,), (5,)]
        )
    )
    assert not any(node in plan for node in ("Python", "Exchange", "Join"))


def test_job_matches_reference_sql(spark, data_dir, corpus_sql):
    assert_same_rows(
        jobs.embedding_clusters(spark, data_dir),
        corpus_sql(jobs_sql.EMBEDDING_CLUSTERS_SQL, data_dir),
    )
