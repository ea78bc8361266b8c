import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aulario.llm import embedding_dedup, jobs, jobs_sql
from aulario.llm.embedding_dedup import find_embedding_duplicates
from tests.llm.corpus import reference_connected_components, with_clashing_columns
from tests.support import assert_same_rows, rows, values

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def table(data):
    ids, vectors = zip(*data) if data else ((), ())
    return pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )


def make_dense_vectors():
    """Generate scattered vectors, a dense cluster and exact duplicates.

    The dimensionality is low so that many similar pairs cross cell boundaries.
    """
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(400, 6))
    cluster = 1 + rng.normal(size=(150, 6)) / 4
    return np.vstack(
        [scattered, cluster, scattered[:20], np.repeat(cluster[:1], 30, axis=0)]
    )


@pytest.mark.parametrize("one_way", [False, True])
def test_duplicates_match_brute_force_across_cells_and_tiles(
    spark, monkeypatch, one_way
):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 40)
    monkeypatch.setattr(
        embedding_dedup,
        "_cheapest_cells",
        lambda sample, pivots, *args: (pivots, one_way),
    )
    vectors = make_dense_vectors()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    labels = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    result = find_embedding_duplicates(
        spark.createDataFrame(table(list(enumerate(vectors.tolist())))), cell_rows=20
    )

    assert values(result, *RESULT_COLUMNS) == [
        (i, adjacency[i].sum() - 1, label, i == label) for i, label in labels.items()
    ]


def test_job_matches_reference_sql(spark, corpus_sql, tmp_path):
    data = list(
        enumerate(
            [*make_dense_vectors()[::3].tolist(), None, [0.0] * 6, [math.nan] * 6]
        )
    )
    pq.write_table(table(data), tmp_path / "embeddings.parquet")
    expected = corpus_sql(jobs_sql.EMBEDDING_DUPLICATES_SQL, tmp_path)
    assert_same_rows(jobs.embedding_duplicates(spark, str(tmp_path)), expected)


def test_vector_far_from_cell_boundary_is_not_replicated():
    vectors = pa.array([[1.0, 0.1, 0.0], [1.0, 0.9, 0.0]])
    assert [
        cells.tolist()
        for cells in embedding_dedup._assign_cells(vectors, np.eye(3), 0.45)
    ] == [[0], [0, 1]]


def test_clustered_vectors_use_small_cells_and_uniform_vectors_use_large_cells_with_one_way_replication():
    rng = np.random.default_rng(2)
    pivots = np.eye(64)[:24]
    scattered = rng.normal(size=(240, 64))
    clustered = np.repeat(pivots, 10, axis=0) + scattered / 8

    def choose_partitioning(vectors):
        selected_pivots, one_way = embedding_dedup._cheapest_cells(
            pa.array(vectors.tolist()), pivots, 0.45, n_blocks=6
        )
        return len(selected_pivots), one_way

    assert choose_partitioning(clustered) == (24, False)
    assert choose_partitioning(scattered) == (8, True)


def test_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    parallel = [
        (10, [1.0, 1.0]),
        (10, [1.0, 1.0]),
        (10, None),
        (11, [1e300, 1e300]),
        (12, [1e-300, 1e-300]),
    ]
    data = [
        *enumerate(invalid),
        *parallel,
        (13, [1.0, 1.0, 0.0]),
        (14, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]

    result = find_embedding_duplicates(
        with_clashing_columns(spark.createDataFrame(table(data)))
    )

    assert values(result, *RESULT_COLUMNS) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid))),
        *((vec_id, 2, 10, vec_id == 10) for vec_id in (10, 11, 12)),
        *((vec_id, 0, vec_id, True) for vec_id in (13, 14, None)),
    ]


def test_empty_input(spark):
    assert rows(find_embedding_duplicates(spark.createDataFrame(table([])))) == []
