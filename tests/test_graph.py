import random

import pytest

from aulario.operators import graph
from tests.plain import group_by
from tests.support import make_df, rows, values

EDGES_SCHEMA = "source bigint, target bigint"


def test_shortest_paths_on_cycle_with_self_loop(spark):
    edges_df = make_df(
        spark, EDGES_SCHEMA, [(3, 3), *((n, (n + 1) % 11) for n in range(11))]
    )
    expected = [(a, b, (b - a) % 11) for a in range(11) for b in range(11) if a != b]
    assert (
        values(graph.shortest_paths(edges_df), "source", "target", "hops") == expected
    )


def test_connected_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(graph, "MERGE_EDGES", 100)
    chain = [(n, n + 1) for n in range(300)]
    star = [(-1, n) for n in range(1000, 1200)]
    edges = [*chain, *star, (5000, 5001), (7000, 7000)]
    random.Random(6).shuffle(edges)
    components = group_by(
        rows(
            graph.connected_components(
                make_df(spark, EDGES_SCHEMA, edges).repartition(4)
            )
        ),
        "component",
    )
    expected = [[-1, *range(1000, 1200)], list(range(301)), [5000, 5001], [7000]]
    assert (
        sorted(values(members, "node") for members in components.values()) == expected
    )


def test_join_based_page_rank_matches_single_task_page_rank(spark):
    rng = random.Random(7)
    edges = [
        ("large", a, rng.randrange(30), rng.random())
        for a in range(25)
        for _ in range(3)
    ]
    edges_df = make_df(
        spark,
        f"part string, {EDGES_SCHEMA}, weight double",
        [*edges, ("small", 40, 41, 1.0)],
    )
    nodes_df = spark.range(45).toDF("node")
    single_task_ranks = dict(
        values(graph.page_rank(nodes_df, edges_df, damping=0.3), "node", "centrality")
    )
    join_ranks = dict(
        values(
            graph.page_rank(nodes_df, edges_df, damping=0.3, max_task_edges=10),
            "node",
            "centrality",
        )
    )
    assert join_ranks == pytest.approx(single_task_ranks, rel=1e-9)
    assert sum(join_ranks.values()) == pytest.approx(1)
