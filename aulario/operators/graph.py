"""Graph algorithms on ``source, target`` edge tables. Every iteration is checkpointed."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from aulario.operators.partitioning import SizedFrame, tiled_join
from aulario.sources.scratch import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_aggregate,
)

MAX_TASK_EDGES = 1_000_000
MERGE_EDGES = 250_000
STEPS_PER_CHECKPOINT = 5


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source, target, hops`` for every pair of distinct nodes where the target is reachable.

    Uses path doubling: any longer path starts with a path of exactly the current maximum length, so that
    length doubles with each iteration. A tiled join handles the skew from high-degree nodes.
    """
    paths = edges.filter("source != target").selectExpr("source", "target", "1 AS hops")
    (paths, n_longest), max_hops = checkpoint_and_count(paths), 1
    while n_longest:
        prefixes = paths.filter(f"hops = {max_hops}").selectExpr(
            "source", "target AS via"
        )
        suffixes = paths.selectExpr(
            "source AS via", "target", f"hops + {max_hops} AS hops"
        )
        extended = (
            tiled_join(prefixes, suffixes, ["via"], salt_by="source")
            .filter("source != target")
            .drop("via")
        )
        shortest = (
            paths.unionByName(extended)
            .groupBy("source", "target")
            .agg(expr("min(hops) AS hops"))
        )
        max_hops *= 2
        paths, stats = checkpoint_and_aggregate(
            shortest, n_longest=f"count_if(hops = {max_hops})"
        )
        n_longest = stats["n_longest"]
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every edge endpoint. A component is labelled with one of its node ids.

    Each task contracts the nodes connected by its own edges, producing a smaller graph. Labels are
    chosen with a new hash seed in each iteration, which shrinks even a long chain by a constant
    factor. A node's edges never need to be in the same partition.
    """
    label_mappings: list[SizedFrame] = []
    while True:
        edges, n_edges = checkpoint_and_count(edges.select("source", "target"))
        seed = len(label_mappings)
        hashed_edges = edges.selectExpr(
            "source", "target", f"xxhash64(source, {seed})", f"xxhash64(target, {seed})"
        )
        coalesced = hashed_edges.coalesce(n_edges // MERGE_EDGES + 1)
        local_labels = coalesced.mapInArrow(
            partial(_merge_locally, at_once=MERGE_EDGES), "node bigint, name bigint"
        )
        labels = local_labels.groupBy("node").agg(
            expr(f"min_by(name, xxhash64(name, {seed})) AS name"),
            expr("min(name) != max(name) AS is_disputed"),
        )
        label_mappings.append(SizedFrame.of(labels, n_disputed="count_if(is_disputed)"))
        if not label_mappings[-1].facts["n_disputed"]:
            break
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "source", label_mappings[-1]),
            "target",
            label_mappings[-1],
        )
        edges = contracted.filter("source != target").distinct()
    components = label_mappings[0].rows.selectExpr("node", "name AS component")
    for labels in label_mappings[1:]:
        components = _relabel_nodes(components, "component", labels)
    return components


def merge_labels(
    labels: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Merge edges into ``labels`` (in-memory union-find), which maps each node index to its component's lowest."""
    while (is_unmerged := labels[sources] != labels[targets]).any():
        sources = labels[sources[is_unmerged]]
        targets = labels[targets[is_unmerged]]
        labels = labels.copy()
        np.minimum.at(
            labels, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _merge_locally(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Find the components in chunks of about ``at_once`` edges, labelling each with its lowest-hash node."""
    for first_batch in batches:
        chunk = [first_batch, *islice(batches, at_once // max(len(first_batch), 1))]
        endpoints, hashes = np.reshape(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns],
            (2, -1),
        )
        _, first_indexes, node_indexes = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indexes]
        labels = nodes[
            merge_labels(np.arange(len(nodes)), *node_indexes.reshape(2, -1))
        ]
        yield pa.record_batch({"node": nodes, "name": labels})


def _relabel_nodes(rows: DataFrame, column: str, names: SizedFrame) -> DataFrame:
    label_lookup = names.narrowed(names.rows.selectExpr(f"node AS {column}", "name"))
    joined = label_lookup.attach_to(
        rows, column, how="left", salt_by=", ".join(rows.columns)
    )
    return joined.withColumn(column, coalesce("name", column)).drop("name")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Compute PageRank as ``node, n_inbound, centrality`` from ``part, source, target, weight`` edges.

    Each ``part`` must be a subgraph disconnected from the others. Dangling nodes distribute their rank
    uniformly, like the random jump, so the ranks are proportional to the solution of
    ``x = 1 + damping * inflow``, which can be solved per subgraph. A subgraph with up to ``max_task_edges``
    edges is solved in a single task; larger ones are solved together with iterative joins.
    """
    transitions = edges.selectExpr(
        "part",
        "source",
        "target",
        f"{damping}D * weight / sum(weight) OVER (PARTITION BY source) AS share",
    )
    transitions = checkpoint(transitions)
    large_subgraphs = (
        transitions.groupBy("part").count().filter(f"count > {max_task_edges:d}")
    )
    large_subgraphs = SizedFrame.of(large_subgraphs.select("part"))
    n_iterations = math.ceil(math.log(tolerance / max_task_edges, damping))

    def solve_subgraph(subgraph: pa.Table) -> pa.Table:
        node_ids, endpoints = np.unique(
            [subgraph["source"].to_numpy(), subgraph["target"].to_numpy()],
            return_inverse=True,
        )
        (sources, targets), weights = (
            endpoints.reshape(2, -1),
            subgraph["share"].to_numpy(),
        )
        ranks = np.ones(len(node_ids))
        for _ in range(n_iterations):
            ranks = 1 + np.bincount(targets, weights * ranks[sources], len(node_ids))
        return pa.table({"node": node_ids, "visits": ranks})

    small_subgraphs = transitions.join(
        large_subgraphs.hinted(), "part", "left_anti"
    ).groupBy("part")
    ranks = small_subgraphs.applyInArrow(solve_subgraph, "node bigint, visits double")
    if large_subgraphs.n_rows:
        ranks = ranks.union(
            _solve_by_joins(
                transitions.join(large_subgraphs.hinted(), "part", "left_semi"),
                tolerance,
            )
        )
    node_metrics = (
        nodes.selectExpr("node", "1D AS visits", "0L AS n_inbound")
        .union(ranks.selectExpr("node", "visits", "0L"))
        .union(transitions.selectExpr("target", "1D", "1L"))
    )
    per_node = node_metrics.groupBy("node").agg(
        expr("sum(n_inbound) AS n_inbound"), expr("max(visits) AS visits")
    )
    per_node, stats = checkpoint_and_aggregate(
        per_node, total="coalesce(sum(visits), 1)"
    )
    return per_node.selectExpr(
        "node", "n_inbound", f"visits / {stats['total']!r}D AS centrality"
    )


def _solve_by_joins(shares: DataFrame, tolerance: float) -> DataFrame:
    """Iterate until the relative change in every node's rank is at most ``tolerance``."""
    # Zero-weight self-loops keep nodes with no inbound edges from being dropped.
    nodes = shares.selectExpr("explode(array(source, target)) AS node").distinct()
    links = shares.selectExpr("source AS node", "target", "share").union(
        nodes.selectExpr("node", "node", "0D")
    )
    links = checkpoint(links)
    ranks = checkpoint(nodes.selectExpr("node", "1D AS visits"))
    max_change = math.inf
    while max_change > tolerance:
        previous_ranks = ranks.withColumnRenamed("visits", "before")
        for _ in range(STEPS_PER_CHECKPOINT):
            contributions = links.join(ranks, "node").selectExpr(
                "target AS node", "share * visits AS flow"
            )
            ranks = contributions.groupBy("node").agg(expr("1 + sum(flow) AS visits"))
        ranks, stats = checkpoint_and_aggregate(
            ranks.join(previous_ranks, "node"), change="max(1 - before / visits)"
        )
        ranks = ranks.drop("before")
        max_change = stats["change"]
    return ranks
