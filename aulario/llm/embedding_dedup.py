"""Near-duplicate embedding detection using an exact range join over the Voronoi cells of sampled pivots.

For unit vectors, a cosine similarity of at least ``t`` equals a distance of at most ``sqrt(2 - 2t)``, the *radius*.
Each vector is assigned to the cell of its nearest pivot. If two vectors within the radius are in different
cells, their distances to the boundary between those cells sum to at most the radius. It is therefore enough to
replicate vectors within half the radius of the boundary in both directions, or within the full radius in one.
Two-way replication suits clustered data and one-way suits uniform data; a cost estimate on a sample picks one.
Cells are then joined independently, and oversized cells are split into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, pmod, xxhash64

from aulario.functions.constants import collection_literal
from aulario.functions.rowwise import nondeterministic_udf
from aulario.llm.classes import smallest_reachable
from aulario.operators.graph import merge_labels
from aulario.operators.partitioning import SizedFrame, deal
from aulario.sources.scratch import checkpoint, checkpoint_and_aggregate

# Size limits, in vectors and in total elements, for the pivots (held by every task) and each side of a tile.
MAX_PIVOTS = 4096
TILE_ROWS = 8192
MAX_VALUES = 1 << 22
SAMPLE_VECTORS = 256
# Target size of a large cell as a fraction of a block, leaving headroom for skew.
_CELL_FILL_FACTOR = 0.75
_ROW_BATCH_SIZE = 128
_EPSILON = 1e-6


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    cell_rows: int = 2048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings and return ``vec_id, n_links, component_id, kept`` for every vector.

    Two vectors are linked if and only if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` counts direct links, ``component_id`` is the minimum id in the connected component, and ``kept``
    marks the vector with that id. At most one pivot is used per ``cell_rows`` vectors; this only affects performance.

    Vectors that are null, empty, zero or contain a null or non-finite element are never linked, nor are
    vectors of different lengths. Rows with the same id are deduplicated to their maximum valid vector.
    Rows with a null id collapse into one kept row with no links. Other columns are ignored, and empty
    input returns no rows.
    """
    if not -1 <= threshold < 1:
        raise ValueError("The threshold must be at least -1 and below 1.")
    vectors = checkpoint(_validate_vectors(embeddings, id_column, vector_column))
    by_vector = vectors.filter("vector IS NOT NULL").groupBy("vector")
    nodes, stats = checkpoint_and_aggregate(
        by_vector.agg(F.min("vec_id").alias("node"), count("*").alias("n_copies")),
        n_nodes="count(*)",
        width="coalesce(max(size(vector)), 1)",
    )
    max_rows = max(1, MAX_VALUES // stats["width"])
    n_pivots = min(math.ceil(stats["n_nodes"] / cell_rows), MAX_PIVOTS, max_rows)
    radius = math.sqrt(2 - 2 * threshold)
    block_rows = min(TILE_ROWS, max_rows)
    sample = _sample_vectors(
        nodes, stats["n_nodes"], n_pivots + min(SAMPLE_VECTORS, max_rows)
    )
    pivots = _deduplicate_pivots(
        _normalize_vectors(sample[:n_pivots], stats["width"]), threshold
    )
    pivots, one_way = _cheapest_cells(
        sample[n_pivots:], pivots, radius, stats["n_nodes"] / block_rows
    )

    def assign_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            _assign_cells(batch, pivots, radius, one_way), pa.list_(pa.int32())
        )

    def process_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, threshold, len(pivots))

    assigned_nodes = checkpoint(
        nodes.withColumn(
            "cells", nondeterministic_udf(assign_batch, "array<int>")("vector")
        )
    )
    tile_keys = ["cell", "host_block", "guest_block"]
    tiles = deal(
        _build_tiles(assigned_nodes, len(pivots), block_rows), *tile_keys
    ).groupBy(*tile_keys)
    tile_links = checkpoint(
        tiles.applyInArrow(process_tile, "node bigint, first bigint, n_links bigint")
    )
    components = smallest_reachable(
        tile_links.selectExpr("node AS source", "first AS target"),
        "node",
        "component_id",
    )
    degrees = tile_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = SizedFrame.of(degrees.join(components.hinted(), "node"))
    exact_duplicates = (
        SizedFrame.of(nodes.filter("n_copies > 1"))
        .attach_to(vectors, "vector", salt_by="vec_id")
        .drop("vector")
    )
    members = (
        vectors.select("vec_id")
        .join(exact_duplicates, "vec_id", "left")
        .withColumn("node", coalesce("node", "vec_id"))
    )
    return linked_nodes.attach_to(
        members, "node", how="left", salt_by="vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(n_copies - 1, 0) AS n_links",
        "coalesce(component_id, node) AS component_id",
        "vec_id <=> coalesce(component_id, node) AS kept",
    )


def _validate_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one ``vec_id, vector`` row per id, with a null vector if the id has no valid one."""
    raw_vectors = embeddings.select(
        col(id_column).cast("bigint").alias("vec_id"),
        col(vector_column).alias("vector"),
    )
    is_valid = "vec_id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
    return raw_vectors.groupBy("vec_id").agg(
        expr(f"max(if({is_valid}, vector, NULL)) AS vector")
    )


def _normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix of the L2-normalized vectors, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    # Scale by the largest absolute value first to avoid overflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pairwise_distances(
    unit_vectors: np.ndarray, other_vectors: np.ndarray
) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * unit_vectors @ other_vectors.T, 0))


def _sample_vectors(nodes: DataFrame, n_nodes: int, n_wanted: int) -> pa.Array:
    """Sample up to ``n_wanted`` vectors in hash order, prefiltering on the executors before collecting."""
    candidates = nodes.filter(pmod(xxhash64("node"), n_nodes + 1) < 2 * n_wanted + 64)
    return (
        candidates.orderBy(xxhash64("node"))
        .limit(n_wanted)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )


def _deduplicate_pivots(pivots: np.ndarray, threshold: float) -> np.ndarray:
    """Drop pivots that are near duplicates of an earlier pivot."""
    return pivots[
        [
            i
            for i, pivot in enumerate(pivots)
            if not (pivots[:i] @ pivot >= min(threshold, 0.99)).any()
        ]
    ]


def _cheapest_cells(
    sample: pa.Array, pivots: np.ndarray, radius: float, n_blocks: float
) -> tuple[np.ndarray, bool]:
    """Return the pivots and one-way replication flag that minimize the estimated shuffle size for ``sample``.

    When boundaries separate few vectors, small cells only add replication, so cells that nearly fill a block are cheaper.
    """
    if not len(sample):
        return pivots, False

    def estimate_shuffle_rows(candidate: tuple[np.ndarray, bool]) -> float:
        candidate_pivots, one_way = candidate
        blocks_per_cell = n_blocks / len(candidate_pivots)
        return sum(
            map(len, _assign_cells(sample, candidate_pivots, radius, one_way))
        ) * (math.ceil(blocks_per_cell) + blocks_per_cell)

    coarse_pivots = pivots[: math.ceil(n_blocks / _CELL_FILL_FACTOR)]
    return min(
        product((pivots, coarse_pivots), (False, True)), key=estimate_shuffle_rows
    )


def _assign_cells(
    vectors: pa.Array, pivots: np.ndarray, radius: float, one_way: bool = False
) -> Iterator[np.ndarray]:
    """Yield each vector's primary cell followed by the cells it is replicated to."""
    cells = np.arange(len(pivots))
    for start in range(0, len(vectors), _ROW_BATCH_SIZE):
        distances = _pairwise_distances(
            _normalize_vectors(
                vectors[start : start + _ROW_BATCH_SIZE], pivots.shape[1]
            ),
            pivots,
        )
        primary_cells, min_distances = distances.argmin(axis=1), distances.min(
            axis=1, keepdims=True
        )
        # By the triangle inequality, a boundary is at least (distances - min_distances) / 2 from the vector. For unit
        # vectors, the exact distance is that bound times the ratio of the pivot-vector-pivot path to the direct path.
        path_ratio = (distances + min_distances) / np.maximum(
            _pairwise_distances(pivots[primary_cells], pivots), _EPSILON
        )
        should_replicate = (distances - min_distances) / 2 * path_ratio <= (
            radius if one_way else radius / 2
        ) + _EPSILON
        if one_way:
            # Alternate the replication direction across boundaries to balance the load between cells.
            should_replicate &= (primary_cells[:, None] < cells) == (
                (primary_cells[:, None] + cells) % 2 == 0
            )
        should_replicate[np.arange(len(primary_cells)), primary_cells] = False
        yield from (
            np.append(cell, np.flatnonzero(mask)).astype(np.int32)
            for cell, mask in zip(primary_cells, should_replicate)
        )


def _build_tiles(assigned_nodes: DataFrame, n_cells: int, block_rows: int) -> DataFrame:
    """Split each cell's join into a grid of size-bounded blocks.

    The ``host`` side has the cell's primary vectors; the ``guest`` side has those plus the replicated ones.
    """
    assignments = assigned_nodes.selectExpr(
        "*", "posexplode(cells) AS (visit_no, cell)"
    )
    block_counts = [{"hosts": 1, "guests": 1}] * n_cells
    for cell, n_hosts, n_guests in (
        assignments.groupBy("cell")
        .agg(expr("count_if(visit_no = 0)"), count("*"))
        .collect()
    ):
        block_counts[cell] = {
            "hosts": math.ceil(max(n_hosts, 1) / block_rows),
            "guests": math.ceil(n_guests / block_rows),
        }
    grid_shapes = collection_literal(
        block_counts, "array<struct<hosts: bigint, guests: bigint>>"
    )
    assignments = assignments.withColumn("blocks", grid_shapes[col("cell")])

    def build_join_side(
        df: DataFrame, side: str, other_side: str, cells_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            *(
                "cell",
                "node",
                "n_copies",
                "vector",
                f"{cells_expr} AS cells",
                f"{side == 'host'} AS is_host",
            ),
            f"pmod(xxhash64(node, '{side}'), blocks.{side}s) AS {side}_block",
            f"explode(sequence(0, blocks.{other_side}s - 1)) AS {other_side}_block",
        )

    hosts = build_join_side(
        assignments.filter("visit_no = 0"), "host", "guest", "cells"
    )
    return hosts.unionByName(
        build_join_side(assignments, "guest", "host", "slice(cells, 1, 1)")
    )


def _link_tile(tile: pa.Table, threshold: float, n_cells: int) -> pa.Table:
    """Return each linked node's link count and the first node of its connected component within this tile."""
    cell = tile["cell"][0].as_py()
    nodes = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    vectors = tile["vector"].combine_chunks()
    cells = tile["cells"].combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy()
    primary_cells = pc.list_element(cells, 0).to_numpy()
    unit_vectors = _normalize_vectors(vectors, lengths.max())
    is_host = tile["is_host"].to_numpy()
    hosts = np.flatnonzero(is_host)
    guests = np.flatnonzero(~is_host)
    host_vectors = unit_vectors[hosts].T
    host_cells = cells.take(hosts)
    host_in_cell = np.zeros((len(hosts), n_cells), bool)
    host_in_cell[
        host_cells.value_parent_indices().to_numpy(), host_cells.flatten().to_numpy()
    ] = True
    labels = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for start in range(0, len(guests), _ROW_BATCH_SIZE):
        guest_idx, host_idx = np.nonzero(
            unit_vectors[guests[start : start + _ROW_BATCH_SIZE]] @ host_vectors
            >= threshold
        )
        guest = guests[start + guest_idx]
        host = hosts[host_idx]
        # Deduplicate pairs that match twice: keep the match in ascending id order, or the one in the lower cell.
        matched_in_lower_cell = (primary_cells[guest] < cell) & host_in_cell[
            host_idx, primary_cells[guest]
        ]
        keep_mask = np.where(
            primary_cells[guest] == cell,
            nodes[guest] < nodes[host],
            ~matched_in_lower_cell,
        )
        keep_mask &= lengths[guest] == lengths[host]
        guest, host = guest[keep_mask], host[keep_mask]
        np.add.at(n_links, guest, n_copies[host])
        np.add.at(n_links, host, n_copies[guest])
        labels = merge_labels(labels, guest, host)
    return pa.table({"node": nodes, "first": nodes[labels], "n_links": n_links}).filter(
        n_links > 0
    )
