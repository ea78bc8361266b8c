"""Pack documents into training sequences using multiway differencing (Karmarkar and Karp, 1982).

Documents longer than one sequence are split into pieces. The pieces are hash-partitioned into lanes, which
also randomizes their order, and each lane is bin-packed independently, one bounded pool of pieces at a time.
A pool's longest pieces are split further only if it would otherwise need too much padding.
"""

from __future__ import annotations

import heapq
import math
from bisect import insort
from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, rpad

from aulario.llm.pieces import ID_BYTES, split_pieces, tokenize_into_pieces
from aulario.operators.graph import merge_labels
from aulario.operators.partitioning import deal

POOL_PIECES = 2048
MAX_PADDING = 0.05
NEARLY_FULL_RATIO = 0.98
_PACKED_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    lane_docs: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents and return ``doc_id, start, length, doc_tokens, ids, sequence_id, offset`` for each piece.

    Each document is tokenized and terminated with ``end_id``, and every token belongs to exactly one piece. ``ids``
    stores the tokens as little-endian 32-bit integers. A sequence has at most ``capacity`` tokens and no gaps.
    Sequence ids are unique but not consecutive, and ties between pieces are broken by hash.

    A null or empty text yields only ``end_id``. Every row is packed, including duplicates, and null ids are
    passed through. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    n_lanes = max(1, round(docs.count() / lane_docs))
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, end_id, capacity, id_column, text_column
    )
    hashed = pieces.selectExpr(
        "*",
        "xxhash64(doc_id, start, repeat, ids) AS lot",
        f"pmod(lot, {n_lanes}) AS lane",
    )
    partitioned = deal(hashed, "lane").sortWithinPartitions("lane", "lot")
    projected = partitioned.select(
        "doc_id", "start", "length", "doc_tokens", "ids", "lane"
    )
    return projected.mapInArrow(
        lambda batches: _pack_lanes(batches, capacity), _PACKED_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate and pad packed pieces into ``sequence_id, n_tokens, offsets, ids``, with one start offset per piece."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("sort_array(collect_list(struct(offset, ids))) AS pieces"),
    )
    concatenated = expr(
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    )
    padded = rpad(
        concatenated, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin-pack pieces into context windows and return each piece's zero-based window index.

    Starts from a lower bound on the window count and adds windows while any overflows. Nearly full windows
    are closed, so the added capacity goes to the windows that need it.
    """
    n_windows = max(
        math.ceil(lengths.sum() / capacity), np.count_nonzero(2 * lengths > capacity)
    )
    windows = np.empty(len(lengths), np.int64)
    pending = np.arange(len(lengths))
    n_closed = 0
    while len(pending):
        assignment = partition_by_differencing(lengths[pending], n_windows - n_closed)
        loads = np.bincount(assignment, lengths[pending])
        overflow = np.maximum(loads - capacity, 0).sum()
        should_close = (loads <= capacity) & (
            loads >= (NEARLY_FULL_RATIO * capacity if overflow else 0)
        )
        windows[pending] = n_closed + should_close.cumsum()[assignment] - 1
        pending = pending[~should_close[assignment]]
        n_closed = n_closed + np.count_nonzero(should_close)
        n_windows += math.ceil(overflow / capacity)
    return windows


def partition_by_differencing(lengths: np.ndarray, n_windows: int) -> np.ndarray:
    """Partition pieces into windows of nearly equal total length.

    Each piece starts as its own partition. The two partitions with the largest spread are merged, pairing
    the fullest windows of one with the emptiest of the other, until one remains. A partition is stored as
    a ``(load, representative piece)`` pair for each non-empty window, in ascending order of load.
    """
    piece_indices = np.arange(len(lengths))
    parents = piece_indices.copy()
    heap = [(-length, i, [(length, i)]) for i, length in enumerate(lengths.tolist())]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, windows), (_, _, other_windows) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        n_merged = max(0, len(windows) + len(other_windows) - n_windows)
        for i, (load, root) in enumerate(reversed(windows[:n_merged])):
            other_load, other_root = other_windows[i]
            other_windows[i], parents[other_root] = (load + other_load, root), root
        del windows[:n_merged]
        for window in other_windows:
            insort(windows, window)
        spread = windows[-1][0] - (windows[0][0] if len(windows) == n_windows else 0)
        heapq.heappush(heap, (-spread, tiebreaker, windows))
    return np.unique(
        merge_labels(piece_indices, piece_indices, parents), return_inverse=True
    )[1]


def _pack_lanes(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        (lane, batch.slice(i, 1))
        for batch in batches
        for i, lane in enumerate(batch["lane"].to_pylist())
    )
    for lane, lane_rows in groupby(rows, key=lambda row: row[0]):
        next_sequence_id = lane << 32
        for pool in batched((row for _, row in lane_rows), POOL_PIECES):
            pool, windows = _pack_pool(
                pa.concat_batches(pool).drop_columns("lane"), capacity
            )
            loads, offsets = [0] * (windows.max() + 1), []
            for window, length in zip(windows.tolist(), pool["length"].to_pylist()):
                offsets.append(loads[window])
                loads[window] += length
            pool = pool.append_column(
                "sequence_id", pa.array(next_sequence_id + windows)
            )
            yield pool.append_column("offset", pa.array(offsets))
            next_sequence_id += len(loads)


def _pack_pool(
    pool: pa.RecordBatch, capacity: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the pieces and their windows, splitting until padding is within ``MAX_PADDING`` plus two windows."""
    while True:
        lengths = pool["length"].to_numpy()
        windows = assign_windows(lengths, capacity)
        if lengths.sum() >= (1 - MAX_PADDING) * capacity * (windows.max() - 1):
            return pool, windows
        pool = split_pieces(pool, math.ceil(lengths.max() / 2))
