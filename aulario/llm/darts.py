"""Weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each shingle defines a (weight, rank) plane of pseudorandom points, called darts, with an average
density of one per unit square. A text covers each shingle's plane up to that shingle's weight.
Each dart hashes to one signature coordinate, which stores the covered dart with the minimum rank.
Two texts select the same dart with probability equal to their weighted Jaccard similarity.
About ``k ln k`` darts fill ``k`` coordinates, so ``n`` shingles cost ``O(n + k ln k)`` rather than ``O(nk)``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column

from aulario.llm.batches import map_slices, rows_to_binary
from aulario.llm.shingles import (
    Shingles,
    expand_counts,
    splitmix64,
    build_shingles,
    weight,
)

COORDINATE_BYTES = 2
_TEXT_BATCH_SIZE = 32
_EMPTY_RANK = np.iinfo(np.uint64).max
# Lookup table from a 16-bit hash to the Poisson(1) number of darts in a unit square.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(n)) for n in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.int8)


def dart_minhash_signature(
    text: Column | str, n_coordinates: int, shingle_words: int
) -> Column:
    """Return the binary DartMinHash signature of a text's weighted shingles."""

    def compute_signatures(texts: list[str]):
        batches = (
            texts[start : start + _TEXT_BATCH_SIZE]
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        min_ranks = np.vstack(
            [
                min_dart_ranks(build_shingles(batch, shingle_words), n_coordinates)
                for batch in batches
            ]
        )
        return rows_to_binary(min_ranks.astype(f"<u{COORDINATE_BYTES}"))

    return map_slices(compute_signatures, text, "binary")


def min_dart_ranks(shingles: Shingles, n_coordinates: int) -> np.ndarray:
    """Return the minimum dart rank for each text and coordinate. The low bits of a rank identify the dart."""
    weights = weight(shingles.counts)
    shingle_idx, weight_floor = expand_counts(np.ceil(weights).astype(np.int64))
    strip_hashes = splitmix64(shingles.hashes[shingle_idx] + weight_floor)
    coverage = weights[shingle_idx] - weight_floor
    text_idx = shingles.owners[shingle_idx]
    n_darts = n_coordinates * (math.log(n_coordinates) + 2)
    ranks_per_round = np.ceil(n_darts / np.bincount(shingles.owners, weights)).astype(
        np.int64
    )
    min_ranks = np.full((len(ranks_per_round), n_coordinates), _EMPTY_RANK)
    n_rounds = 0
    while (is_unfilled := (min_ranks == _EMPTY_RANK).any(axis=1)).any():
        strip_idx, rank = expand_counts((ranks_per_round * is_unfilled)[text_idx])
        rank += (n_rounds * ranks_per_round[text_idx]).view(np.uint64)[strip_idx]
        square_hashes = splitmix64(strip_hashes[strip_idx] + rank)
        square_idx, dart_idx = expand_counts(
            _POISSON_DART_COUNTS[square_hashes.astype(np.uint16)]
        )
        darts = splitmix64(square_hashes[square_idx] + dart_idx)
        strip_idx = strip_idx[square_idx]
        is_covered = darts.astype(np.uint16) < coverage[strip_idx] * (1 << 16)
        coordinates = ((darts >> 16 & 0xFFFF) * n_coordinates >> 16).view(np.int64)
        ranks = np.where(is_covered, rank[square_idx] << 32 | darts >> 32, _EMPTY_RANK)
        np.minimum.at(
            min_ranks.reshape(-1),
            text_idx[strip_idx] * n_coordinates + coordinates,
            ranks,
        )
        n_rounds += 1
    return min_ranks
