"""Numpy arithmetic on one bounded block of term vectors, for use inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aulario.functions.scoring import UNSHARED_IDF, pair_norm_squared

_CHUNK_CELLS = 1 << 18
_MAX_DENSE_TERMS = 1024


@dataclass(frozen=True)
class SparseRows:
    """The entries of a column of maps, in row order."""

    n_rows: int
    row: np.ndarray
    key: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, maps: pa.Array | pa.ChunkedArray, renumber: bool = False) -> SparseRows:
        """With ``renumber``, keys of any type are replaced by small numbers."""
        maps = maps.combine_chunks() if isinstance(maps, pa.ChunkedArray) else maps
        offsets = maps.offsets.to_numpy()
        keys = maps.keys[offsets[0] : offsets[-1]]
        items = maps.items[offsets[0] : offsets[-1]]
        keys = keys.dictionary_encode().indices if renumber else keys
        rows = np.repeat(np.arange(len(maps)), np.diff(offsets))
        return cls(len(maps), rows, keys.to_numpy(), items.to_numpy().astype(float))

    def masses(self) -> np.ndarray:
        return np.bincount(self.row, self.value**2, self.n_rows)

    def transposed(self, n_keys: int) -> SparseRows:
        return SparseRows(n_keys, self.key, self.row, self.value)

    def times(self, directions: np.ndarray) -> np.ndarray:
        """For each direction, a dense vector indexed by key, its dot products with all rows."""
        return np.array(
            [
                np.bincount(self.row, self.value * weights[self.key], self.n_rows)
                for weights in directions
            ]
        )

    def dense(self, keys: np.ndarray) -> np.ndarray:
        """The matrix of rows by the given sorted keys."""
        kept = np.isin(self.key, keys)
        matrix = np.zeros((self.n_rows, len(keys)))
        matrix[self.row[kept], np.searchsorted(keys, self.key[kept])] = self.value[kept]
        return matrix


def pair_cosines(
    a: pa.Array, b: pa.Array, unshared_idf: float = UNSHARED_IDF
) -> np.ndarray:
    """Row by row, the cosine of two vectors in which unshared terms weigh ``unshared_idf`` times more."""
    n_pairs = len(a)
    both = SparseRows.of(pa.concat_arrays([a, b]), renumber=True)
    # Sorted by pair and term, the two entries of a shared term stand side by side.
    cells = both.row % n_pairs * len(both.key) + both.key
    order = np.argsort(cells)
    shared = np.flatnonzero(np.diff(cells[order]) == 0)
    first, second = order[shared], order[shared + 1]
    dot = np.bincount(
        both.row[first] % n_pairs, both.value[first] * both.value[second], n_pairs
    )
    entries = np.concatenate([first, second])
    shared_masses = np.bincount(
        both.row[entries], both.value[entries] ** 2, both.n_rows
    )
    norm_a, norm_b = pair_norm_squared(
        both.masses(), shared_masses, unshared_idf
    ).reshape(2, n_pairs)
    return np.minimum(
        np.divide(dot, np.sqrt(norm_a * norm_b), out=np.zeros(n_pairs), where=dot > 0),
        1,
    )


def pairwise_cosine_matrix(vectors: pa.Array) -> np.ndarray:
    """The matrix of pair-weighted cosines among a handful of vectors."""
    rows = SparseRows.of(vectors, renumber=True)
    counts = rows.dense(np.flatnonzero(np.bincount(rows.key) > 1))
    norms = pair_norm_squared(rows.masses()[:, None], counts**2 @ np.sign(counts).T)
    return np.minimum(counts @ counts.T / np.sqrt(np.maximum(norms * norms.T, 1)), 1)


class VectorBlock:
    """Vectors prepared for comparison: frequent terms as a matrix, the rest as inverted lists."""

    def __init__(self, vectors: pa.ChunkedArray):
        rows = SparseRows.of(vectors)
        terms, n_holding = np.unique(rows.key, return_counts=True)
        widest = np.argsort(-n_holding)[:_MAX_DENSE_TERMS]
        self.frequent = np.sort(terms[widest[n_holding[widest] > rows.n_rows / 16]])
        counts = rows.dense(self.frequent).T
        self.counts = counts
        self.held = np.sign(counts)
        self.squares = counts**2
        listed = np.flatnonzero(~np.isin(rows.key, self.frequent))
        listed = listed[np.argsort(rows.key[listed])]
        self.lists = SparseRows(
            rows.n_rows, rows.row[listed], rows.key[listed], rows.value[listed]
        )
        self.masses = rows.masses()

    def similarities(self, vectors: pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Pair-weighted cosines of non-empty ``vectors`` with the block, a few rows at a time."""
        probes = SparseRows.of(vectors)
        size = len(self.masses)
        first = np.searchsorted(self.lists.key, probes.key)
        lengths = np.searchsorted(self.lists.key, probes.key, side="right") - first
        work = (
            np.cumsum(size + np.bincount(probes.row, lengths, probes.n_rows))
            // _CHUNK_CELLS
        )
        bounds = [0, *(np.flatnonzero(np.diff(work)) + 1), probes.n_rows]
        for start, stop in zip(bounds, bounds[1:]):
            part = slice(*np.searchsorted(probes.row, [start, stop]))
            chunk = SparseRows(
                stop - start,
                probes.row[part] - start,
                probes.key[part],
                probes.value[part],
            )
            yield self._compare(chunk, first[part], lengths[part])

    def _compare(
        self, probes: SparseRows, first: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        mine = np.repeat(np.arange(len(lengths)), lengths)
        theirs = np.arange(len(mine)) + (first + lengths - np.cumsum(lengths))[mine]
        cells = probes.row[mine] * len(self.masses) + self.lists.row[theirs]
        tf_a = probes.value[mine]
        tf_b = self.lists.value[theirs]
        counts = probes.dense(self.frequent)

        def with_listed(sums: np.ndarray, values: np.ndarray) -> np.ndarray:
            np.add.at(sums.ravel(), cells, values)
            return sums

        cosines = with_listed(counts @ self.counts, tf_a * tf_b)
        norms = pair_norm_squared(
            probes.masses()[:, None], with_listed(counts**2 @ self.held, tf_a**2)
        )
        norms *= pair_norm_squared(
            self.masses, with_listed(np.sign(counts) @ self.squares, tf_b**2)
        )
        cosines /= np.sqrt(norms, out=norms)
        return np.minimum(cosines, 1, out=cosines)


def top_k_matches(
    chunks: Iterable[np.ndarray], ids: np.ndarray, other_ids: np.ndarray, k: int
) -> list[np.ndarray]:
    """Id, other id and value of each row's ``k`` highest positive values, its own id aside.

    ``chunks`` are consecutive rows of one matrix. ``other_ids`` must ascend: values equal to nine
    decimals tie, and the earlier column wins.
    """
    found, start, k = [], 0, min(k, len(other_ids))
    for values in chunks:
        own = ids[start : start + len(values), None]
        start += len(values)
        values[own == other_ids] = 0
        order = np.arange(len(other_ids)) - np.rint(values * 1e9) * len(other_ids)
        columns = np.argpartition(order, k - 1, axis=1)[:, :k]
        best = np.take_along_axis(values, columns, axis=1)
        found.append(
            [
                np.broadcast_to(own, best.shape)[best > 0],
                other_ids[columns[best > 0]],
                best[best > 0],
            ]
        )
    return [np.concatenate(column) for column in zip(*found)]
