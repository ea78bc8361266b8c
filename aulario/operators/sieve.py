"""Prefilter rows by join key before the shuffle, for key sets of any size.

When the keys are too large to broadcast, a join shuffles every row of the other side, including full
pages, only to drop most of them. A Bloom filter is at most a tenth of the size of the keys and has a
size cap. It drops nearly all non-matching rows at the scan, and an exact join removes the false positives.
Sequential ids are dense, so they can use a bitmap instead, which is smaller and needs no follow-up join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import IntegralType

from aulario.operators.partitioning import SizedFrame
from aulario.sources.scratch import checkpoint, checkpoint_and_count

# The false positive rate is about 1 in 200. Past the size cap, each key gets fewer bits and the rate rises.
BITS_PER_KEY, MAX_FILTER_BYTES = 12, 256 << 20
_BLOCK_WORDS, _BLOCK_BITS = 8, 512


@dataclass(frozen=True)
class _BitLayout:
    """SQL expressions for a key's ``block`` and ``code``, and the per-word bit masks derived from ``sieve_code``."""

    block: str
    code: str
    masks: list[str]

    def applied_to(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            "*", f"{self.block} AS sieve_block", f"{self.code} AS sieve_code"
        )

    def blocks_of(self, keys: DataFrame) -> DataFrame:
        words = [
            expr(f"bit_or({mask}) AS sieve_word_{i}")
            for i, mask in enumerate(self.masks)
        ]
        return (
            self.applied_to(keys)
            .groupBy(col("sieve_block").alias("sieve_row"))
            .agg(*words)
        )


@dataclass(frozen=True)
class BitFilter:
    """A membership filter stored as one row per block, built with one aggregation and probed with one broadcast join."""

    placement: _BitLayout
    blocks: DataFrame

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return all ``rows`` whose key is in the filter, possibly with a few false positives."""
        return self._tested(rows, "left_semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the complement of ``passing``: ``rows`` whose key is definitely not in the filter."""
        return self._tested(rows, "left_anti")

    def _tested(self, rows: DataFrame, how: str) -> DataFrame:
        bit_checks = [
            f"({mask} & ~sieve_word_{i}) = 0"
            for i, mask in enumerate(self.placement.masks)
        ]
        join_condition = expr(" AND ".join(["sieve_block = sieve_row", *bit_checks]))
        probe_rows = self.placement.applied_to(rows)
        return probe_rows.join(broadcast(self.blocks), join_condition, how).drop(
            "sieve_block", "sieve_code"
        )


class BloomFilter(BitFilter):
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007): each key sets one bit per probed word of one block."""

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int) -> BloomFilter:
        """Build a filter of at most ``MAX_FILTER_BYTES`` over all columns of ``keys``, sized for ``n_keys`` rows."""
        n_blocks = _compute_block_count(n_keys)
        n_probes = min(
            max(round(math.log(2) * n_blocks * _BLOCK_BITS / max(n_keys, 1)), 1),
            _BLOCK_WORDS,
        )
        key_hash = f"xxhash64({', '.join(f'CAST({name} AS {dtype})' for name, dtype in keys.dtypes)})"
        # Six bits of the code per word select the bit to set; three more select which words are probed.
        masks = [
            f"IF(((shiftright(sieve_code, 48) + {i}) & 7) < {n_probes},"
            f" shiftleft(1L, int(shiftright(sieve_code, {6 * i}) & 63)), 0L)"
            for i in range(_BLOCK_WORDS)
        ]
        layout = _BitLayout(
            f"pmod({key_hash}, {n_blocks})", f"xxhash64({key_hash})", masks
        )
        return cls(layout, checkpoint(layout.blocks_of(keys)))


class IdBitmap(BitFilter):
    """An exact bitmap of integer ids that stores only non-empty 512-bit blocks. Null keys never match."""

    @classmethod
    def of(cls, ids: DataFrame, n_ids: int) -> IdBitmap | None:
        """Build a bitmap, or return None if ``ids`` isn't a single integer column or a ``BloomFilter`` is smaller."""
        id_field, *other_fields = ids.schema
        if other_fields or not isinstance(id_field.dataType, IntegralType):
            return None
        masks = [
            f"IF(sieve_code div 64 = {i}, shiftleft(1L, sieve_code % 64), 0L)"
            for i in range(_BLOCK_WORDS)
        ]
        layout = _BitLayout(
            f"shiftright(bigint({id_field.name}), 9)",
            f"int({id_field.name} & 511)",
            masks,
        )
        # The approximate count avoids a shuffle for sparse ids such as hashes. The exact count caps the broadcast size.
        if ids.selectExpr(f"approx_count_distinct({layout.block})").first()[
            0
        ] > 1.2 * _compute_block_count(n_ids):
            return None
        blocks, n_blocks = checkpoint_and_count(layout.blocks_of(ids.dropna()))
        return cls(layout, blocks) if n_blocks <= _compute_block_count(n_ids) else None


def _compute_block_count(n_keys: int) -> int:
    return max(min(n_keys * BITS_PER_KEY, 8 * MAX_FILTER_BYTES) // _BLOCK_BITS, 1)


def _build_smallest_filter(keys: DataFrame, n_keys: int) -> BitFilter:
    return IdBitmap.of(keys, n_keys) or BloomFilter.of(keys, n_keys)


@dataclass(frozen=True)
class SemiJoinFilter:
    """A semi join split into a prefilter and an exact join, so rows can be transformed and projected in between."""

    wanted: SizedFrame
    bits: BitFilter | None

    @classmethod
    def of(cls, side: SizedFrame, *keys: str) -> SemiJoinFilter:
        """Broadcast a small key set directly; otherwise build an ``IdBitmap`` or a ``BloomFilter``."""
        key_set = side.narrowed(side.rows.select(*keys))
        return cls(
            key_set,
            None if side.small else _build_smallest_filter(key_set.rows, side.n_rows),
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the matching ``rows``, possibly with a few false positives, without a shuffle."""
        return self.bits.passing(rows) if self.bits else self._joined(rows)

    def confirmed(self, rows: DataFrame, salt_by: str | None = None) -> DataFrame:
        """Remove false positives from prefiltered rows. Pass a ``salt_by`` column if the keys may be skewed."""
        if not isinstance(self.bits, BloomFilter):
            return rows
        if salt_by is None:
            return self._joined(rows)
        # The skew join reads its input twice, so checkpoint to avoid recomputing upstream work.
        keys = self.wanted.rows.columns
        rows = checkpoint(rows)
        return self.wanted.attach_to(
            rows, *keys, how="left_semi", salt_by=salt_by
        ).select(*rows.columns)

    def _joined(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            self.wanted.hinted(), self.wanted.rows.columns, "left_semi"
        ).select(*rows.columns)


def prefiltered_join(
    rows: DataFrame, side: SizedFrame, *keys: str, salt_by: str = "course_id"
) -> DataFrame:
    """Inner join ``rows`` with ``side``, dropping most unmatched rows before the shuffle."""
    return side.attach_to(
        rows if side.small else SemiJoinFilter.of(side, *keys).passing(rows),
        *keys,
        salt_by=salt_by,
    )


def prefiltered_anti_join(
    rows: DataFrame, excluded: SizedFrame, key: str, salt_by: str
) -> DataFrame:
    """Anti join ``rows`` with ``excluded``, shuffling only the false positives of a filter on the excluded keys.

    False positives are identified on the key column alone, then a second filter recovers their full rows.
    """
    if excluded.small:
        return rows.join(excluded.hinted(), key, "left_anti").select(*rows.columns)
    non_null_rows = rows.filter(col(key).isNotNull())
    keys = excluded.rows.select(key)
    bit_filter = _build_smallest_filter(keys, excluded.n_rows)
    if isinstance(bit_filter, IdBitmap):
        return bit_filter.stopped(rows)
    candidates = bit_filter.passing(non_null_rows)
    false_positive_filter = SemiJoinFilter.of(
        SizedFrame.of(candidates.select(key).distinct().join(keys, key, "left_anti")),
        key,
    )
    false_positives = false_positive_filter.confirmed(
        false_positive_filter.passing(candidates), salt_by
    )
    return (
        bit_filter.stopped(non_null_rows)
        .union(false_positives)
        .union(rows.filter(col(key).isNull()))
    )
