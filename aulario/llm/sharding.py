"""Partition documents into shards of near-equal size using sampled split points. Runs entirely in the JVM.

Documents are ordered by a hash key. Quantiles of a size-weighted sample split the key space into many
more ranges than shards. Each range is measured exactly, and oversized ones are resampled and subdivided.
A shard is a contiguous run of ranges; the range count scales with the shard count, not the data volume.
Slots are numbered over sorted slices of the whole dataset, so no task holds an entire shard or range.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from aulario.functions.constants import collection_literal, range_index
from aulario.llm.columns import (
    null_to_empty,
    unpack_passthrough_columns,
    pack_passthrough_columns,
)
from aulario.operators.ordering import with_row_number
from aulario.sources.scratch import checkpoint, checkpoint_and_aggregate

SAMPLES_PER_RANGE = 32
MAX_SUBDIVISIONS = 4
RANGES_PER_BAND = 256
# A key's high bits come from the text hash; the low bits selected by this mask come from the id hash.
_ID_MASK = (1 << 24) - 1
_MIN_KEY = -(1 << 63)


class _KeyRange(NamedTuple):
    start: int
    n_rows: int = 0
    n_bytes: int = 0
    load: int = 0
    is_divisible: bool = False


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    ranges_per_shard: int = 128,
    group_slack: float = 0.05,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1), a zero-based ``shard`` and a zero-based, gapless ``slot``.

    Each shard boundary is within about ``1 / ranges_per_shard`` of the shard size, or one document, of its
    ideal position. Identical texts get adjacent slots. They share a shard unless that would shift the boundary
    by more than ``group_slack`` of the shard size, so even a very large duplicate group does not cause skew.

    Null text is treated as empty, and a null id is treated like any other id. Every row gets a unique slot,
    including duplicate rows. Texts are never split, so a very long one makes its shard oversized, and small
    inputs may leave some shards empty. Existing columns with the output names are replaced, and empty input
    produces empty output. The result depends on the rows and ``seed``, but not on row order. If ``keep_text``
    is false, the text is not shuffled.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    text_hash = xxhash64(lit(seed), null_to_empty(text_column))
    id_hash = xxhash64(lit(seed), id_column)
    rows = pack_passthrough_columns(
        docs,
        *([] if keep_text else [text_column]),
        key=text_hash.bitwiseAND(~_ID_MASK).bitwiseOR(id_hash.bitwiseAND(_ID_MASK)),
        tie=text_hash.bitwiseXOR(id_hash),
        size=octet_length(null_to_empty(text_column)).cast("bigint") + 1,
    )
    ranges = _build_balanced_ranges(
        rows.select("key", "size"), n_shards * ranges_per_shard
    )
    skew_threshold = (
        group_slack * sum(key_range.load for key_range in ranges) / n_shards
    )
    if any(
        needs_salting := [
            key_range.load > skew_threshold
            and key_range.n_rows > 1
            and not key_range.is_divisible
            for key_range in ranges
        ]
    ):
        rows = _salt_duplicate_keys(
            rows,
            _is_in_selected_ranges(
                [key_range.start for key_range in ranges], needs_salting
            ),
        )
        ranges = _build_balanced_ranges(
            rows.select("key", "size"), n_shards * ranges_per_shard
        )
    shard_offsets = _compute_shard_offsets(ranges, n_shards, group_slack)
    # Sorting samples its input first. Checkpoint the narrow rows so that sampling doesn't re-read the text.
    rows = with_row_number(
        rows if keep_text else checkpoint(rows), ["key", "tie"], "row_no", after=-1
    )
    rows = rows.withColumn("shard", range_index(col("row_no"), shard_offsets))
    slot = (
        col("row_no") - collection_literal(shard_offsets, "array<bigint>")[col("shard")]
    )
    return unpack_passthrough_columns(
        rows.withColumn("slot", slot), "size", "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with rows sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _is_in_selected_ranges(starts: list[int], is_selected: list[bool]) -> Column:
    return collection_literal(is_selected, "array<boolean>")[
        range_index(col("key"), starts)
    ]


def _salt_duplicate_keys(rows: DataFrame, is_hot_key: Column) -> DataFrame:
    """Salt hot keys so that rows with the same id and text get separate keys."""
    salted_key = (
        col("key")
        .bitwiseAND(~_ID_MASK)
        .bitwiseOR(xxhash64("repeat").bitwiseAND(_ID_MASK))
    )
    duplicates = checkpoint(
        rows.filter(is_hot_key).withColumn("arrival", monotonically_increasing_id())
    )
    duplicates = with_row_number(
        duplicates, ["key", "tie", "arrival"], "repeat"
    ).withColumn("key", salted_key)
    return rows.filter(~is_hot_key).union(duplicates.select(*rows.columns))


def _build_balanced_ranges(keys: DataFrame, n_ranges: int) -> list[_KeyRange]:
    """Split the key space into roughly ``n_ranges`` or more ranges and return them with their exact sizes."""
    keys, totals = checkpoint_and_aggregate(
        keys, n_rows="count(*)", n_bytes="sum(size)"
    )
    if not totals["n_rows"]:
        return [_KeyRange(_MIN_KEY)]
    # A row's load is its size plus the mean size, which bounds both the bytes and the row count of a range.
    keys = keys.withColumn("load", col("size") + totals["n_bytes"] // totals["n_rows"])
    target = 2 * totals["n_bytes"] / n_ranges
    band_bits = max(1, (n_ranges // RANGES_PER_BAND).bit_length())
    starts, needs_split = [_MIN_KEY], [True]
    for attempt in range(1 + MAX_SUBDIVISIONS):
        starts = sorted(
            {
                *starts,
                *_sample_split_points(
                    keys.filter(_is_in_selected_ranges(starts, needs_split)),
                    target,
                    band_bits,
                    attempt,
                ),
            }
        )
        ranges = _measure_ranges(keys, starts)
        needs_split = [
            key_range.load > 2 * target and key_range.is_divisible
            for key_range in ranges
        ]
        if not any(needs_split):
            break
    return ranges


def _sample_split_points(
    keys: DataFrame, target: float, band_bits: int, attempt: int
) -> set[int]:
    """Return split points about ``target`` load apart, sampling about ``SAMPLES_PER_RANGE`` keys per range.

    The sample stays distributed, partitioned into bands by the high bits of the key. Each band starts a new
    range, so bands can be split independently.
    """
    sample_interval = target / SAMPLES_PER_RANGE
    shift = 64 - band_bits
    sampled_rows = keys.filter(
        f"(0.5D + xxhash64(key, {attempt}) / pow(2, 64)) * {sample_interval!r}D < load"
    )
    sample = (
        sampled_rows.groupBy("key")
        .agg(F.sum(greatest("load", lit(round(sample_interval)))).alias("load"))
        .selectExpr(
            "*",
            f"shiftleft(shiftright(key, {shift}), {shift}) AS band",
            f"key & {~_ID_MASK}L AS copies",
        )
    )
    cumulative_loads = sample.selectExpr(
        "*",
        "sum(load) OVER (PARTITION BY band ORDER BY key) AS so_far",
        f"sum(load) OVER (PARTITION BY band, copies) > {target!r}D AS is_heavy",
    )
    crosses_boundary = (
        f"floor(so_far / {target!r}D) > floor((so_far - load) / {target!r}D)"
    )
    splits_expr = f"IF(is_heavy, array(band, copies, key, try_add(copies, {_ID_MASK + 1})), array(band, copies))"
    split_points = (
        cumulative_loads.selectExpr(
            f"explode(IF({crosses_boundary}, {splits_expr}, array(band)))"
        )
        .dropna()
        .distinct()
    )
    return {key for (key,) in split_points.collect()}


def _measure_ranges(keys: DataFrame, starts: list[int]) -> list[_KeyRange]:
    totals = keys.groupBy(range_index(col("key"), starts).alias("range_no")).agg(
        count("*"), F.sum("size"), F.sum("load"), F.min("key") < F.max("key")
    )
    stats_by_range = {idx: stats for idx, *stats in totals.collect()}
    return [
        _KeyRange(start, *stats_by_range.get(idx, ()))
        for idx, start in enumerate(starts)
    ]


def _compute_shard_offsets(
    ranges: list[_KeyRange], n_shards: int, group_slack: float
) -> list[int]:
    """Return the global row offset at which each shard starts."""
    byte_offsets = list(
        accumulate((key_range.n_bytes for key_range in ranges), initial=0)
    )
    row_offsets = list(
        accumulate((key_range.n_rows for key_range in ranges), initial=0)
    )
    shard_bytes = byte_offsets[-1] / n_shards
    group_boundaries = [
        *(
            idx
            for idx, key_range in enumerate(ranges)
            if not key_range.start & _ID_MASK
        ),
        len(ranges),
    ]

    def find_nearest_boundary(boundaries, target_offset: float) -> tuple[float, int]:
        pos = bisect_left(boundaries, target_offset, key=byte_offsets.__getitem__)
        return min(
            (abs(byte_offsets[idx] - target_offset), idx)
            for idx in boundaries[max(pos - 1, 0) : pos + 1]
        )

    def find_first_range(shard: int) -> int:
        group_distance, group_idx = find_nearest_boundary(
            group_boundaries, shard * shard_bytes
        )
        min_distance, nearest_idx = find_nearest_boundary(
            range(len(ranges)), shard * shard_bytes
        )
        return (
            group_idx
            if group_distance <= min_distance + group_slack * shard_bytes
            else nearest_idx
        )

    return [
        row_offsets[idx]
        for idx in (0, *sorted(map(find_first_range, range(1, n_shards))))
    ]
