"""Order-dependent operations that stay parallel on skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from aulario.sources.scratch import checkpoint

# Up to this limit, Spark by default applies a per-group limit in each map task before the shuffle.
MAP_SIDE_LIMIT = 1000
MAX_WINDOW_ROWS = 50_000

SortOrder = Sequence[Column | str]


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` per key. Each map task shuffles only one row per key."""
    return _select_row_per_key(rows, keys, order, max_by)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order`` per key."""
    return _select_row_per_key(rows, keys, order, min_by)


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected = rows.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("picked")
    )
    return selected.select(*keys, "picked.*")


def top(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    max_group_size: float = math.inf,
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based ``rank``. A negative ``k`` keeps all rows.

    Uses a regular window if ``k`` or a known ``max_group_size`` keeps its tasks small.
    """
    if 0 <= k < MAP_SIDE_LIMIT or max_group_size <= MAX_WINDOW_ROWS:
        ranked = rows.withColumn(
            "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = SlicedWindow.of(rows, keys, order).running_total(lit(1), "rank").rows
        ranked = ranked.withColumn("rank", expr("int(rank)"))
    return ranked if k < 0 else ranked.filter(f"rank <= {k:d}")


def with_row_number(
    rows: DataFrame, order: SortOrder, name: str, after: int = 0
) -> DataFrame:
    """Number all rows consecutively from ``after + 1``, without moving them to a single partition.

    ``order`` must be a total order. Only one count per partition is collected to the driver.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The generated ID holds the partition ID in its upper bits and the row's index within it in the lower 33.
    checkpointed = checkpoint(
        sorted_df.withColumn("place", monotonically_increasing_id())
    )
    sizes = dict(checkpointed.groupBy(expr("shiftright(place, 33)")).count().collect())
    offsets = accumulate(
        (sizes.get(pid, 0) for pid in range(max(sizes, default=0))), initial=after + 1
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[int(shiftright(place, 33))]"
    return checkpointed.withColumn(
        name, expr(f"{offset_sql} + place % {1 << 33}")
    ).drop("place")


def with_block_number(rows: DataFrame, order: SortOrder, size: int) -> DataFrame:
    """Add a ``block`` number that splits the sorted rows into blocks of ``size``, regardless of key skew."""
    return with_row_number(rows, order, "block", after=-1).withColumn(
        "block", expr(f"block div {size:d}")
    )


@dataclass(frozen=True)
class SlicedWindow:
    """Window functions over groups of any size.

    A regular window processes a whole group in one task. This class range-partitions the rows into evenly
    sized slices, runs the window within each slice, and carries one summary row per slice over to the next.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: SortOrder

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: SortOrder) -> SlicedWindow:
        """Range-partition ``rows`` into slices. ``order`` must be a total order within each key."""
        partitioned = rows.repartitionByRange(*keys, *order)
        # Range bounds are sampled, so checkpoint to make both branches of the plan see the same slices.
        return cls(
            checkpoint(partitioned.withColumn("slice_no", spark_partition_id())),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("slice_no")

    def running_total(self, value: Column, name: str) -> SlicedWindow:
        """Add the cumulative sum of ``value`` per key, including the current row."""
        preceding_slices = self._slices().rowsBetween(Window.unboundedPreceding, -1)
        running_window = self._inside_slice().rowsBetween(Window.unboundedPreceding, 0)
        rows = self._with_carry(F.sum(value), F.sum("summary").over(preceding_slices))
        total = expr("coalesce(carry, 0)") + F.sum(value).over(running_window)
        return replace(self, sliced=rows.withColumn(name, total).drop("carry"))

    def previous(self, column: str, name: str) -> SlicedWindow:
        """Add the previous row's value of ``column``. The column must be non-null and the order ascending."""
        last_value = max_by(column, struct(*self.order))
        rows = self._with_carry(last_value, lag("summary").over(self._slices()))
        previous_value = coalesce(lag(column).over(self._inside_slice()), "carry")
        return replace(self, sliced=rows.withColumn(name, previous_value).drop("carry"))

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("slice_no")

    def _inside_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "slice_no").orderBy(*self.order)

    def _with_carry(self, summary: Column, carry: Column) -> DataFrame:
        join_keys = [*self.keys, "slice_no"]
        summaries = self.sliced.groupBy(*join_keys).agg(summary.alias("summary"))
        return self.sliced.join(
            summaries.select(*join_keys, carry.alias("carry")), join_keys
        )
