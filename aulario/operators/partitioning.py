"""Partitioning helpers that distribute small inputs across all cores and skewed join keys across many tasks."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit, substring_index
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from aulario.functions.sql import literal
from aulario.session import get_parallelism
from aulario.sources.files import Location
from aulario.sources.scratch import checkpoint_and_aggregate

BROADCAST_BYTES = 32 << 20
SPLIT_BYTES = 128 << 20
PORTION_BYTES = 8 << 20
TASK_ROWS = 1_000_000
TILE_ROWS = 500_000
TILE_RESULTS = 10_000_000
MAX_PUSHED_KEYS = 256
MAX_PUSHDOWN_SITES = 64
# Parquet checks each value of an IN list of up to ten against a file's statistics, but only a longer list's min and max.
_MAX_SHORT_LIST_SIZE = 10
_FILE_SAMPLE_SIZE = 16


def has_few_files(rows: DataFrame) -> bool:
    """Return whether a batch DataFrame's input files are too few and too small to keep all cores busy."""
    spark = rows.sparkSession
    files = [] if rows.isStreaming else rows.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    return (
        0 < len(files) < cores
        and len(files) * Location(spark, unquote(files[0])).size() < cores * SPLIT_BYTES
    )


def repartition_if_few_files(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table with few files across all cores, ahead of expensive per-row work.

    Large tables are returned unchanged, so this adds no shuffle at scale.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, *keys) if has_few_files(rows) else rows


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Like ``repartition_if_few_files``, for memory-intensive work: each task gets about ``PORTION_BYTES`` of input."""
    spark = rows.sparkSession
    files = sorted(rows.inputFiles())
    sampled_sizes = [
        Location(spark, unquote(path)).size()
        for path in files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    ]
    n_partitions = math.ceil(
        len(files) * sum(sampled_sizes) / max(len(sampled_sizes), 1) / PORTION_BYTES
    )
    is_large = n_partitions > spark.sparkContext.defaultParallelism
    return (
        rows.repartition(n_partitions, *keys)
        if is_large
        else repartition_if_few_files(rows, *keys)
    )


def deal(rows: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """Hash-partition small but expensive rows that Spark would otherwise coalesce into few tasks.

    Pass the total number of rows to be sorted or grouped as ``n_rows`` to cap each task at about ``TASK_ROWS``.
    """
    return rows.repartition(
        max(get_parallelism(rows.sparkSession), math.ceil(n_rows / TASK_ROWS)), *keys
    )


def pushdown_isin(column: str, keys: Collection[str | int]) -> Column:
    """Build an IN predicate for a few values, in a form that Parquet can use to skip files and pages."""
    literals = [literal(key) for key in sorted(keys)]
    if not literals:
        return lit(False)
    in_clause = f"{column} IN ({', '.join(literals)})"
    if not _MAX_SHORT_LIST_SIZE < len(literals) <= MAX_PUSHED_KEYS:
        return expr(in_clause)
    chunked_clauses = " OR ".join(
        f"{column} IN ({', '.join(chunk)})"
        for chunk in batched(literals, _MAX_SHORT_LIST_SIZE)
    )
    return expr(f"{in_clause} AND ({chunked_clauses})")


def in_site_url_ranges(urls: DataFrame) -> Column:
    """Build a predicate that ``url`` is within any site's min/max range in ``urls``; always true for too many sites.

    A batch may have any number of URLs, but crawls visit few sites at a time. Stored tables are sorted
    by URL within each file, so these ranges let Parquet skip the files and pages of all other sites.
    """
    by_site = urls.select("url").dropna().groupBy(substring_index("url", "/", 3))
    url_ranges = (
        by_site.agg(F.min("url"), F.max("url")).limit(MAX_PUSHDOWN_SITES + 1).collect()
    )
    # A bound containing invalid UTF-8 is altered when collected, so it no longer matches the stored value.
    if len(url_ranges) > MAX_PUSHDOWN_SITES or any(
        "\ufffd" in low + high for _, low, high in url_ranges
    ):
        return lit(True)
    predicates = [
        f"url >= {literal(low)} AND url <= {literal(high)}"
        for _, low, high in sorted(url_ranges)
    ]
    return expr(" OR ".join(predicates) or "false")


@dataclass(frozen=True)
class SizedFrame:
    """A checkpointed join side with a measured size, such as a table of query phrases."""

    rows: DataFrame
    small: bool
    n_rows: int
    facts: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: DataFrame, growth: str = "1", **aggregates: str) -> SizedFrame:
        """Checkpoint ``rows`` and estimate their size. Results of extra SQL ``aggregates`` are stored in ``facts``.

        ``growth`` is a SQL expression for how many rows each row may expand to before being passed to ``narrowed``.
        """
        row_bytes_sql = " + ".join(_column_bytes_sql(column) for column in rows.schema)
        total_bytes_sql = f"coalesce(sum(({growth}) * (0L + {row_bytes_sql})), 0)"
        checkpointed, stats = checkpoint_and_aggregate(
            rows, n_bytes=total_bytes_sql, n_rows="count(*)", **aggregates
        )
        return cls(
            checkpointed, stats["n_bytes"] <= BROADCAST_BYTES, stats["n_rows"], stats
        )

    def narrowed(self, rows: DataFrame) -> SizedFrame:
        """Wrap ``rows`` without measuring them. Their size must be bounded by this frame's, up to a small factor."""
        return replace(self, rows=rows)

    def reduced(self, rows: DataFrame) -> SizedFrame:
        """Like ``narrowed``, but measure ``rows`` if this frame is large, since they may be small enough to broadcast."""
        return self.narrowed(rows) if self.small else SizedFrame.of(rows)

    def hinted(self) -> DataFrame:
        """Return the rows with a broadcast hint if small, else a merge hint. For skewed keys, use ``attach_to``."""
        return broadcast(self.rows) if self.small else self.rows.hint("merge")

    def attach_to(
        self,
        rows: DataFrame,
        *keys: str,
        how: str = "inner",
        salt_by: str = "course_id",
    ) -> DataFrame:
        """Join this frame to ``rows``, using a broadcast join if it is small and ``tiled_join`` otherwise."""
        if self.small:
            return rows.join(self.hinted(), list(keys), how)
        return tiled_join(rows, self.rows, keys, salt_by, how)

    def pruned(self, table: DataFrame, key: str) -> DataFrame:
        """Prune ``table`` to this frame's keys by predicate pushdown. With many keys, non-matching rows may remain.

        Large sets of URLs are filtered with ``in_site_url_ranges``, unless the table is too small to benefit.
        """
        if self._has_few_keys:
            return table.filter(
                pushdown_isin(
                    key,
                    {value for (value,) in self.rows.select(key).dropna().collect()},
                )
            )
        if key == "url" and table.inputFiles() and not has_few_files(table):
            return table.filter(in_site_url_ranges(self.rows))
        return table

    def matching(self, table: DataFrame, key: str) -> DataFrame:
        """Return exactly the rows of ``table`` whose key is in this frame."""
        candidates = self.pruned(table, key)
        return (
            candidates
            if self._has_few_keys
            else candidates.join(self.hinted(), key, "left_semi")
        )

    @property
    def _has_few_keys(self) -> bool:
        return self.small and self.n_rows <= MAX_PUSHED_KEYS


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join with salting for skewed keys: on both sides of an inner join, or on the left of a left, semi or anti join.

    Adaptive query execution sees a join's input size but not its output size, so keys are counted first. A key
    with too many input or output rows for one task is split into a grid of tiles: each row is salted along
    its own axis and replicated along the other. All other keys are joined without salting.
    """

    def n_splits_sql(side: str, other_side: str) -> str:
        rows_per_tile = f"greatest(sqrt({TILE_RESULTS}), least({TILE_ROWS}, {TILE_RESULTS} / n_{other_side}))"
        return f"ceil(n_{side} / {rows_per_tile}) AS {side}_splits"

    def assign_tiles(
        rows: DataFrame, salt: str, side: str, other_side: str
    ) -> DataFrame:
        return rows.join(skewed_keys.hinted(), keys, "left").selectExpr(
            *rows.columns,
            f"pmod(xxhash64({salt}), coalesce({side}_splits, 1)) AS {side}_tile",
            f"explode(sequence(0, coalesce({other_side}_splits, 1) - 1)) AS {other_side}_tile",
        )

    keys = list(keys)
    key_counts = left.groupBy(keys).agg(count("*").alias("n_left"))
    right_counts = right.groupBy(keys).agg(count("*").alias("n_right"))
    key_counts = key_counts.join(
        right_counts, keys, "inner" if how == "inner" else "left"
    )
    right_splits = (
        n_splits_sql("right", "left") if how == "inner" else "1L AS right_splits"
    )
    splits = key_counts.fillna(1, "n_right").selectExpr(
        *keys, n_splits_sql("left", "right"), right_splits
    )
    skewed_keys = SizedFrame.of(splits.filter("left_splits > 1 OR right_splits > 1"))
    if not skewed_keys.n_rows:
        return left.join(right.hint("merge"), keys, how)
    tile_keys = ["left_tile", "right_tile"]
    left_tiles = deal(assign_tiles(left, salt_by, "left", "right"), *keys, *tile_keys)
    right_tiles = deal(
        assign_tiles(right, ", ".join(right.columns), "right", "left"),
        *keys,
        *tile_keys,
    )
    return left_tiles.join(right_tiles.hint("merge"), keys + tile_keys, how).drop(
        *tile_keys
    )


def _column_bytes_sql(column: StructField) -> str:
    if isinstance(column.dataType, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({column.name}), 0)"
    if isinstance(column.dataType, AtomicType):
        return "8"
    return f"16 + 2 * coalesce(octet_length(string({column.name})), 0)"
