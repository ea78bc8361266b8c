"""Range-partitioned tables. Each Parquet file holds one key range, so a change rewrites only the affected files."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, when, xxhash64

from aulario.functions.constants import collection_literal, range_index
from aulario.operators.ordering import with_row_number, top
from aulario.sources.files import Location
from aulario.sources.schemas import column_types
from aulario.sources.scratch import checkpoint_and_count
from aulario.sources.tables import empty_df

_SAMPLES_PER_RANGE = 32
_RANGE_WRITE_OPTIONS = {
    "maxRecordsPerFile": 0,
    "parquet.page.row.count.limit": 2048,
    "parquet.bloom.filter.adaptive.enabled": True,
}

RangeStart = int | str | None


@dataclass(frozen=True)
class Table:
    """A stored table definition. Rows are upserted and deleted by ``key``, and each file is sorted by ``sort_by``.

    ``ranged_by`` is a string or integer SQL expression over the key; it defaults to the first key column.
    ``summaries`` pairs each summary table with its aggregation function, which accepts extra grouping columns.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    ranged_by: str | None = None
    summaries: tuple[tuple[Table, Callable[..., DataFrame]], ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(column_types(self.schema))

    @property
    def range_key(self) -> str:
        return self.ranged_by or (self.key or self.columns)[0]

    def typed(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from ``rows`` and cast them to their declared types."""
        fields = column_types(self.schema).items()
        return rows.selectExpr(
            *(f"CAST({name} AS {data_type}) AS {name}" for name, data_type in fields)
        )

    def placed(self, rows: DataFrame, starts: Sequence[RangeStart]) -> DataFrame:
        """Add each row's ``range_key`` and ``range_no``, the index of its range in ``starts``."""
        keyed_df = rows.selectExpr("*", f"{self.range_key} AS range_key")
        return keyed_df.withColumn("range_no", range_index(col("range_key"), starts))

    def dealt(self, rows: DataFrame, starts: Sequence[RangeStart]) -> DataFrame:
        """Add the same columns as ``placed`` and repartition by ``range_no``.

        Spark interprets the search in ``placed``. Here each binary search step is a projection that uses codegen.
        A filter on ``range_no`` would repeat every step many times, so use ``placed`` when filtering.
        """
        bounds = collection_literal(
            list(starts),
            "array<string>" if isinstance(starts[-1], str) else "array<bigint>",
        )
        rows = rows.selectExpr("*", f"{self.range_key} AS range_key", "0 AS range_no")
        range_no = col("range_no")
        for bit in reversed(range((len(starts) - 1).bit_length())):
            should_advance = get(bounds, range_no + (1 << bit)) <= col("range_key")
            rows = rows.withColumn(
                "range_no",
                when(should_advance, range_no + (1 << bit)).otherwise(range_no),
            )
        return rows.repartitionById(len(starts), "range_no")


class KeyRange(NamedTuple):
    """Keys from ``start`` up to the next range's start. ``path`` is a directory, or one of its ``n_files`` files."""

    start: RangeStart = None
    path: str | None = None
    n_bytes: int = 0
    n_files: int = 1


def sort_ranges(ranges: Iterable[KeyRange]) -> list[KeyRange]:
    return sorted(ranges, key=lambda r: (r.start is not None, r.start))


def scan_ranges(data: Location, table: Table, ranges: Iterable[KeyRange]) -> DataFrame:
    """Read the given ranges, using a single directory path wherever all of a directory's files are selected."""
    non_empty = [(r.path.partition("/")[0], r) for r in ranges if r.path]
    n_selected = Counter(folder for folder, _ in non_empty)
    paths = sorted(
        {
            (data / (folder if n_selected[folder] == r.n_files else r.path)).uri
            for folder, r in non_empty
        }
    )
    return (
        data.spark.read.schema(table.schema).parquet(*paths)
        if paths
        else empty_df(data.spark, table.schema)
    )


def write_whole(
    data: Location, table: Table, rows: DataFrame, **options: object
) -> KeyRange:
    """Write ``rows`` to a new directory as a single range, without repartitioning."""
    folder = f"{table.name}-{uuid.uuid4().hex}"
    rows = table.typed(rows)
    rows = rows.sortWithinPartitions(*table.sort_by) if table.sort_by else rows
    rows.write.options(**options).parquet((data / folder).uri)
    return KeyRange(None, folder, (data / folder).size())


def write_range_partitions(
    data: Location, table: Table, df: DataFrame, starts: Sequence[RangeStart]
) -> list[KeyRange]:
    """Write each partition as one range. Bloom filters and small pages speed up lookups on the first sort column."""
    options = dict(_RANGE_WRITE_OPTIONS)
    for name in set(table.sort_by[:1]) - set(table.key[:1]):
        options |= {
            f"parquet.bloom.filter.enabled#{name}": True,
            f"parquet.bloom.filter.candidates.number#{name}": 11,
        }
    folder = write_whole(data, table, df, **options).path
    sizes = (data / folder).sizes()
    files = {
        int(name.split("-")[1]): (f"{folder}/{name}", sizes[name])
        for name in sizes
        if name.startswith("part-")
    }
    return [
        KeyRange(start, *files[i], len(files)) if i in files else KeyRange(start)
        for i, start in enumerate(starts)
    ]


def compute_split_keys(
    table: Table, ranged_df: DataFrame, n_splits: int
) -> set[RangeStart]:
    """Return deterministic keys that split the ranges in ``ranged_df`` into about ``n_splits`` equal parts."""
    rows_per_split = math.ceil(ranged_df.count() / n_splits)
    stride = max(rows_per_split // _SAMPLES_PER_RANGE, 1)
    sample = ranged_df.filter(
        xxhash64("range_key", *table.sort_by) % stride == 0
    ).select("range_no", "range_key")
    ranked = top(sample.dropna(), ["range_no"], ["range_key"], -1)
    boundaries = ranked.filter(
        f"rank > 1 AND (rank - 1) % {max(rows_per_split // stride, 1)} = 0"
    )
    return {row.range_key for row in boundaries.collect()}


def compute_weighted_starts(
    table: Table, rows: DataFrame, weight: Column, target_weight: int
) -> list[RangeStart]:
    """Return start keys for ranges with a total ``weight`` of up to about ``target_weight`` each.

    If ``rows`` don't fit in a single range, create enough ranges to use all cores.
    """
    stride = max(target_weight // _SAMPLES_PER_RANGE, 1)
    keyed_df = rows.select(
        expr(f"{table.range_key} AS range_key"), weight.alias("weight")
    ).dropna()
    repeat_expr = f"int((pmod(xxhash64(range_key), {stride}) + weight) div {stride})"
    sample, n_samples = checkpoint_and_count(
        keyed_df.selectExpr(
            f"explode(array_repeat(range_key, {repeat_expr})) AS range_key"
        )
    )
    if n_samples <= _SAMPLES_PER_RANGE:
        return [None]
    step = min(
        _SAMPLES_PER_RANGE,
        math.ceil(n_samples / rows.sparkSession.sparkContext.defaultParallelism),
    )
    boundaries = with_row_number(sample, ["range_key"], "draw", after=-1).filter(
        f"draw > 0 AND draw % {step} = 0"
    )
    return [None, *sorted({row.range_key for row in boundaries.collect()})]
