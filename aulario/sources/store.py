"""Versioned Parquet tables with atomic multi-table commits.

Changes are copy-on-write: an anti join and a union over the affected key ranges, written to a new
directory under ``data/``. A numbered manifest under ``versions/`` lists every table's files, and writing
it commits the transaction. A job that fails earlier leaves the last version intact, and reads are plain scans.

Only one writer is supported at a time. Files are never overwritten or deleted; ``Store.unused_files``
lists the ones a retention job can safely remove.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from aulario.operators.partitioning import SizedFrame
from aulario.session import run_concurrently
from aulario.sources.files import Location
from aulario.sources.ranges import (
    KeyRange,
    RangeStart,
    Table,
    compute_split_keys,
    sort_ranges,
    scan_ranges,
    compute_weighted_starts,
    write_range_partitions,
    write_whole,
)

# A range that exceeds this size is split into ranges of about half this size.
FILE_BYTES = 64 << 20
_SMALL_TABLE_FILES = 8


class Snapshot:
    """All tables in a store at one version. ``marks`` holds counters committed with that version."""

    def __init__(self, root: Location, version: int):
        self.root = root
        self.data = root / "data"
        self.version = version
        manifest = (
            json.loads(_version_file(root, version).read_text())
            if version
            else {"ranges": {}}
        )
        if "ranges" not in manifest:
            raise ValueError(
                f"{root.uri} was written before release 0.4. Load its courses into a new store."
            )
        self.marks: dict[str, int] = manifest.get("marks", {})
        self.schemas: dict[str, str] = manifest.get("schemas", {})
        self.ranges = {
            name: [KeyRange(*r) for r in ranges]
            for name, ranges in manifest["ranges"].items()
        }

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it was never written."""
        return scan_ranges(self.data, table, self.ranges.get(table.name, []))

    def is_written(self, table: Table) -> bool:
        """Return whether the table has any data files."""
        return any(r.path for r in self.ranges.get(table.name, []))


class Transaction(Snapshot):
    """A writable snapshot that accepts concurrent changes from multiple threads."""

    def __init__(self, root: Location, version: int):
        super().__init__(root, version)
        self._locks: dict[str, RLock] = {}

    def declare(self, *tables: Table) -> None:
        """Create empty tables and their summary tables if they don't exist. Schema changes are rejected."""
        for table in tables:
            self.ranges.setdefault(table.name, [KeyRange()])
            if self.schemas.setdefault(table.name, table.schema) != table.schema:
                raise ValueError(
                    f"Table {table.name} is stored as: {self.schemas[table.name]}"
                )
            self.declare(*dict(table.summaries))

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self.merge(table, rows, None)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._empty(table)
        self.append(table, rows)

    def fill(
        self,
        table: Table,
        source_df: DataFrame,
        starts: list[RangeStart],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the table with ``transform`` applied to ``source_df``, range-partitioned by ``starts``.

        The source rows are shuffled instead of the much larger output, which is written only once.
        ``transform`` must therefore preserve the partitioning and each source row's key.
        """
        partitioned_df = table.dealt(source_df, starts)
        with self._lock(table):
            self.declare(table)
            self._empty(table)
            self._adopt(
                table,
                write_range_partitions(
                    self.data, table, transform(partitioned_df), starts
                ),
            )

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` by key and return a materialized copy of them."""
        with self._lock(table):
            if not self.is_written(table):
                self.append(table, rows)
                return self.read(table)
            updates = SizedFrame.of(table.typed(rows))
            if updates.n_rows:
                self.merge(table, updates.rows, updates)
            return updates.rows

    def delete(self, keys: DataFrame, *tables: Table) -> None:
        """Delete rows matching ``keys`` from the tables, which must share the same key columns."""
        deletes = SizedFrame.of(keys.select(*tables[0].key))
        merges = [
            partial(self.merge, table, scan_ranges(self.data, table, []), deletes)
            for table in tables
            if deletes.n_rows
        ]
        run_concurrently(self.root.spark, *merges)

    def merge(
        self, table: Table, inserts: DataFrame, deletes: SizedFrame | None
    ) -> None:
        """Delete rows whose keys are in ``deletes``, then append ``inserts``, which is evaluated only once."""
        keys = (
            deletes.narrowed(deletes.rows.select(*table.key))
            if deletes and deletes.n_rows
            else None
        )
        with self._lock(table):
            self.declare(table)
            ranges = self.ranges[table.name]
            if len(ranges) == 1:
                retained_df = _exclude_keys(
                    self.read(table).coalesce(_SMALL_TABLE_FILES), keys
                )
                ranges, inserts = [KeyRange()], (
                    retained_df.union(table.typed(inserts))
                    if ranges[0].path
                    else inserts
                )
            # Even a large change may have few partitions, so defer sorting until after range partitioning.
            staged = write_whole(
                self.data,
                replace(table, sort_by=()) if len(ranges) > 1 else table,
                inserts,
            )
            if len(ranges) > 1 or staged.n_bytes > FILE_BYTES:
                self._rewrite(table, ranges, staged, keys)
            else:
                self._adopt(table, [staged], is_whole=True)

    def _rewrite(
        self,
        table: Table,
        ranges: list[KeyRange],
        staged: KeyRange,
        keys: SizedFrame | None,
    ) -> None:
        """Rewrite the ranges affected by the ``staged`` rows or deleted ``keys``, splitting oversized ones."""
        starts, inserts = [r.start for r in ranges], scan_ranges(
            self.data, table, [staged]
        )
        changes = table.placed(inserts, starts).selectExpr("range_no", "1 AS n")
        if keys:
            changes = changes.union(
                table.placed(keys.rows, starts).selectExpr("range_no", "0")
            )
        if not (insert_counts := dict(changes.groupBy("range_no").sum("n").collect())):
            return
        avg_row_bytes = staged.n_bytes / max(sum(insert_counts.values()), 1)
        sizes = {
            i: ranges[i].n_bytes + n * avg_row_bytes for i, n in insert_counts.items()
        }
        new_starts = {starts[i] for i in sizes}
        if oversized := {i: size for i, size in sizes.items() if size > FILE_BYTES}:
            oversized_df = table.placed(
                scan_ranges(self.data, table, (ranges[i] for i in oversized)).union(
                    inserts
                ),
                starts,
            )
            oversized_df = oversized_df.filter(
                f"range_no IN ({', '.join(map(str, oversized))})"
            )
            new_starts |= compute_split_keys(
                table, oversized_df, math.ceil(2 * sum(oversized.values()) / FILE_BYTES)
            )
        starts = [r.start for r in sort_ranges(map(KeyRange, new_starts))]
        merged_df = _exclude_keys(
            scan_ranges(self.data, table, (ranges[i] for i in sizes)), keys
        ).union(inserts)
        self._adopt(
            table,
            write_range_partitions(
                self.data, table, table.dealt(merged_df, starts), starts
            ),
        )

    def _adopt(
        self, table: Table, new_ranges: list[KeyRange], is_whole: bool = False
    ) -> None:
        """Register ``new_ranges``, replacing ranges with the same start keys, and write their summaries.

        Each range is aggregated in the task that writes its summary, so there is one shuffle and each task holds
        the groups of one range. A small single-range table (``is_whole``) is aggregated across all cores.
        """
        starts = [r.start for r in new_ranges]
        self.ranges[table.name] = sort_ranges(
            {r.start: r for r in self.ranges[table.name] + new_ranges}.values()
        )

        def write_summary(summary: Table, aggregate: Callable[..., DataFrame]) -> None:
            assign_ranges = table.placed if is_whole else table.dealt
            summary_df = aggregate(
                assign_ranges(scan_ranges(self.data, table, new_ranges), starts),
                "range_no",
            )
            if is_whole:
                self._adopt(
                    summary, [write_whole(self.data, summary, summary_df)], is_whole
                )
            else:
                self._adopt(
                    summary,
                    write_range_partitions(self.data, summary, summary_df, starts),
                )

        run_concurrently(
            self.root.spark,
            *(partial(write_summary, *pair) for pair in table.summaries),
        )

    def _empty(self, table: Table) -> None:
        self.ranges.update(
            {target.name: [KeyRange()] for target in (table, *dict(table.summaries))}
        )

    def _lock(self, table: Table) -> RLock:
        return self._locks.setdefault(table.name, RLock())


def compute_initial_starts(
    table: Table, source_df: DataFrame, n_bytes: Column
) -> list[RangeStart]:
    """Return range start keys for ``Transaction.fill``, given each source row's size in ``n_bytes``.

    Each range is small enough for a task to sort in memory and leaves room for growth.
    """
    return compute_weighted_starts(table, source_df, n_bytes, FILE_BYTES // 4)


def _exclude_keys(rows: DataFrame, keys: SizedFrame | None) -> DataFrame:
    if keys is None:
        return rows
    join_condition = " AND ".join(
        f"kept.{name} <=> ended.{name}" for name in keys.rows.columns
    )
    return rows.alias("kept").join(
        keys.hinted().alias("ended"), expr(join_condition), "left_anti"
    )


class Store:
    """A set of versioned tables stored under one root location."""

    def __init__(self, spark: SparkSession, location: str):
        self.root = Location(spark, location)

    def version(self) -> int:
        """Return the latest version, or 0 before the first commit, without listing the directory."""
        latest, step = 0, 1
        while step:
            if _version_file(self.root, latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version, isolated from later commits."""
        return Snapshot(self.root, self.version())

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all changes made in the block as one version, or nothing if the block fails.

        Raises ``FileExistsError`` if another writer committed a version in the meantime.
        """
        txn = Transaction(self.root, self.version())
        yield txn
        manifest = {"marks": txn.marks, "schemas": txn.schemas, "ranges": txn.ranges}
        _version_file(self.root, txn.version + 1).publish_text(
            json.dumps(manifest, sort_keys=True)
        )

    def unused_files(self, keep_versions: int = 1) -> list[str]:
        """List data directories and files not referenced by the latest ``keep_versions`` versions.

        Call this only while no writer is active.
        """
        latest, data = self.version(), self.root / "data"
        snapshots = (
            Snapshot(self.root, version)
            for version in range(max(latest - keep_versions, 0) + 1, latest + 1)
        )
        referenced = {
            r.path
            for snapshot in snapshots
            for ranges in snapshot.ranges.values()
            for r in ranges
            if r.path
        }
        parent_dirs = {path.partition("/")[0] for path in referenced} - referenced
        files = [
            f"{folder}/{name}"
            for folder in parent_dirs
            for name in (data / folder).children()
            if name != "_SUCCESS"
        ]
        return [
            (data / path).uri
            for path in sorted({*data.children(), *files} - parent_dirs - referenced)
        ]


def _version_file(root: Location, version: int) -> Location:
    return root / "versions" / f"{version:012d}.json"
