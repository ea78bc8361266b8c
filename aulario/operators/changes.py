"""Upserts and deletes keyed by URL: turn a change log into the catalog rows to delete and insert."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, max_by, struct

from aulario.operators.ordering import with_row_number
from aulario.operators.partitioning import SizedFrame
from aulario.sources.schemas import COURSE_COLUMNS, INDEXED_FIELDS, RECORD_COLUMNS
from aulario.sources.scratch import checkpoint, checkpoint_and_aggregate

CHANGE_KINDS = ("upsert", "delete")

_NEEDS_ID = "NOT is_gone AND (course_id IS NULL OR was_deleted)"


@dataclass(frozen=True)
class ChangeBatch:
    """Net changes, one per URL, with the URLs held in a ``SizedFrame`` for use in joins."""

    rows: DataFrame
    urls: SizedFrame

    @classmethod
    def of(cls, net: DataFrame) -> ChangeBatch:
        rows = checkpoint(net)
        return cls(rows, SizedFrame.of(rows.select("url")))

    def matching(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows whose URL is in the batch. Files are pruned if it has few URLs or few sites."""
        return self.urls.matching(stored, "url")


@dataclass(frozen=True)
class CatalogDelta:
    """A catalog update that deletes the ``ended`` course ids, if any, and then inserts ``rows``.

    ``last_id`` is the highest id ever assigned, including those in ``rows``.
    """

    ended: SizedFrame | None
    rows: DataFrame
    last_id: int

    @classmethod
    def in_place(cls, rows: DataFrame, last_id: int) -> CatalogDelta:
        """Build a delta that updates existing courses and preserves their ids."""
        return cls(SizedFrame.of(rows.select("course_id")), rows, last_id)

    def applied_to(self, courses: DataFrame) -> DataFrame:
        """Return the catalog with this delta applied."""
        return courses.join(self.ended.hinted(), "course_id", "left_anti").unionByName(
            self.rows
        )

    def reworded(self, courses: DataFrame) -> CatalogDelta:
        """Return the delta without the ``courses`` whose indexed text is unchanged. Only hashes are shuffled."""
        hash_exprs = [
            "course_id",
            f"unhex(sha2(to_json(array({', '.join(INDEXED_FIELDS)})), 256)) AS wording",
        ]
        unchanged = self.rows.selectExpr(*hash_exprs).join(
            courses.selectExpr(*hash_exprs), ["course_id", "wording"], "left_semi"
        )
        unchanged_ids = SizedFrame.of(unchanged.select("course_id")).hinted()
        deleted_ids, rows = (
            df.join(unchanged_ids, "course_id", "left_anti")
            for df in (self.ended.rows, self.rows)
        )
        return CatalogDelta(SizedFrame.of(deleted_ids), rows, self.last_id)


def with_rejection_reason(changes: DataFrame) -> DataFrame:
    """Add a ``reason`` column that explains why a change is rejected, or is null for a valid change."""
    return changes.selectExpr(
        "*",
        """CASE WHEN change_kind IS NULL OR change_kind NOT IN ('upsert', 'delete') THEN 'unknown kind'
                WHEN url IS NULL THEN 'url is null'
                WHEN change_kind = 'upsert' AND title IS NULL THEN 'title is null' END AS reason""",
    )


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Collapse the valid changes for each URL into their net effect, in ``change_id`` order.

    Each row holds the latest change's record. ``is_gone`` is true if that change is a delete, and
    ``was_deleted`` if any change is. ``upsert_id`` and ``delete_id`` are the highest change ids of each kind.
    """
    change_struct = struct(
        "change_id", expr("change_kind = 'delete' AS is_gone"), *RECORD_COLUMNS[1:]
    )
    per_url = (
        with_rejection_reason(changes)
        .filter("reason IS NULL")
        .groupBy("url")
        .agg(
            max_by(change_struct, "change_id").alias("last"),
            *(
                expr(f"max(IF(change_kind = '{kind}', change_id, NULL)) AS {kind}_id")
                for kind in CHANGE_KINDS
            ),
        )
    )
    return per_url.selectExpr(
        "url",
        "last.*",
        "upsert_id",
        "delete_id",
        "delete_id IS NOT NULL AS was_deleted",
    )


def not_yet_applied(
    net: DataFrame, applied: DataFrame, only_kind: str | None = None
) -> DataFrame:
    """Return the net changes that are newer than the ``applied`` ones (``url, upsert_id, delete_id``).

    A change is stale if its id is at or below the highest one applied for its URL, considering only
    ``only_kind`` if given. In particular, replaying a stale delete doesn't reassign the course's id.
    """
    applied_ids = applied.selectExpr(
        "url", *(f"{kind}_id AS applied_{kind}" for kind in CHANGE_KINDS)
    )
    high_water_mark = (
        f"applied_{only_kind}"
        if only_kind
        else "greatest(applied_upsert, applied_delete)"
    )
    pending = net.join(applied_ids, "url", "left").filter(
        f"(change_id <= {high_water_mark}) IS NOT TRUE"
    )
    return pending.withColumns(
        {
            "was_deleted": expr(
                f"was_deleted AND (delete_id <= {high_water_mark}) IS NOT TRUE"
            ),
            **{
                f"{kind}_id": greatest(f"{kind}_id", f"applied_{kind}")
                for kind in CHANGE_KINDS
            },
        }
    )


def as_upserts(records: DataFrame) -> DataFrame:
    """Mark records with distinct URLs as upserts, using the same flags as ``compute_net_changes``."""
    return records.selectExpr("*", "false AS is_gone", "false AS was_deleted")


def highest_id(courses: DataFrame) -> int:
    """Return the maximum ``course_id``, or 0 if there is none."""
    return courses.selectExpr("coalesce(max(course_id), 0)").first()[0]


def assign_ids(
    records: DataFrame, last_id: int, order: Sequence[str] = ("url",)
) -> DataFrame:
    """Assign consecutive ids above ``last_id`` to records with distinct URLs, in URL order by default."""
    return with_row_number(records, order, "course_id", after=last_id)


def resolve_changes(
    courses: DataFrame,
    batch: ChangeBatch,
    last_id: int,
    order: Sequence[str] = ("url",),
) -> CatalogDelta:
    """Join net changes to the stored courses. A course keeps its id unless deleted; new ids follow ``order``."""
    existing = batch.matching(courses.select("url", "course_id"))
    joined, stats = checkpoint_and_aggregate(
        batch.rows.join(existing, "url", "left"), n_new=f"count_if({_NEEDS_ID})"
    )
    rows = joined.filter(f"NOT is_gone AND NOT ({_NEEDS_ID})").select(*COURSE_COLUMNS)
    if stats["n_new"]:
        inserts = assign_ids(joined.filter(_NEEDS_ID).drop("course_id"), last_id, order)
        rows = rows.union(inserts.select(*COURSE_COLUMNS))
    deleted_ids = batch.urls.narrowed(joined.select("course_id").dropna())
    return CatalogDelta(deleted_ids, rows, last_id + stats["n_new"])
