"""Upsert caller-supplied course records, individually or as an ordered batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by, struct

from aulario import catalog
from aulario.operators import changes
from aulario.operators.ordering import SlicedWindow
from aulario.operators.partitioning import SizedFrame
from aulario.session import run_concurrently
from aulario.sources.schemas import RECORD_COLUMNS, SCHEMAS
from aulario.sources.store import Store, Transaction
from aulario.sources.tables import single_row_df

_FIELDS = sorted(RECORD_COLUMNS[1:])


def save_record(store: Store, **fields) -> Row:
    """Upsert a course by ``url``; omitted fields are set to null.

    Returns ``outcome, course_id, changed_fields, reason``. The course is searchable when the call returns.
    """
    if unknown_fields := fields.keys() - set(RECORD_COLUMNS):
        raise TypeError(f"A course has no field {', '.join(sorted(unknown_fields))}.")
    record = single_row_df(
        store.root.spark, SCHEMAS["course_changes"], change_id=1, **fields
    )
    catalog.create(store)
    with store.transaction() as txn:
        return save_records(txn, record).drop("change_id", "url").first()


def save_records(txn: Transaction, records: DataFrame) -> DataFrame:
    """Upsert records as if applied sequentially in ``change_id`` order, and report the outcome of each.

    Returns ``change_id, url, outcome, course_id, changed_fields, reason``. The outcome is ``inserted``,
    ``updated`` or ``refused`` (with a ``reason``). New IDs are assigned in insertion order.
    """
    validated = changes.with_rejection_reason(
        records.withColumn("change_kind", lit("upsert"))
    )
    accepted = (
        validated.filter("reason IS NULL")
        .select("url", "change_id", struct(*_FIELDS).alias("record"))
        .distinct()
    )
    url_window = SlicedWindow.of(accepted, ["url"], ["change_id"])
    net_changes = url_window.rows.groupBy("url").agg(
        F.min("change_id").alias("first_change_id"),
        max_by("record", "change_id").alias("last"),
    )
    batch = changes.ChangeBatch.of(
        changes.as_upserts(net_changes.select("url", "first_change_id", "last.*"))
    )
    existing_courses = txn.read(catalog.COURSES)
    stored_records, delta = run_concurrently(
        records.sparkSession,
        lambda: batch.matching(existing_courses).select(
            "url", struct(*_FIELDS).alias("stored")
        ),
        lambda: catalog.merge(txn, batch, ["first_change_id"]),
    )
    courses = SizedFrame.of(
        delta.rows.select("url", "course_id").join(stored_records, "url", "left")
    )
    upserted = courses.attach_to(
        url_window.previous("record", "earlier").rows, "url", salt_by="change_id"
    )
    diff_sql = ", ".join(
        f"IF(record.{name} <=> replaced.{name}, NULL, '{name}')" for name in _FIELDS
    )
    outcomes = upserted.withColumn(
        "replaced", coalesce("earlier", "stored")
    ).selectExpr(
        "change_id",
        "url",
        "IF(replaced IS NULL, 'inserted', 'updated') AS outcome",
        "course_id",
        f"array_compact(array({diff_sql})) AS changed_fields",
    )
    rejected = validated.filter("reason IS NOT NULL").selectExpr(
        "change_id", "url", "'refused' AS outcome", "reason"
    )
    return outcomes.unionByName(rejected.distinct(), allowMissingColumns=True)
