"""Streaming upserts and deletes that keep the catalog and its index up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aulario import catalog
from aulario.sources.scratch import checkpoint
from aulario.streaming.sink import StreamJob


def apply_changes(changes: DataFrame) -> StreamJob:
    """Build a job that applies upserts and deletes in any arrival order. The highest ``change_id`` per URL wins."""
    return StreamJob(
        "apply_changes",
        changes,
        lambda txn, batch_df: catalog.apply_changes(txn, checkpoint(batch_df)),
    )
