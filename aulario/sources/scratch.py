"""Checkpointing of intermediate results to the shared directory set by ``spark.checkpoint.dir``.

Jobs checkpoint any DataFrame they reuse or iterate on, so losing an executor reruns only that executor's tasks.
"""

from __future__ import annotations

import tempfile
import uuid
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

_CHECKPOINT_DIR_LOCK = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="aulario-")
        if current_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory, for jobs without an output path."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_aggregate(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate SQL aggregates over them in the same pass."""
    observation = Observation()
    metrics = [expr(sql).alias(name) for name, sql in aggregates.items()]
    checkpointed_df = checkpoint(rows.observe(observation, *metrics))
    return checkpointed_df, observation.get


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return the result with its row count."""
    checkpointed_df, metrics = checkpoint_and_aggregate(rows, n_rows="count(*)")
    return checkpointed_df, metrics["n_rows"]
