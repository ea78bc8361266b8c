"""Streaming ingestion and indexing of course pages. Cost scales with batch size rather than catalog size.

Upserting a course requires its id, the latest capture applied to it, and whether its text has changed.
Looking those up for thousands of URLs would scan most files of the stored tables, so the stream caches
them as keyed state, one *entry* per URL. A batch then reads only the key ranges that it rewrites, and
skips reindexing pages whose text is unchanged.

The state is bootstrapped from a *seed*: all entries for one catalog revision, which the stream reads
as a second source. A new seed is written on startup if another job has changed the catalog, invalidating
entries from other seeds. If the state is out of sync, a batch falls back to reading the stored tables, so
the state affects only performance, not correctness.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, from_json, lit, unix_micros, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aulario import catalog
from aulario.functions.selectors import Layout
from aulario.layouts import COURSE_PAGE
from aulario.operators.changes import CatalogDelta
from aulario.operators.partitioning import SizedFrame
from aulario.operators.records import build_course_records
from aulario.session import run_concurrently
from aulario.sources.schemas import COURSE_COLUMNS, INDEXED_FIELDS, RECORD_COLUMNS
from aulario.sources.scratch import checkpoint_and_aggregate
from aulario.sources.store import Snapshot, Store, Transaction
from aulario.sources.tables import single_row_df, read_output, write_table
from aulario.streaming.sink import StreamJob, batch_marker_key

logger = logging.getLogger(__name__)

_JOB_NAME = "page_intake"
# Keys in ``marks``: the catalog revision the state reflects, and the seed and highest id used to read the last batch.
_MIRRORED, _SEED, _LAST_ID = (
    f"{_JOB_NAME}_{name}" for name in ("revision", "seed", "last_id")
)
_BATCH_SETTINGS_KEY = "aulario.intake.batch"
# Limit memory use: until an output Arrow batch is full, a worker buffers two DataFrames and a full page per URL.
_STREAM_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}

_STATE_ENTRY_SCHEMA = "seed bigint, course_id bigint, wording bigint, fetched_us bigint, capture_id bigint"
_TEXT_HASH_EXPR = f"xxhash64(to_json(struct({', '.join(INDEXED_FIELDS)}))) AS wording"
_SEED_ROW_SCHEMA = "url string, entry string"
_TEXT_COLUMNS = [
    "status",
    "reason",
    *(name for name in RECORD_COLUMNS if name != "last_crawled_at"),
]
_CHANGE_SCHEMA = "before string, entry string, texts array<string>"


def ingest_pages(
    captures: DataFrame, save_html: bool = True, layout: Layout = COURSE_PAGE
) -> StreamJob:
    """Upsert a course record for each incoming page. Late captures never overwrite newer ones; new ids have gaps."""
    return _PageIngestJob(
        _JOB_NAME,
        build_course_records(captures, layout, save_html),
        _apply_batch,
        settings=_STREAM_SETTINGS,
    )


class _PageIngestJob(StreamJob):
    def opened(self, store: Store) -> DataFrame:
        """Stream ``before, entry, texts`` for each URL's latest record in a batch, and for each rejected capture."""
        snapshot = store.snapshot()
        spark = self.stream.sparkSession
        if (
            snapshot.marks.get(_MIRRORED) != catalog.revision(snapshot)
            or not self.checkpoint_folder(store).exists()
        ):
            _write_seed_state(snapshot)
        seeds = spark.readStream.schema(_SEED_ROW_SCHEMA).parquet(
            (store.root / "seeds" / "*").uri
        )
        input_df = _to_state_input(self.stream).unionByName(
            seeds.withColumn("lane", lit(0)), allowMissingColumns=True
        )
        grouped = input_df.groupBy("url", "lane")
        changes = grouped.applyInPandasWithState(
            _keeper(),
            _CHANGE_SCHEMA,
            "entry string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        return changes.where("entry IS NOT NULL")

    def replay(self, snapshot: Snapshot, batch: DataFrame) -> None:
        with _batch_settings(batch, snapshot.marks[_SEED], snapshot.marks[_LAST_ID]):
            super().replay(snapshot, batch)


def _write_seed_state(snapshot: Snapshot) -> None:
    """Write this revision's seed entries if they don't exist. A sentinel row with a null URL identifies the seed."""
    spark = snapshot.root.spark
    seed = catalog.revision(snapshot)
    seed_path = (snapshot.root / "seeds" / str(seed)).uri
    try:
        read_output(spark, seed_path)
    except FileNotFoundError:
        courses = snapshot.read(catalog.COURSES).selectExpr(
            "url", "course_id", _TEXT_HASH_EXPR
        )
        entry_fields = f"{seed}L AS seed, course_id, wording, unix_micros(fetched_at) AS fetched_us, capture_id"
        entries = courses.join(snapshot.read(catalog.APPLIED_CAPTURES), "url", "full")
        entries = entries.selectExpr("url", f"to_json(struct({entry_fields})) AS entry")
        write_table(
            entries.union(
                single_row_df(spark, _SEED_ROW_SCHEMA, entry=json.dumps({"seed": seed}))
            ),
            seed_path,
        )


def _to_state_input(records: DataFrame) -> DataFrame:
    """Convert records to input rows for the state function.

    Rejected records need no state, so they get a null URL and are grouped by partition id (``lane``).
    """
    is_saved = col("status") == "saved"
    input_df = records.select(
        when(is_saved, col("url")).alias("url"),
        unix_micros("fetched_at").alias("fetched_us"),
        "capture_id",
        expr(_TEXT_HASH_EXPR),
        array(*_TEXT_COLUMNS).alias("texts"),
    )
    return input_df.mapInArrow(_deduplicate_batches, input_df.schema).selectExpr(
        "url",
        "IF(url IS NULL, spark_partition_id(), 0) AS lane",
        "to_json(struct(wording, fetched_us, capture_id)) AS entry",
        "texts",
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the latest row per URL in each Arrow batch.

    Duplicated URLs carry over to the next batch, so a hot key is emitted roughly once per task.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        yield batch.filter(batch["url"].is_null())
        table = pa.Table.from_batches(
            [*carryover, batch.filter(batch["url"].is_valid())]
        )
        sort_order = pc.sort_indices(
            table, [(name, "descending") for name in ("fetched_us", "capture_id")]
        )
        url_codes = (
            table["url"]
            .take(sort_order)
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        _, first_indices, counts = np.unique(
            url_codes, return_index=True, return_counts=True
        )
        yield from table.take(sort_order.take(first_indices[counts == 1])).to_batches()
        carryover = table.take(sort_order.take(first_indices[counts > 1])).to_batches()
    yield from carryover


def _keeper() -> Callable:
    """Build the state update function. Tasks process URLs in sorted order, so retries assign the same new ids.

    A worker flushes state updates only with a full batch of output rows. A URL without a page therefore emits
    a placeholder row; otherwise all seed entries would stay buffered in the worker until its task ends.
    """
    task_state: dict[str, int] = {}
    placeholder = pd.DataFrame(
        [(None, None, None)], columns=["before", "entry", "texts"]
    )

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            yield from (
                pdf.assign(before=None)[["before", "entry", "texts"]] for pdf in pdfs
            )
            return
        if not task_state:
            task_state.update(
                json.loads(TaskContext.get().getLocalProperty(_BATCH_SETTINGS_KEY))
            )
            task_state["next_id"] = (
                task_state["last_id"] + 1 + TaskContext.get().partitionId()
            )
        current = json.loads(state.get[0]) if state.exists else {}
        latest = {}
        record = None
        current = current if current.get("seed") == task_state["seed"] else {}
        for pdf in pdfs:
            for entry, texts in zip(map(json.loads, pdf["entry"]), pdf["texts"]):
                if texts is None:
                    current = entry if entry["seed"] == task_state["seed"] else current
                elif _capture_sort_key(entry) >= _capture_sort_key(latest):
                    latest, record = entry, texts
        before = json.dumps(current)
        if record is not None and _capture_sort_key(latest) >= _capture_sort_key(
            current
        ):
            if "course_id" not in current:
                current, task_state["next_id"] = {
                    "course_id": task_state["next_id"]
                }, task_state["next_id"] + task_state["n_tasks"]
            current = latest = latest | {
                "seed": task_state["seed"],
                "course_id": current["course_id"],
            }
        if current:
            state.update(
                (json.dumps(current, ensure_ascii=False, separators=(",", ":")),)
            )
        if record is None:
            yield placeholder
        else:
            yield pd.DataFrame(
                [(before, json.dumps(latest), record)],
                columns=["before", "entry", "texts"],
            )

    return update_state


def _capture_sort_key(entry: dict) -> list[int]:
    return [entry[name] for name in ("fetched_us", "capture_id") if name in entry]


@contextmanager
def _batch_settings(batch: DataFrame, seed: int, last_id: int) -> Iterator[None]:
    """Pass the active seed and the highest assigned course id to the batch's tasks as a Spark local property."""
    sc = batch.sparkSession.sparkContext
    settings = {"seed": seed, "last_id": last_id}
    sc.setLocalProperty(
        _BATCH_SETTINGS_KEY,
        json.dumps(settings | {"n_tasks": batch.rdd.getNumPartitions()}),
    )
    try:
        yield
    finally:
        sc.setLocalProperty(_BATCH_SETTINGS_KEY, None)


def _apply_batch(commit: Transaction, batch: DataFrame) -> None:
    spark = batch.sparkSession
    marks = commit.marks
    revision = catalog.revision(commit)
    was_in_sync = (
        marks.get(_MIRRORED) == revision and batch_marker_key(_JOB_NAME, spark) in marks
    )
    marks.update(
        {
            _SEED: marks[_SEED] if was_in_sync else revision,
            _LAST_ID: marks["last_course_id"],
        }
    )
    with _batch_settings(batch, marks[_SEED], marks[_LAST_ID]):
        changes, metrics = checkpoint_and_aggregate(
            _parse_changes(batch),
            n_seeds=f"count_if(status IS NULL AND seed = {marks[_SEED]}L)",
            n_saved="count_if(status = 'saved')",
            last_id=f"greatest(max(course_id), {marks[_LAST_ID]}L)",
        )
    valid_df = changes.where("status = 'saved'")
    is_in_sync = was_in_sync or metrics["n_seeds"]

    def upsert_courses() -> None:
        if is_in_sync:
            _upsert_existing_courses(
                commit, valid_df.where("course_id IS NOT NULL"), metrics["last_id"]
            )
            marks[_MIRRORED] = catalog.revision(commit)
        elif metrics["n_saved"]:
            logger.warning(
                "%s was changed by another job. Batches read it until the next start.",
                commit.root.uri,
            )
            catalog.upsert_captures(
                commit, valid_df.select("capture_id", "fetched_at", *RECORD_COLUMNS)
            )

    statuses = changes.select("capture_id", "url", "fetched_at", "status", "reason")
    run_concurrently(
        spark,
        upsert_courses,
        lambda: catalog.quarantine_rejected_rows(
            commit, "detail_pages", statuses, "capture_id"
        ),
    )


def _parse_changes(batch: DataFrame) -> DataFrame:
    """Parse state function output into records with their new entry and previous entry (``before``).

    Records superseded by a newer capture have a null ``course_id``.
    """
    json_options = {"maxStringLen": str(2**31 - 1)}
    parsed_df = batch.withColumns(
        {
            name: from_json(name, _STATE_ENTRY_SCHEMA, json_options)
            for name in ("before", "entry")
        }
    )
    return parsed_df.selectExpr(
        "before",
        "entry.*",
        *(f"texts[{i}] AS {name}" for i, name in enumerate(_TEXT_COLUMNS)),
        "timestamp_micros(entry.fetched_us) AS fetched_at",
        "date_trunc('second', fetched_at) AS last_crawled_at",
    )


def _upsert_existing_courses(
    commit: Transaction, changes: DataFrame, last_id: int
) -> None:
    changes = changes.withColumn("is_reworded", expr("NOT wording <=> before.wording"))
    replaced = SizedFrame.of(changes.select("before.course_id", "is_reworded").dropna())
    delta = CatalogDelta(replaced, changes.select(*COURSE_COLUMNS), last_id)
    index_delta = CatalogDelta(
        replaced.narrowed(replaced.rows.where("is_reworded")),
        changes.where("is_reworded"),
        last_id,
    )
    run_concurrently(
        changes.sparkSession,
        lambda: catalog.apply_delta(commit, delta, index_delta),
        lambda: commit.upsert(catalog.APPLIED_CAPTURES, changes),
    )
