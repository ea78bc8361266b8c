"""Streaming jobs. Each processes all available input files and returns the table it maintains.

Rerunning a job with the same ``store`` resumes from where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulario.catalog import COURSES, LENGTHS
from aulario.operators.partitioning import deal, has_few_files
from aulario.plans.inputs import (
    CATALOG_TABLES,
    get_or_create_store,
    get_loaded_store,
    read_saved_lookups,
)
from aulario.sources.store import Store, Table
from aulario.sources.tables import read_stream, read_table
from aulario.streaming import audience, crawls, intake, updates
from aulario.streaming.sink import StreamJob


def ingest_stream(
    spark: SparkSession, data_dir: str, store: str | None = None, save_html: bool = True
) -> DataFrame:
    """Ingest course pages as they arrive, keeping the catalog and search index in sync."""
    job = intake.ingest_pages(_read_capture_stream(spark, data_dir), save_html)
    return _run_and_read_courses(job, get_loaded_store(spark, data_dir, store))


def stream_course_changes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Apply a stream of out-of-order upserts and deletes to the catalog and index."""
    job = updates.apply_changes(read_stream(spark, data_dir, "course_changes"))
    return _run_and_read_courses(job, get_loaded_store(spark, data_dir, store))


def stream_link_frontier(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Extract course links from incoming listing pages into a crawl frontier, deduplicated by URL."""
    job = crawls.link_frontier(
        _read_page_stream(spark, data_dir, "listing_pages", "crawl_id", "page_no")
    )
    return _run_and_read_table(job, get_or_create_store(spark, store), crawls.SIGHTINGS)


def stream_crawl_health(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Monitor running crawls by counting saved, skipped and failed pages per site and hour."""
    return _run_and_read_table(
        crawls.crawl_health(_read_capture_stream(spark, data_dir)),
        get_or_create_store(spark, store),
        crawls.HEALTH,
    )


def stream_price_changes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Detect course price changes in incoming pages."""
    return _run_and_read_table(
        crawls.price_changes(_read_capture_stream(spark, data_dir)),
        get_or_create_store(spark, store),
        crawls.PRICE_CHANGES,
    )


def stream_search_requests(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Run incoming search requests against the stored index."""
    job = audience.answer_searches(read_stream(spark, data_dir, "search_requests"))
    return _run_and_read_table(
        job, get_loaded_store(spark, data_dir, store, CATALOG_TABLES), audience.ANSWERS
    )


def stream_lookup_alerts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Emit an alert when an incoming course page matches a saved lookup."""
    job = audience.lookup_alerts(
        _read_capture_stream(spark, data_dir),
        read_saved_lookups(spark, data_dir, "any"),
    )
    return _run_and_read_table(job, get_or_create_store(spark, store), audience.ALERTS)


def stream_trending_interests(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Track the ten most requested interests over a one-week sliding window."""
    job = audience.trending_interests(read_stream(spark, data_dir, "search_requests"))
    return _run_and_read_table(
        job, get_or_create_store(spark, store), audience.TRENDING
    )


def _read_page_stream(
    spark: SparkSession, data_dir: str, table: str, *partition_cols: str
) -> DataFrame:
    """Read a page stream, repartitioning it for parallel parsing if there are fewer files than cores."""
    pages = read_stream(spark, data_dir, table)
    return (
        deal(pages, *partition_cols)
        if has_few_files(read_table(spark, data_dir, table))
        else pages
    )


def _read_capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_page_stream(spark, data_dir, "detail_pages", "capture_id")


def _run_and_read_table(job: StreamJob, store: Store, table: Table) -> DataFrame:
    job.catch_up(store)
    return store.snapshot().read(table)


def _run_and_read_courses(job: StreamJob, store: Store) -> DataFrame:
    job.catch_up(store)
    snapshot = store.snapshot()
    return snapshot.read(COURSES).join(snapshot.read(LENGTHS), "course_id", "left")
