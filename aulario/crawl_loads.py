"""Incremental crawl ingestion: each crawl is loaded into the catalog exactly once, from its own pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct

from aulario import catalog
from aulario.layouts import SiteLayout
from aulario.operators import audits, changes, records
from aulario.operators.listings import MAX_PAGES, crawl_links
from aulario.operators.partitioning import SizedFrame
from aulario.session import run_concurrently
from aulario.sources.ranges import Table
from aulario.sources.schemas import RECORD_COLUMNS
from aulario.sources.scratch import checkpoint
from aulario.sources.store import Snapshot, Transaction

CRAWLS = Table(
    "crawls",
    "crawl_id bigint, started_at timestamp, links bigint, saved bigint, skipped bigint, errors bigint",
    sort_by=("crawl_id",),
)
CRAWLED_URLS = Table(
    "crawled_urls",
    "url string, last_crawl_id bigint, n_crawls bigint",
    ("url",),
    ("url",),
)


def find_pending_crawls(
    snapshot: Snapshot,
    pages: DataFrame,
    crawl_id: int | None = None,
    start_url: str | None = None,
) -> SizedFrame:
    """Return ``crawl_id, started_at`` of the listing pages' unloaded crawls, optionally filtered by id or start URL."""
    pages = pages if crawl_id is None else pages.filter(col("crawl_id") == crawl_id)
    matches_start_url = (
        lit(True) if start_url is None else col("start_url") == start_url
    )
    crawls = pages.groupBy("crawl_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.max(matches_start_url).alias("is_chosen"),
    )
    return SizedFrame.of(
        crawls.filter("is_chosen")
        .drop("is_chosen")
        .join(snapshot.read(CRAWLS), "crawl_id", "left_anti")
    )


def load_crawls(
    txn: Transaction,
    crawls: SizedFrame,
    pages: DataFrame,
    captures: DataFrame,
    max_pages: int = MAX_PAGES,
    save_html: bool = False,
    layout: SiteLayout = SiteLayout(),
) -> None:
    """Load the crawls from ``find_pending_crawls`` in one pass, as if they were loaded in order of start time.

    A link's status comes from its latest capture in the same crawl. Per-crawl totals are appended to ``CRAWLS``,
    and links that couldn't be saved are quarantined in ``catalog.REJECTED``. Other crawls' pages are not parsed.
    """
    pending_pages = crawls.attach_to(
        crawls.pruned(pages, "crawl_id"), "crawl_id", how="left_semi", salt_by="page_no"
    )
    links = checkpoint(
        crawl_links(pending_pages, max_pages, layout.listing)
        .select("crawl_id", "url")
        .distinct()
    )
    latest_records = records.get_latest_records(
        crawls.pruned(captures, "crawl_id"), links, layout.course, save_html
    )
    outcomes = checkpoint(records.with_unvisited_links(links, latest_records))
    totals = audits.ingest_summary(crawls.rows, links, outcomes).join(
        crawls.hinted(), "crawl_id"
    )
    link_statuses = outcomes.select("crawl_id", "url", "capture_id", "status", "reason")
    run_concurrently(
        pages.sparkSession,
        lambda: _upsert_crawled_courses(
            txn,
            crawls.attach_to(
                outcomes.filter("status = 'saved'"), "crawl_id", salt_by="url"
            ),
        ),
        lambda: catalog.quarantine_rejected_rows(
            txn, "crawl_links", link_statuses, "concat(crawl_id, ' ', url)"
        ),
        lambda: txn.append(CRAWLS, totals),
    )


def _upsert_crawled_courses(txn: Transaction, saved_records: DataFrame) -> None:
    """Upsert each URL's record from its latest crawl, assigning new ids in order of each URL's first crawl."""
    crawl_order = struct("started_at", "crawl_id")
    net_changes = saved_records.groupBy("url").agg(
        max_by(
            struct(col("crawl_id").alias("last_crawl_id"), *RECORD_COLUMNS[1:]),
            crawl_order,
        ).alias("last"),
        F.min(crawl_order).alias("first_crawl"),
        count("*").alias("n_new_crawls"),
    )
    batch = changes.ChangeBatch.of(
        changes.as_upserts(
            net_changes.select("url", "last.*", "first_crawl", "n_new_crawls")
        )
    )
    previous_counts = batch.matching(txn.read(CRAWLED_URLS)).select("url", "n_crawls")
    updated_counts = batch.rows.join(previous_counts, "url", "left").withColumn(
        "n_crawls", expr("nvl(n_crawls, 0) + n_new_crawls")
    )
    run_concurrently(
        saved_records.sparkSession,
        lambda: catalog.merge(txn, batch, ["first_crawl", "url"], compare=True),
        lambda: txn.upsert(CRAWLED_URLS, updated_counts),
    )
