"""Jobs that plan crawls and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulario.operators import audits, listings, records
from aulario.operators.listings import MAX_PAGES
from aulario.plans.inputs import read_current_courses
from aulario.sources.scratch import checkpoint
from aulario.sources.tables import read_table, write_table


def link_frontier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Write the crawl frontier: a sorted, numbered list of distinct course URLs to fetch."""
    return write_table(
        listings.link_frontier(_read_links(spark, data_dir, max_pages)),
        output,
        "frontier",
    )


def listing_progress(
    spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return the course link count per listing page and the running distinct count for its crawl."""
    pages = listings.limit_pages(
        read_table(spark, data_dir, "listing_pages"), max_pages
    )
    return listings.listing_progress(listings.parse_listings(pages))


def attach_pages(
    spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Join each course link to its latest captured page, with nulls for links that have none."""
    return records.attach_pages(
        _read_links(spark, data_dir, max_pages),
        read_table(spark, data_dir, "detail_pages"),
    )


def ingest_summary(
    spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return per-crawl counts of links found, courses saved, pages skipped and errors."""
    links = checkpoint(
        _read_links(spark, data_dir, max_pages).select("crawl_id", "url")
    )
    statuses = _read_latest_statuses(spark, data_dir, links)
    return audits.ingest_summary(
        read_table(spark, data_dir, "listing_pages"), links, statuses
    )


def refetch_queue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Write the links that still need to be fetched after interrupted or failed crawls."""
    links = checkpoint(
        _read_links(spark, data_dir, max_pages).select("url", "fetched_at")
    )
    queue = audits.refetch_queue(
        links, _read_latest_statuses(spark, data_dir, links.select("url"))
    )
    return write_table(queue, output, "refetch_queue")


def recrawl_diff(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Preview a re-crawl by listing the stored fields that differ from each course's latest page."""
    courses = read_current_courses(spark, data_dir, store)
    return audits.recrawl_diff(
        courses,
        records.get_candidate_records(
            read_table(spark, data_dir, "detail_pages"), courses
        ),
    )


def course_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the version history of each course, which the catalog itself does not retain."""
    return write_table(
        audits.course_history(_read_records(spark, data_dir)), output, "course_history"
    )


def delisted_courses(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the stored courses that no current listing links to. Loading a crawl never deletes them."""
    pages = read_table(spark, data_dir, "listing_pages")
    links = listings.extract_card_links(listings.parse_listings(pages))
    return audits.delisted_courses(
        read_current_courses(spark, data_dir, store), pages, links
    )


def crawl_link_changes(
    spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return the course links added or removed between consecutive crawls of a site."""
    pages = read_table(spark, data_dir, "listing_pages")
    return audits.crawl_link_changes(pages, listings.crawl_links(pages, max_pages))


def selector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's extraction rate per site and week to help detect layout changes."""
    return audits.selector_coverage(_read_records(spark, data_dir))


def _read_links(spark: SparkSession, data_dir: str, max_pages: int) -> DataFrame:
    return listings.crawl_links(read_table(spark, data_dir, "listing_pages"), max_pages)


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.build_course_records(read_table(spark, data_dir, "detail_pages"))


def _read_latest_statuses(
    spark: SparkSession, data_dir: str, links: DataFrame
) -> DataFrame:
    return records.get_latest_records(
        read_table(spark, data_dir, "detail_pages"), links, records.only("title")
    )
