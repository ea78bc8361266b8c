"""Crawl audit reports: ingestion results, changes between crawls and pending refetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lag,
    regexp_extract,
    sha2,
    struct,
    to_json,
    unhex,
)

from aulario.functions.calendar import utc_week
from aulario.functions.urls import site
from aulario.operators.ordering import SlicedWindow, latest_per_key
from aulario.operators.partitioning import SizedFrame
from aulario.operators.records import (
    CAPTURE_ORDER,
    PAGE_FIELDS,
    get_latest_saved_records,
)
from aulario.sources.scratch import checkpoint


def ingest_summary(
    pages: DataFrame, links: DataFrame, latest_records: DataFrame
) -> DataFrame:
    """Count the distinct links of each crawl in the listing ``pages``, by the status of that crawl's latest fetch."""
    join_keys = ["crawl_id", "url"]
    link_statuses = (
        links.select(*join_keys)
        .distinct()
        .join(latest_records.select(*join_keys, "status"), join_keys, "left")
    )
    all_crawls = link_statuses.unionByName(
        pages.select("crawl_id"), allowMissingColumns=True
    )
    totals = all_crawls.groupBy("crawl_id").agg(
        expr("count(url) AS links"),
        expr("count_if(status = 'saved') AS saved"),
        expr("count_if(status = 'skipped') AS skipped"),
    )
    return totals.selectExpr("*", "links - saved - skipped AS errors")


def refetch_queue(links: DataFrame, latest_records: DataFrame) -> DataFrame:
    """Return links whose latest record is missing, failed, untitled or older than their latest listing."""
    last_listed = links.groupBy("url").agg(F.max("fetched_at").alias("last_listed_at"))
    queue = last_listed.join(latest_records, "url", "left").selectExpr(
        "url",
        """CASE WHEN status IS NULL THEN 'never'
                WHEN status != 'saved' THEN status
                WHEN fetched_at < last_listed_at THEN 'outdated' END AS reason""",
        "last_listed_at",
        "fetched_at AS last_fetched_at",
    )
    return queue.filter("reason IS NOT NULL")


def recrawl_diff(courses: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per stored field that differs from the course's latest saved record."""
    latest_records = get_latest_saved_records(
        records.select("url", *CAPTURE_ORDER, "status", *PAGE_FIELDS)
    )
    stack_args = ", ".join(
        f"'{name}', stored.{name}, fresh.{name}" for name in PAGE_FIELDS
    )
    fields = (
        courses.alias("stored")
        .join(latest_records.alias("fresh"), "url")
        .selectExpr(
            "course_id",
            f"stack({len(PAGE_FIELDS)}, {stack_args}) AS (field, stored_value, new_value)",
        )
    )
    return fields.filter("NOT stored_value <=> new_value").selectExpr(
        "*",
        """CASE WHEN stored_value IS NULL THEN 'filled'
                WHEN new_value IS NULL THEN 'erased'
                ELSE 'changed' END AS change""",
    )


def course_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per URL, merging consecutive saved captures with equal content into one version.

    Only a digest of the content goes through the sort. The text is joined back from one capture per version.
    """
    saved = records.filter("status = 'saved'").select(
        "url", *CAPTURE_ORDER, *PAGE_FIELDS
    )
    saved = checkpoint(saved.dropDuplicates(["capture_id"]))
    digest = _content_digest().alias("digest")
    captures = (
        SlicedWindow.of(
            saved.select("url", *CAPTURE_ORDER, digest), ["url"], CAPTURE_ORDER
        )
        .previous("digest", "digest_before")
        .running_total(expr("int(NOT digest <=> digest_before)"), "version_no")
        .rows
    )
    versions = checkpoint(
        captures.groupBy("url", "version_no").agg(
            expr("min(capture_id) AS capture_id"),
            expr("min(fetched_at) AS valid_from"),
            expr("count(*) AS n_captures"),
        )
    )
    version_ends = versions.selectExpr(
        "url", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return (
        versions.join(version_ends, ["url", "version_no"], "left")
        .join(saved.select("capture_id", *PAGE_FIELDS), "capture_id")
        .selectExpr(
            "url",
            "int(version_no) AS version_no",
            *PAGE_FIELDS,
            "valid_from",
            "valid_to",
            "n_captures",
        )
    )


def price_changes(prices: DataFrame) -> DataFrame:
    """Return captures whose ``pesos`` value differs from the previous capture of the same URL."""
    with_old_price = (
        SlicedWindow.of(prices, ["url"], CAPTURE_ORDER)
        .previous("pesos", "old_price")
        .rows
    )
    return with_old_price.filter("pesos != old_price").selectExpr(
        "capture_id",
        "url",
        "fetched_at AS changed_at",
        "old_price",
        "pesos AS new_price",
    )


def delisted_courses(
    courses: DataFrame, pages: DataFrame, links: DataFrame
) -> DataFrame:
    """Return courses not linked from the latest crawl of any start URL, with the time they were last listed."""
    crawls = pages.selectExpr("start_url", "fetched_at", "crawl_id AS current_id")
    latest_crawls = latest_per_key(
        crawls, ["start_url"], ["fetched_at", "current_id"]
    ).drop("fetched_at")
    listing_status = (
        links.join(SizedFrame.of(latest_crawls).hinted(), "start_url")
        .groupBy("url")
        .agg(
            expr("max(fetched_at) AS last_listed_at"),
            expr("bool_or(crawl_id = current_id) AS is_listed"),
        )
    )
    delisted = courses.join(listing_status, "url", "left").filter(
        "is_listed IS NOT TRUE"
    )
    return delisted.select("course_id", "url", "title", "last_listed_at")


def find_url_variants(courses: DataFrame) -> DataFrame:
    """Return duplicate courses whose URL differs from an earlier course's only in its query string or fragment."""
    pages = courses.select(
        "course_id",
        "url",
        regexp_extract("url", "^[^?#]*", 0).alias("page"),
        _content_digest().alias("digest"),
    )
    pages = checkpoint(pages)
    first_per_page = pages.groupBy("page").agg(
        expr("min(course_id) AS first_id"),
        expr("min_by(digest, course_id) AS first_digest"),
        expr("count(*) AS n"),
    )
    variants = (
        SizedFrame.of(first_per_page.filter("n > 1"))
        .attach_to(pages, "page")
        .filter("course_id != first_id")
    )
    return variants.selectExpr(
        "course_id", "url", "first_id", "digest = first_digest AS same_content"
    )


def crawl_link_changes(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return links added or removed between consecutive crawls of each start URL."""
    crawls = pages.groupBy("start_url", "crawl_id").agg(
        F.min("fetched_at").alias("began_at")
    )
    crawls = SlicedWindow.of(crawls, ["start_url"], ["began_at", "crawl_id"])
    crawl_pairs = crawls.previous("crawl_id", "previous_crawl_id").rows.filter(
        "previous_crawl_id IS NOT NULL"
    )
    pair_keys = ["start_url", "crawl_id", "previous_crawl_id"]
    exploded_pairs = SizedFrame.of(
        crawl_pairs.selectExpr(
            *pair_keys, "explode(array(crawl_id, previous_crawl_id)) AS seen_in"
        )
    )
    crawl_links = links.selectExpr("start_url", "crawl_id AS seen_in", "url")
    link_presence = (
        crawl_links.join(exploded_pairs.hinted(), ["start_url", "seen_in"])
        .groupBy(*pair_keys, "url")
        .agg(
            expr("bool_or(seen_in = crawl_id) AS in_later"),
            expr("bool_or(seen_in = previous_crawl_id) AS in_earlier"),
        )
    )
    return link_presence.filter("in_later != in_earlier").selectExpr(
        *pair_keys, "url", "IF(in_later, 'added', 'removed') AS change"
    )


def selector_coverage(records: DataFrame) -> DataFrame:
    """Compute each field's fill rate per site and week, alongside its rate in the previous week with data."""
    pages = records.filter("status != 'error'").select(
        "capture_id",
        site("url").alias("site"),
        utc_week("fetched_at").alias("week"),
        *(expr(f"{name} != '' AS {name}") for name in PAGE_FIELDS),
    )
    non_empty_counts = [expr(f"count_if({name}) AS {name}") for name in PAGE_FIELDS]
    by_site_week = pages.dropDuplicates(["capture_id"]).groupBy("site", "week")
    fill_rates = (
        by_site_week.agg(count("*").alias("n_pages"), *non_empty_counts)
        .unpivot(["site", "week", "n_pages"], list(PAGE_FIELDS), "field", "n_found")
        .selectExpr(
            "site", "week", "field", "n_pages", "n_found", "n_found / n_pages AS share"
        )
    )
    week_window = Window.partitionBy("site", "field").orderBy("week")
    return fill_rates.withColumn("previous_share", lag("share").over(week_window))


def _content_digest() -> Column:
    return unhex(sha2(to_json(struct(*PAGE_FIELDS)), 256))
