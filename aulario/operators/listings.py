"""Parse captured listing pages into cards, course links and the crawl frontier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    lit,
    lower,
)

from aulario.functions.selectors import Layout
from aulario.layouts import LISTING_PAGE
from aulario.operators.extraction import extract_fields
from aulario.operators.ordering import with_row_number
from aulario.operators.partitioning import repartition_if_few_files

MAX_PAGES = 69
COURSE_BADGE = "curso"

PAGE_KEY = ["crawl_id", "page_no"]
_PAGE_COLUMNS = [*PAGE_KEY, "start_url", "fetched_at"]


def limit_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Keep pages 1 to ``max_pages``. When applied before parsing, the filter is pushed down to the scan."""
    return pages.filter(f"page_no BETWEEN 1 AND {max_pages:d}")


def parse_listings(pages: DataFrame, layout: Layout = LISTING_PAGE) -> DataFrame:
    """Return one row per page, with its HTML parsed into ``first_title`` and ``cards``.

    Redelivered pages are deduplicated after parsing to avoid shuffling the HTML.
    """
    parsed = extract_fields(
        repartition_if_few_files(pages, *PAGE_KEY), layout, base_url="start_url"
    )
    return parsed.select(*_PAGE_COLUMNS, *layout).dropDuplicates(PAGE_KEY)


def explode_cards(listings: DataFrame, badge_text: str = COURSE_BADGE) -> DataFrame:
    """Return one row per card of the parsed ``listings``, numbered in document order."""
    cards = listings.selectExpr(*_PAGE_COLUMNS, "posexplode(cards) AS (pos, card)")
    cards = cards.selectExpr(*_PAGE_COLUMNS, "pos + 1 AS card_pos", "card.*")
    return cards.withColumn("is_course", _badge_contains(col("badge"), badge_text))


def filter_cards(cards: DataFrame, badge_text: str = COURSE_BADGE) -> DataFrame:
    """Keep the cards whose badge contains ``badge_text``, ignoring case."""
    return cards.filter(_badge_contains(col("badge"), badge_text))


def extract_card_links(
    listings: DataFrame, badge_text: str = COURSE_BADGE
) -> DataFrame:
    """Return the course cards of the parsed ``listings`` that have a usable link, with their ``url``."""
    cards = filter_cards(explode_cards(listings), badge_text)
    return cards.filter("url IS NOT NULL").select(*_PAGE_COLUMNS, "card_pos", "url")


def crawl_links(
    pages: DataFrame, max_pages: int = MAX_PAGES, layout: Layout = LISTING_PAGE
) -> DataFrame:
    """Return the card links to follow from the first ``max_pages`` pages of each crawl."""
    return extract_card_links(parse_listings(limit_pages(pages, max_pages), layout))


def link_frontier(links: DataFrame) -> DataFrame:
    """Return the distinct URLs, numbered in sorted order, with the number of cards that link to each."""
    urls = links.groupBy("url").agg(count("*").alias("n_cards"))
    return with_row_number(urls, ["url"], "visit_no").select(
        "url", "visit_no", "n_cards"
    )


def course_urls(badge_text: str = COURSE_BADGE) -> Column:
    """Return the URLs that ``extract_card_links`` yields for one parsed page, as an array column."""
    course_cards = F.filter(
        "cards", lambda card: _badge_contains(card["badge"], badge_text)
    )
    return array_compact(course_cards["url"])


def listing_progress(listings: DataFrame, badge_text: str = COURSE_BADGE) -> DataFrame:
    """Return the number of links ``found`` per page and the ``cumulative`` count of distinct links in its crawl.

    Both windows have at most one row per page in each partition, so the page limit bounds their size.
    """
    links = listings.select(
        *PAGE_KEY, explode_outer(course_urls(badge_text)).alias("url")
    )
    first_page = F.min("page_no").over(Window.partitionBy("crawl_id", "url"))
    per_url = links.groupBy(*PAGE_KEY, "url").agg(count("url").alias("n_cards"))
    per_page = (
        per_url.withColumn("first_page", first_page)
        .groupBy(*PAGE_KEY)
        .agg(
            expr("sum(n_cards) AS found"),
            expr("count_if(n_cards > 0 AND page_no = first_page) AS n_new"),
        )
    )
    cumulative_window = Window.partitionBy("crawl_id").orderBy("page_no")
    return per_page.select(
        *PAGE_KEY, "found", F.sum("n_new").over(cumulative_window).alias("cumulative")
    )


def flag_stale_listings(listings: DataFrame) -> DataFrame:
    """Flag the pages that have the same first title as page ``page_no - 1``."""
    # Emit each title under its own page number and the next, to avoid grouping a whole crawl into one partition.
    titles = listings.selectExpr(
        "crawl_id",
        "coalesce(first_title, '') AS title",
        "stack(2, bigint(page_no), true, page_no + 1L, false) AS (page_no, is_own)",
    )
    pages = titles.groupBy(*PAGE_KEY).agg(
        expr("max(title) FILTER (WHERE is_own) AS first_title"),
        expr("max(title) FILTER (WHERE NOT is_own) AS title_before"),
    )
    return pages.filter("first_title IS NOT NULL").selectExpr(
        "crawl_id",
        "int(page_no) AS page_no",
        "first_title",
        "page_no != 1 AND first_title <=> title_before AS is_stale",
    )


def _badge_contains(badge: Column, badge_text: str) -> Column:
    return coalesce(lower(badge).contains(badge_text.lower()), lit(False))
