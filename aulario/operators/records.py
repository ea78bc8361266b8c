"""Parse captured course pages into course records and validate them for saving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from aulario.functions.selectors import Layout, Selector, Text
from aulario.layouts import COURSE_PAGE
from aulario.operators.extraction import extract_fields
from aulario.operators.ordering import latest_per_key
from aulario.operators.partitioning import SizedFrame, repartition_if_few_files
from aulario.operators.sieve import SemiJoinFilter
from aulario.sources.schemas import RECORD_COLUMNS
from aulario.sources.scratch import checkpoint

PAGE_FIELDS = tuple(COURSE_PAGE)
CAPTURE_ORDER = ("fetched_at", "capture_id")


def only(*fields: str, layout: Layout = COURSE_PAGE) -> Layout:
    """Restrict a layout to the given fields, for jobs that need no others."""
    return {name: layout[name] for name in fields}


def extract_page_fields(
    captures: DataFrame, layout: Layout = COURSE_PAGE, key: str = "capture_id"
) -> DataFrame:
    """Add the layout's fields as columns. A successfully parsed page with no heading gets an empty title."""
    pages = extract_fields(repartition_if_few_files(captures, key), layout)
    if "title" not in layout:
        return pages
    is_parsed = "html IS NOT NULL AND parse_error IS NULL"
    return pages.withColumn(
        "title", expr(f"IF({is_parsed}, coalesce(title, ''), NULL)")
    )


def extract_element_text(captures: DataFrame, selector: Selector) -> DataFrame:
    """Add the ``text`` of the first element that ``selector`` matches, or null if there is none."""
    return extract_page_fields(captures, {"text": Text(selector)})


def validate_records(pages: DataFrame) -> DataFrame:
    """Add ``status`` (saved, skipped or error) and a ``reason``, which is null for saved pages."""
    return pages.selectExpr(
        "*",
        """CASE WHEN title IS NULL THEN 'error'
                WHEN title = '' THEN 'skipped'
                ELSE 'saved' END AS status""",
        """CASE WHEN title IS NULL THEN coalesce(parse_error, 'visit failed')
                WHEN title = '' THEN 'no title' END AS reason""",
    )


def build_course_records(
    captures: DataFrame, layout: Layout = COURSE_PAGE, save_html: bool = False
) -> DataFrame:
    """Build one course record with its validation status per row of ``captures`` (batch or streaming).

    Fields missing from the layout are null. The crawl timestamp comes from the capture rather than the
    job, so reruns produce identical records.
    """
    metadata_exprs = {
        "raw_html": "html" if save_html else "string(NULL)",
        "last_crawled_at": "date_trunc('second', fetched_at)",
    }
    column_exprs = {"url": "url", **{name: name for name in layout}, **metadata_exprs}
    select_exprs = [
        f"{column_exprs.get(name, 'string(NULL)')} AS {name}" for name in RECORD_COLUMNS
    ]
    validated = validate_records(extract_page_fields(captures, layout))
    return validated.selectExpr(
        "capture_id", "crawl_id", "fetched_at", *select_exprs, "status", "reason"
    )


def build_latest_capture_filter(
    captures: DataFrame, target_keys: DataFrame
) -> SemiJoinFilter:
    """Build a filter for the latest capture, including duplicates, per ``target_keys`` row (``url`` and any other columns).

    The latest ids are found on a narrow projection, then used to filter pages at the scan, however many ids there are.
    """
    key_columns = target_keys.columns
    latest = latest_per_key(
        captures.select(*key_columns, *CAPTURE_ORDER), key_columns, CAPTURE_ORDER
    ).join(target_keys, key_columns, "left_semi")
    return SemiJoinFilter.of(SizedFrame.of(latest.select("capture_id")), "capture_id")


def get_latest_records(
    captures: DataFrame,
    target_keys: DataFrame,
    layout: Layout = COURSE_PAGE,
    save_html: bool = False,
) -> DataFrame:
    """Return the deduplicated record of each key's latest capture. Pages are parsed map-side, before any shuffle."""
    latest_filter = build_latest_capture_filter(captures, target_keys)
    return latest_filter.confirmed(
        build_course_records(latest_filter.passing(captures), layout, save_html)
    ).distinct()


def get_candidate_records(
    captures: DataFrame,
    urls: DataFrame,
    layout: Layout = COURSE_PAGE,
    save_html: bool = False,
) -> DataFrame:
    """Return a superset of the latest record and the latest saved record for each of the ``urls``.

    Parsing costs far more than reading, so older captures are parsed only if the latest one fails validation.
    """
    latest_filter = build_latest_capture_filter(captures, urls.select("url"))
    latest_records = checkpoint(
        latest_filter.confirmed(
            build_course_records(latest_filter.passing(captures), layout, save_html)
        )
    )
    failed_url_filter = SemiJoinFilter.of(
        SizedFrame.of(latest_records.filter("status != 'saved'").select("url")), "url"
    )
    if not failed_url_filter.wanted.n_rows:
        return latest_records
    fallback_records = build_course_records(
        failed_url_filter.passing(captures.filter("html IS NOT NULL")),
        layout,
        save_html,
    )
    return latest_records.union(
        failed_url_filter.confirmed(fallback_records, salt_by="capture_id")
    )


def get_latest_saved_records(records: DataFrame) -> DataFrame:
    """Return the latest record with status ``saved`` for each URL."""
    return latest_per_key(records.filter("status = 'saved'"), ["url"], CAPTURE_ORDER)


def resolve_link_outcomes(links: DataFrame, records: DataFrame) -> DataFrame:
    """Return each linked URL's latest saved record, falling back to its latest skip or error reason."""
    flagged = records.withColumn("usable", expr("status = 'saved'"))
    best_records = latest_per_key(flagged, ["url"], ["usable", *CAPTURE_ORDER]).drop(
        "usable"
    )
    return with_unvisited_links(links.select("url").distinct(), best_records)


def with_unvisited_links(links: DataFrame, records: DataFrame) -> DataFrame:
    """Left-join distinct ``links`` to at most one record each, marking unmatched links as errors."""
    return links.join(records, links.columns, "left").withColumns(
        {
            "reason": expr("IF(status IS NULL, 'never visited', reason)"),
            "status": expr("coalesce(status, 'error')"),
        }
    )


def attach_pages(links: DataFrame, captures: DataFrame) -> DataFrame:
    """Return each linked URL with its capture count and its latest capture, if any.

    Other pages are filtered out at the scan. The latest pages are shuffled once, for deduplication.
    """
    capture_stats = captures.select("url", *CAPTURE_ORDER).distinct().groupBy("url")
    capture_stats = capture_stats.agg(
        count("*").alias("n_captures"), F.max(struct(*CAPTURE_ORDER)).alias("newest")
    )
    urls = links.select("url").distinct()
    link_stats = SizedFrame.of(
        urls.join(capture_stats, "url", "left").select("url", "n_captures", "newest.*")
    )
    pages = SemiJoinFilter.of(link_stats, "capture_id").passing(
        captures.select("capture_id", "html")
    )
    visited = pages.dropDuplicates(["capture_id"]).join(
        link_stats.hinted(), "capture_id"
    )
    unvisited = link_stats.rows.filter("n_captures IS NULL").selectExpr(
        "url", "0L AS n_captures"
    )
    columns = ["url", "n_captures", "capture_id", "html", "fetched_at"]
    return visited.select(*columns).unionByName(unvisited, allowMissingColumns=True)


def reextract(courses: DataFrame, layout: Layout = COURSE_PAGE) -> DataFrame:
    """Re-extract fields for courses with stored HTML, and add the ``outcome`` for each.

    A course whose page no longer yields a title is skipped and keeps its stored values.
    """
    passthrough_columns = [name for name in courses.columns if name not in layout]
    stored_pages = courses.filter("raw_html IS NOT NULL").select(
        *passthrough_columns,
        col("raw_html").alias("html"),
        struct(*layout).alias("stored"),
    )
    is_unchanged = " AND ".join(f"{name} <=> stored.{name}" for name in layout)
    return validate_records(
        extract_page_fields(stored_pages, layout, key="course_id")
    ).selectExpr(
        *passthrough_columns,
        *(f"IF(status = 'saved', {name}, stored.{name}) AS {name}" for name in layout),
        f"IF(status = 'saved', IF({is_unchanged}, 'unchanged', 'changed'), 'skipped') AS outcome",
    )
