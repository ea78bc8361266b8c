"""Streaming jobs that monitor running crawls for new links, failed pages and price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, expr, lit, window

from aulario.functions.offers import price_pesos
from aulario.functions.urls import site
from aulario.operators import audits, listings
from aulario.operators.ordering import latest_per_key
from aulario.operators.partitioning import SizedFrame
from aulario.operators.records import CAPTURE_ORDER, build_course_records, only
from aulario.sources.ranges import Table
from aulario.sources.store import Transaction
from aulario.streaming.sink import StreamJob

SIGHTINGS = Table(
    "link_sightings",
    "url string, first_seen_at timestamp, last_seen_at timestamp, n_pages bigint",
    ("url",),
)
# ``queued_in`` is a store version. A fetcher reads the URLs queued after the last version it processed.
QUEUE = Table(
    "link_queue",
    "url string, queued_in bigint",
    sort_by=("url",),
    ranged_by="printf('%019d %s', queued_in, url)",
)
HEALTH = Table(
    "crawl_health",
    "site string, hour_start timestamp, n_captures bigint, saved bigint, skipped bigint, errors bigint",
    ("site", "hour_start"),
    ranged_by="concat(unix_seconds(hour_start), ' ', site)",
)
PRICES = Table(
    "prices",
    "url string, fetched_at timestamp, capture_id bigint, pesos bigint",
    ("url", "capture_id"),
    sort_by=("url", "fetched_at"),
    ranged_by="concat(url, ' ', capture_id)",
)
PRICE_CHANGES = Table(
    "price_changes",
    "capture_id bigint, url string, changed_at timestamp, old_price bigint, new_price bigint",
    PRICES.key,
    ranged_by=PRICES.ranged_by,
)


def link_frontier(pages: DataFrame, max_pages: int = listings.MAX_PAGES) -> StreamJob:
    """Upsert course link statistics into ``SIGHTINGS`` and append each URL to ``QUEUE`` once."""
    parsed_df = listings.parse_listings(listings.limit_pages(pages, max_pages))
    links = parsed_df.select(
        "fetched_at", explode(array_distinct(listings.course_urls())).alias("url")
    )
    link_stats = links.groupBy("url").agg(
        expr("min(fetched_at) AS first_seen_at"),
        expr("max(fetched_at) AS last_seen_at"),
        expr("count(*) AS n_pages"),
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        upserted_links = txn.upsert(SIGHTINGS, batch)
        queued_links = SizedFrame.of(upserted_links.select("url")).matching(
            txn.read(QUEUE), "url"
        )
        new_links = upserted_links.join(queued_links, "url", "left_anti")
        txn.append(QUEUE, new_links.withColumn("queued_in", lit(txn.version + 1)))

    return StreamJob("link_frontier", link_stats, process_batch, "update")


def crawl_health(captures: DataFrame) -> StreamJob:
    """Maintain ``HEALTH``: counts of saved, skipped and failed pages per site and UTC hour."""
    statuses = build_course_records(captures, only("title")).select(
        "capture_id", "url", "fetched_at", "status"
    )
    hourly_counts = (
        statuses.dropDuplicates(["capture_id"])
        .groupBy(site("url").alias("site"), window("fetched_at", "1 hour"))
        .agg(
            expr("count(*) AS n_captures"),
            expr("count_if(status = 'saved') AS saved"),
            expr("count_if(status = 'skipped') AS skipped"),
            expr("count_if(status = 'error') AS errors"),
        )
        .withColumn("hour_start", col("window.start"))
    )
    return StreamJob(
        "crawl_health",
        hourly_counts,
        lambda txn, batch: txn.upsert(HEALTH, batch),
        "update",
    )


def price_changes(captures: DataFrame) -> StreamJob:
    """Maintain ``PRICE_CHANGES``, correcting adjacent changes when a capture arrives late.

    For each URL in a batch, changes are recomputed only from its earliest new capture onward.
    """
    prices = (
        build_course_records(captures, only("title", "price"))
        .filter("status = 'saved'")
        .select("url", *CAPTURE_ORDER, price_pesos("price").alias("pesos"))
        .filter("pesos IS NOT NULL")
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_prices = txn.upsert(PRICES, batch.distinct())
        cutoffs = SizedFrame.of(
            new_prices.groupBy("url").agg(expr("min(fetched_at) AS since"))
        )
        history = cutoffs.attach_to(
            cutoffs.pruned(txn.read(PRICES), "url"), "url", salt_by="capture_id"
        )
        affected_prices = SizedFrame.of(history.filter("fetched_at >= since"))
        prior_prices = latest_per_key(
            history.filter("fetched_at < since"), ["url"], CAPTURE_ORDER
        )
        txn.merge(
            PRICE_CHANGES,
            audits.price_changes(affected_prices.rows.unionByName(prior_prices)),
            affected_prices,
        )

    return StreamJob("price_changes", prices, process_batch)
