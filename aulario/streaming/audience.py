"""User-facing streaming jobs: search results, alerts for saved lookups, and trending interests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, desc, explode, expr, window

from aulario.catalog import Catalog
from aulario.functions.text import parse_interests
from aulario.operators.index import scan_index
from aulario.operators.lookups import lookup_any, with_course_columns
from aulario.operators.ordering import earliest_per_key, top
from aulario.operators.partitioning import SizedFrame
from aulario.operators.records import build_course_records, only
from aulario.operators.search import SearchBatch, search_batch
from aulario.sources.ranges import Table
from aulario.sources.schemas import INDEXED_FIELDS
from aulario.sources.scratch import checkpoint
from aulario.sources.store import Transaction
from aulario.streaming.sink import StreamJob

ANSWERS = Table(
    "answers",
    "query_id bigint, requested_at timestamp, rank int, url string, title string, score double",
)
ALERTS = Table(
    "alerts",
    "lookup_id bigint, url string, capture_id bigint, title string, matched_at timestamp",
    ("url", "lookup_id"),
    sort_by=("url", "lookup_id"),
)
INTEREST_COUNTS = Table(
    "interest_counts",
    "window_start timestamp, interest string, n_requests bigint",
    ("window_start", "interest"),
    ranged_by="concat(unix_seconds(window_start), ' ', interest)",
)
TRENDING = Table(
    "trending",
    "window_start timestamp, rank int, interest string, n_requests bigint",
    ("window_start",),
    ranged_by="unix_seconds(window_start)",
)


def answer_searches(requests: DataFrame) -> StreamJob:
    """Run deduplicated search requests against the same store's catalog and append the results to ``ANSWERS``."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        catalog = Catalog.of(txn)
        searches = SearchBatch.of(checkpoint(batch), catalog.thesaurus)
        txn.append(ANSWERS, search_batch(catalog.index, catalog.courses, searches))

    return StreamJob(
        "answer_searches", requests.dropDuplicates(["query_id"]), process_batch
    )


def lookup_alerts(captures: DataFrame, lookups: DataFrame) -> StreamJob:
    """Maintain ``ALERTS``: the earliest capture per lookup and URL that matches any of the lookup's ``phrases``."""
    pages = build_course_records(captures, only(*INDEXED_FIELDS)).filter(
        "status = 'saved'"
    )
    # Treat each capture as a separate course for matching.
    pages = pages.selectExpr(
        "capture_id AS course_id", "url", "fetched_at AS matched_at", *INDEXED_FIELDS
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        deduped_df = checkpoint(batch.dropDuplicates(["course_id"]))
        matches = with_course_columns(
            lookup_any(scan_index(deduped_df), lookups),
            deduped_df,
            ["url", "title", "matched_at"],
        )
        matches = SizedFrame.of(matches.withColumnRenamed("course_id", "capture_id"))
        existing_df = matches.pruned(txn.read(ALERTS), "url").join(
            matches.hinted(), list(ALERTS.key), "left_semi"
        )
        txn.upsert(
            ALERTS,
            earliest_per_key(
                existing_df.unionByName(matches.rows),
                ALERTS.key,
                ["matched_at", "capture_id"],
            ),
        )

    return StreamJob("lookup_alerts", pages, process_batch)


def trending_interests(requests: DataFrame, k: int = 10, days: int = 7) -> StreamJob:
    """Maintain ``TRENDING``: the ``k`` most requested interests in sliding windows that start every UTC day."""
    interest = explode(array_distinct(parse_interests("interests"))).alias("interest")
    counts = (
        requests.dropDuplicates(["query_id"])
        .select("requested_at", interest)
        .groupBy(window("requested_at", f"{days} days", "1 day"), "interest")
        .agg(expr("count(*) AS n_requests"))
        .withColumn("window_start", col("window.start"))
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        # Counts only increase, so the new top k must come from the previous top k and the updated counts.
        updated_counts = txn.upsert(INTEREST_COUNTS, batch)
        previous_top_k = txn.read(TRENDING).join(
            updated_counts.select("window_start").distinct(), "window_start"
        )
        candidates = updated_counts.unionByName(previous_top_k.drop("rank")).groupBy(
            *INTEREST_COUNTS.key
        )
        totals = candidates.agg(expr("max(n_requests) AS n_requests"))
        txn.upsert(
            TRENDING, top(totals, ["window_start"], [desc("n_requests"), "interest"], k)
        )

    return StreamJob("trending_interests", counts, process_batch, "update")
