"""Every stream is fed shuffled, repeated rows over several runs, with a replayed batch in between."""

import random
from collections import Counter
from datetime import UTC, datetime, time, timedelta
from itertools import pairwise

import pytest

from aulario import Store, catalog
from aulario.plans import lookups_sql, maintenance_sql, search_sql, streams
from aulario.sources.schemas import RECORD_COLUMNS
from aulario.streaming.crawls import QUEUE
from tests import plain
from tests.plain import group_by
from tests.support import (
    assert_same_rows,
    append_input_files,
    select_columns,
    rows,
    values,
)


@pytest.fixture
def streamed(spark, given, tmp_path):
    def run_with_replay(job, table):
        input_dir = append_input_files(
            tmp_path,
            **{
                name: given(name)
                for name in ("courses", "terms", "synonyms", "word_lookups")
            },
        )
        shuffled_rows = random.Random(10).sample(given(table), len(given(table)))
        third = len(shuffled_rows) // 3

        append_input_files(tmp_path, **{table: shuffled_rows[: 2 * third]})
        job(spark, input_dir, f"{tmp_path}/store")
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
        )
        assert (
            "RocksDB"
            in next(tmp_path.glob("store/checkpoints/*/offsets/0")).read_text()
        )
        # Simulate a crash between the store commit and Spark's checkpoint commit.
        (commit_log_dir,) = tmp_path.glob("store/checkpoints/*/commits")
        for name in ("0", ".0.crc"):
            (commit_log_dir / name).unlink()
        append_input_files(tmp_path, **{table: shuffled_rows[third:]})
        return rows(job(spark, input_dir, f"{tmp_path}/store"))

    return run_with_replay


@pytest.fixture
def assert_catalog_is_sound(spark, given, sql, tmp_path):
    def check(courses, deleted_urls=()):
        original_ids_by_url = {
            course["url"]: course["course_id"] for course in given("courses")
        }
        max_id = max(original_ids_by_url.values())
        assert len({course["course_id"] for course in courses}) == len(courses)
        for course in courses:
            may_be_new = (
                course["url"] not in original_ids_by_url
                or course["url"] in deleted_urls
            )
            assert course["course_id"] == original_ids_by_url.get(course["url"]) or (
                may_be_new and course["course_id"] > max_id
            )
        input_dir = append_input_files(tmp_path / "final", courses=courses)
        snapshot = Store(spark, tmp_path / "store").snapshot()
        index_stats = sql(maintenance_sql.INDEX_STATS, input_dir)
        assert_same_rows(
            select_columns(courses, "course_id", "dl"),
            select_columns(index_stats, "course_id", "dl"),
        )
        assert_same_rows(
            snapshot.read(catalog.TOTALS),
            select_columns(index_stats[:1], "n_docs", "total_tokens"),
        )
        assert_same_rows(
            snapshot.read(catalog.POSTINGS).drop("dl", "tf"),
            sql(maintenance_sql.BUILD_POSTINGS, input_dir),
        )
        doc_frequencies = select_columns(
            sql(maintenance_sql.INDEX_VOCABULARY, input_dir), "term", "n_courses"
        )
        assert_same_rows(snapshot.read(catalog.DICTIONARY), doc_frequencies)

    return check


def test_ingest_stream(spark, given, streamed, assert_catalog_is_sound, tmp_path):
    saved_records = [
        record | {"raw_html": record["html"]}
        for record in plain.saved_records(given("detail_pages"))
    ]
    expected = {record["url"]: record for record in given("courses") + saved_records}
    courses = streamed(streams.ingest_stream, "detail_pages")
    assert_same_rows(
        select_columns(courses, *RECORD_COLUMNS),
        select_columns(expected.values(), *RECORD_COLUMNS),
    )
    assert_catalog_is_sound(courses)
    rejected_df = Store(spark, tmp_path / "store").snapshot().read(catalog.REJECTED)
    n_rejected = rejected_df.filter("source = 'detail_pages'").count()
    assert n_rejected == len(plain.records(given("detail_pages"))) - len(saved_records)


def test_course_changes(given, sql, streamed, assert_catalog_is_sound):
    courses = streamed(streams.stream_course_changes, "course_changes")
    assert_same_rows(
        select_columns(courses, *RECORD_COLUMNS),
        select_columns(sql(maintenance_sql.APPLY_COURSE_CHANGES), *RECORD_COLUMNS),
    )
    assert_catalog_is_sound(
        courses,
        {
            row["url"]
            for row in given("course_changes")
            if row["change_kind"] == "delete"
        },
    )


def test_link_frontier(spark, given, streamed, tmp_path):
    expected = [
        {
            "url": url,
            "first_seen_at": min(values(links, "fetched_at")),
            "last_seen_at": max(values(links, "fetched_at")),
            "n_pages": len(set(values(links, "crawl_id", "page_no"))),
        }
        for url, links in group_by(plain.links(given("listing_pages")), "url").items()
    ]
    assert_same_rows(streamed(streams.stream_link_frontier, "listing_pages"), expected)
    assert values(
        Store(spark, tmp_path / "store").snapshot().read(QUEUE), "url"
    ) == values(expected, "url")


def test_crawl_health(given, streamed):
    def get_site_and_hour(record):
        return plain.site(record["url"]), record["fetched_at"].replace(
            minute=0, second=0, microsecond=0
        )

    expected = []
    for (site, hour), records in group_by(
        plain.records(given("detail_pages")), get_site_and_hour
    ).items():
        status_counts = Counter(values(records, "status"))
        counts = {
            "saved": status_counts["saved"],
            "skipped": status_counts["skipped"],
            "errors": status_counts["error"],
        }
        expected.append(
            {"site": site, "hour_start": hour, "n_captures": len(records)} | counts
        )
    assert_same_rows(streamed(streams.stream_crawl_health, "detail_pages"), expected)


def test_price_changes(given, streamed):
    saved_records = plain.saved_records(given("detail_pages"))
    priced_records = [
        record for record in saved_records if plain.pesos(record["price"]) is not None
    ]
    expected = [
        {
            "capture_id": current["capture_id"],
            "url": url,
            "changed_at": current["fetched_at"],
        }
        | {"old_price": old_price, "new_price": new_price}
        for url, records in group_by(priced_records, "url").items()
        for previous, current in pairwise(records)
        if (old_price := plain.pesos(previous["price"]))
        != (new_price := plain.pesos(current["price"]))
    ]
    assert_same_rows(streamed(streams.stream_price_changes, "detail_pages"), expected)


def test_search_requests(sql, streamed):
    assert_same_rows(
        streamed(streams.stream_search_requests, "search_requests"),
        sql(search_sql.ANSWERED_REQUESTS),
    )


def test_lookup_alerts(given, sql, streamed, tmp_path):
    saved_records = plain.saved_records(given("detail_pages"))
    course_rows = [
        record | {"course_id": i, "url": str(i)}
        for i, record in enumerate(saved_records)
    ]
    input_dir = append_input_files(
        tmp_path / "captures", courses=course_rows, word_lookups=given("word_lookups")
    )
    expected = {}
    for match in sorted(
        sql(lookups_sql.LOOKUP_ANY, input_dir), key=lambda match: int(match["url"])
    ):
        record = saved_records[int(match["url"])]
        alert = match | {
            "url": record["url"],
            "capture_id": record["capture_id"],
            "matched_at": record["fetched_at"],
        }
        expected.setdefault((match["lookup_id"], record["url"]), alert)
    assert_same_rows(
        streamed(streams.stream_lookup_alerts, "detail_pages"), expected.values()
    )


def test_trending_interests(given, streamed):
    mentions = {
        (
            datetime.combine(request["requested_at"], time(), UTC)
            - timedelta(days_back),
            interest,
            request["query_id"],
        )
        for request in given("search_requests")
        for raw_interest in (request["interests"] or "").split(",")
        if (interest := raw_interest.strip().lower())
        for days_back in range(7)
    }
    expected = [
        {
            "window_start": window_start,
            "rank": rank,
            "interest": interest,
            "n_requests": n,
        }
        for window_start, window_mentions in group_by(mentions, 0).items()
        for rank, (interest, n) in enumerate(
            Counter(values(window_mentions, 1)).most_common(10), 1
        )
    ]
    assert_same_rows(
        streamed(streams.stream_trending_interests, "search_requests"), expected
    )
