"""Test the crawl jobs against pure-Python reference implementations over the same pages."""

from datetime import timedelta
from itertools import groupby, pairwise

import pytest

from aulario.plans import crawls, lookups_sql, maintenance, search_sql
from aulario.sources.schemas import RECORD_COLUMNS
from tests import plain
from tests.plain import FIELDS, group_by
from tests.support import assert_same_rows, append_input_files, select_columns, rows


@pytest.fixture(scope="module")
def links(given):
    return plain.links(given("listing_pages"))


@pytest.fixture(scope="module")
def visits(given):
    return group_by(plain.records(given("detail_pages")), "url")


@pytest.fixture(scope="module")
def saved(given):
    return group_by(plain.saved_records(given("detail_pages")), "url")


def loaded(courses, links, saved):
    by_url = {course["url"]: course for course in courses}
    last_id = max((course["course_id"] for course in courses), default=0)
    for url in sorted({link["url"] for link in links if saved.get(link["url"])}):
        last_id += url not in by_url
        by_url[url] = (
            by_url.get(url, {"course_id": last_id})
            | select_columns(saved[url], *RECORD_COLUMNS)[-1]
        )
    return list(by_url.values())


def test_link_frontier(spark, data_dir, links):
    by_url = sorted(group_by(links, "url").items())
    expected = [
        {"url": url, "visit_no": i, "n_cards": len(cards)}
        for i, (url, cards) in enumerate(by_url, 1)
    ]
    assert_same_rows(crawls.link_frontier(spark, data_dir), expected)


def test_listing_progress(spark, data_dir, given, links):
    by_crawl = group_by(links, "crawl_id")
    expected = []
    for page in select_columns(
        plain.deduplicate_pages(given("listing_pages")), "crawl_id", "page_no"
    ):
        seen_links = [
            link
            for link in by_crawl[page["crawl_id"]]
            if link["page_no"] <= page["page_no"]
        ]
        n_found = sum(link["page_no"] == page["page_no"] for link in seen_links)
        if 1 <= page["page_no"] <= 69:
            expected.append(
                page
                | {
                    "found": n_found,
                    "cumulative": len({link["url"] for link in seen_links}),
                }
            )
    assert_same_rows(crawls.listing_progress(spark, data_dir), expected)


def test_attach_pages(spark, data_dir, links, visits):
    columns = ("capture_id", "html", "fetched_at")
    expected = [
        {"url": url, "n_captures": len(visits[url])}
        | [dict.fromkeys(columns), *select_columns(visits[url], *columns)][-1]
        for url in group_by(links, "url")
    ]
    assert_same_rows(crawls.attach_pages(spark, data_dir), expected)


def test_ingest_summary(spark, data_dir, given, links, visits):
    status_by_key = {
        (visit["crawl_id"], url): visit["status"]
        for url in visits
        for visit in visits[url]
    }
    expected = []
    for crawl_id in group_by(given("listing_pages"), "crawl_id"):
        urls = {link["url"] for link in links if link["crawl_id"] == crawl_id}
        statuses = [status_by_key.get((crawl_id, url), "error") for url in urls]
        counts = {
            "saved": statuses.count("saved"),
            "skipped": statuses.count("skipped"),
            "errors": statuses.count("error"),
        }
        expected.append({"crawl_id": crawl_id, "links": len(statuses)} | counts)
    assert_same_rows(crawls.ingest_summary(spark, data_dir), expected)


def test_refetch_queue(spark, data_dir, links, visits):
    expected = []
    for url, cards in group_by(links, "url").items():
        listed_at = max(card["fetched_at"] for card in cards)
        latest_visit = (
            visits[url][-1] if visits[url] else {"status": "never", "fetched_at": None}
        )
        if latest_visit["status"] != "saved" or latest_visit["fetched_at"] < listed_at:
            timestamps = {
                "last_listed_at": listed_at,
                "last_fetched_at": latest_visit["fetched_at"],
            }
            expected.append(
                {
                    "url": url,
                    "reason": latest_visit["status"].replace("saved", "outdated"),
                }
                | timestamps
            )
    assert_same_rows(crawls.refetch_queue(spark, data_dir), expected)


def test_recrawl_diff(spark, data_dir, given, saved):
    expected = [
        {
            "course_id": course["course_id"],
            "field": field,
            "stored_value": old,
            "new_value": new,
        }
        | {
            "change": (
                "filled" if old is None else "erased" if new is None else "changed"
            )
        }
        for course in given("courses")
        for record in saved[course["url"]][-1:]
        for field in FIELDS
        if (old := course[field]) != (new := record[field])
    ]
    assert_same_rows(crawls.recrawl_diff(spark, data_dir), expected)


def test_course_history(spark, data_dir, saved, as_if_large):
    expected = []
    for url, records in saved.items():
        runs = [
            list(run)
            for _, run in groupby(
                records, lambda record: [record[field] for field in FIELDS]
            )
        ]
        start_times = [run[0]["fetched_at"] for run in runs]
        for i, (run, (start, end)) in enumerate(
            zip(runs, pairwise([*start_times, None])), 1
        ):
            version = {
                "url": url,
                "version_no": i,
                "valid_from": start,
                "valid_to": end,
                "n_captures": len(run),
            }
            expected.append(version | select_columns(run, *FIELDS)[0])
    assert_same_rows(crawls.course_history(spark, data_dir), expected)


def test_delisted_courses(spark, data_dir, given):
    pages = sorted(
        given("listing_pages"), key=lambda page: (page["fetched_at"], page["crawl_id"])
    )
    latest_crawl_ids = {page["start_url"]: page["crawl_id"] for page in pages}
    cards = group_by(plain.links(pages, all_pages=True), "url")
    expected = [
        course
        | {
            "last_listed_at": max(
                (card["fetched_at"] for card in cards[course["url"]]), default=None
            )
        }
        for course in select_columns(given("courses"), "course_id", "url", "title")
        if all(
            card["crawl_id"] != latest_crawl_ids[card["start_url"]]
            for card in cards[course["url"]]
        )
    ]
    assert_same_rows(crawls.delisted_courses(spark, data_dir), expected)


def test_crawl_link_changes(spark, data_dir, given, links):
    by_crawl = group_by(links, lambda link: (link["start_url"], link["crawl_id"]))
    expected = []
    pages = sorted(
        given("listing_pages"), key=lambda page: (page["fetched_at"], page["crawl_id"])
    )
    for start_url, listing_pages in group_by(pages, "start_url").items():
        for previous_id, current_id in pairwise(group_by(listing_pages, "crawl_id")):
            old, new = (
                {link["url"] for link in by_crawl[start_url, crawl_id]}
                for crawl_id in (previous_id, current_id)
            )
            crawl_pair = {
                "start_url": start_url,
                "crawl_id": current_id,
                "previous_crawl_id": previous_id,
            }
            expected += [
                crawl_pair
                | {"url": url, "change": "added" if url in new else "removed"}
                for url in old ^ new
            ]
    assert_same_rows(crawls.crawl_link_changes(spark, data_dir), expected)


def test_selector_coverage(spark, data_dir, given):
    def get_site_and_week(record):
        day = record["fetched_at"].date()
        return plain.site(record["url"]), day - timedelta(day.weekday())

    parsed_records = [
        record
        for record in plain.records(given("detail_pages"))
        if record["status"] != "error"
    ]
    expected, previous_shares = [], {}
    for (site, week), pages in sorted(
        group_by(parsed_records, get_site_and_week).items()
    ):
        for field in FIELDS:
            n_found = sum(bool(page[field]) for page in pages)
            shares = {
                "share": n_found / len(pages),
                "previous_share": previous_shares.get((site, field)),
            }
            counts = {"n_pages": len(pages), "n_found": n_found}
            expected.append(
                {"site": site, "week": week, "field": field} | counts | shares
            )
            previous_shares[site, field] = shares["share"]
    assert_same_rows(crawls.selector_coverage(spark, data_dir), expected)


def test_ingest_catalog(spark, data_dir, given, links, saved):
    assert_same_rows(
        maintenance.ingest_catalog(spark, data_dir),
        loaded(given("courses"), links, saved),
    )


def test_crawl_to_answers(spark, data_dir, given, sql, links, saved, tmp_path):
    courses = loaded([], links, saved)
    input_dir = append_input_files(
        tmp_path,
        courses=courses,
        terms=[],
        synonyms=[],
        word_lookups=[(1, "word", "marketing")],
    )
    counts = plain.term_counts(
        courses[:2], {row["word"] for row in given("stop_words")}
    )

    rows_by_step = group_by(rows(maintenance.crawl_to_answers(spark, data_dir)), "step")

    columns = ("rank", "url", "title", "score")
    statements = {
        "lookup": f"FROM ({lookups_sql.LOOKUP_RANKED}) WHERE rank <= 20",
        "search": f"FROM ({search_sql.SEARCH_INTERESTS}) WHERE rank <= 10",
    }
    for step, statement in statements.items():
        assert_same_rows(
            select_columns(rows_by_step[step], *columns),
            select_columns(sql(statement, input_dir), *columns),
        )
        assert all(
            courses[row["course_id"] - 1]["url"] == row["url"]
            for row in rows_by_step[step]
        )
    comparison = {
        "step": "compare",
        "rank": 1,
        "score": plain.similarity(counts.get(1, {}), counts.get(2, {})),
    }
    assert_same_rows(
        rows_by_step["compare"],
        [comparison | dict.fromkeys(("course_id", "url", "title"))],
    )


def test_reextract_saved_html(spark, data_dir, given):
    expected = []
    for course in given("courses"):
        if course["raw_html"] is not None:
            stored = select_columns([course], *FIELDS)[0]
            extracted = plain.page_fields(course["raw_html"])
            outcome = (
                "skipped"
                if not extracted["title"]
                else "unchanged" if extracted == stored else "changed"
            )
            expected_fields = extracted if extracted["title"] else stored
            expected.append(
                {"course_id": course["course_id"], "outcome": outcome} | expected_fields
            )
    assert_same_rows(maintenance.reextract_saved_html(spark, data_dir), expected)
