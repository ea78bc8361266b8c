"""Tests for the stored catalog: single-request methods, constraints and state across runs."""

import pytest

from aulario import Catalog, Store, catalog, crawl_loads, save_record
from aulario.functions.selectors import Selector, Text
from aulario.layouts import SiteLayout
from aulario.operators.index import build_index
from aulario.plans import maintenance, similarity, streams
from aulario.sources.files import Location
from aulario.sources.schemas import RECORD_COLUMNS
from tests import plain, samples
from tests.samples import make_capture, course, delete, upsert, url
from tests.support import (
    assert_same_rows,
    append_input_files,
    make_df,
    select_columns,
    rows,
    values,
)


def write_inputs(input_dir, **tables):
    defaults = {
        "courses": samples.COURSES,
        "terms": samples.TERMS,
        "synonyms": samples.SYNONYMS,
    }
    return append_input_files(input_dir, **defaults | tables)


def refused(spark, location):
    return values(
        Store(spark, location).snapshot().read(catalog.REJECTED),
        "source",
        "row_key",
        "reason",
    )


def assert_index_is_fresh(stored):
    rebuilt = build_index(stored.courses)
    assert_same_rows(stored.index.postings, rebuilt.postings)
    assert_same_rows(stored.index.lengths, rebuilt.lengths)
    assert_same_rows(stored.index.totals, rebuilt.totals)
    assert_same_rows(
        *(
            index.frequencies(lambda all_terms: all_terms)
            for index in (stored.index, rebuilt)
        )
    )


@pytest.fixture
def store(tmp_path):
    return f"{tmp_path}/store"


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("catalog")
    row_counts = maintenance.catalog_tables(
        spark, write_inputs(base_dir), f"{base_dir}/store"
    )
    expected = {
        "courses": 6,
        "terms": 2,
        "synonyms": 6,
        "postings": 45,
        "lengths": 6,
        "refused": 0,
    }
    assert dict(values(row_counts, "table_name", "n_rows")) == expected
    return Catalog.open(spark, f"{base_dir}/store")


def test_single_lookups(stored):
    assert values(stored.lookup("marketing"), "url") == [url(4)]
    assert values(stored.lookup_substring("marketing"), "url") == [url(4), url(5)]
    assert values(stored.match("(python OR digital) NOT title:mark*"), "url") == [
        url(1),
        url(2),
        url(3),
    ]
    assert values(stored.lookup_ranked("básico"), "rank", "course_id") == [
        (1, 6),
        (2, 4),
        (3, 1),
    ]
    with pytest.raises(ValueError, match="unexpected"):
        stored.match("c++")


def test_single_search(stored):
    assert values(stored.search("IA, python", top=1), "rank", "course_id") == [(1, 3)]
    assert rows(stored.search("'); --")) == []


def test_single_comparisons(stored):
    assert stored.compare_ids(2, 3).first() == (2, 3, pytest.approx(0.300656, abs=1e-6))
    assert stored.compare_texts("Año nuevo", "de nuevo ano").first() == (1,)
    assert stored.compare_urls(url(2), "unknown").first() == (2, None, 0)
    assert stored.compare_titles("DIGITAL", "marketing").first() == (
        2,
        4,
        pytest.approx(0.101631, abs=1e-6),
    )


def test_open_missing_catalog_raises_file_not_found(spark, store):
    with pytest.raises(FileNotFoundError):
        Catalog.open(spark, store)


def test_empty_catalog_is_searchable(spark, tmp_path, store):
    maintenance.create_catalog(spark, write_inputs(tmp_path, courses=[]), store)
    empty_catalog = Catalog.open(spark, store)
    assert (
        empty_catalog.index.totals.first() == (0, 0)
        and rows(empty_catalog.search("python")) == []
    )


def test_load_quarantines_constraint_violations(spark, tmp_path, store):
    courses = [
        course(1, "a"),
        course(2, "b", url=url(1)),
        course(3, None),
        course(4, "c"),
        course(4, "d", url="x"),
    ]
    terms = [(1, "a"), (2, "a")]
    synonyms = [(1, 1, "b"), (2, 9, "c"), (3, 1, None)]
    input_dir = write_inputs(tmp_path, courses=courses, terms=terms, synonyms=synonyms)
    maintenance.create_catalog(spark, input_dir, store)
    assert values(Catalog.open(spark, store).courses, "course_id") == [1]
    assert refused(spark, store) == [
        ("courses", "2", "url is not unique"),
        ("courses", "3", "title is null"),
        ("courses", "4", "course_id is not unique"),
        ("courses", "4", "course_id is not unique"),
        ("synonyms", "2", "term_id is unknown"),
        ("synonyms", "3", "synonym is null"),
        ("terms", "2", "term is not unique"),
    ]


def test_ids_are_never_reused_and_changes_apply_exactly_once(spark, tmp_path, store):
    changes = [
        upsert(1, "b", "B"),
        upsert(2, "a", ""),
        delete(3, 6),
        upsert(4, 4, "Ventas"),
        upsert(5, "c", None),
    ]
    changes += [delete(6, 1), upsert(7, 1, "Otra vez"), delete(8, None)]
    input_dir = write_inputs(tmp_path, course_changes=changes[::-1] * 2)
    retained = [
        (2, url(2)),
        (3, url(3)),
        (4, url(4)),
        (5, url(5)),
        (7, url(1)),
        (8, url("a")),
    ]
    assert values(
        maintenance.apply_course_changes(spark, input_dir, store), "course_id", "url"
    ) == [*retained, (9, url("b"))]

    append_input_files(tmp_path, course_changes=[delete(9, "b")])
    assert (
        values(
            maintenance.apply_course_changes(spark, input_dir, store),
            "course_id",
            "url",
        )
        == retained
    )
    append_input_files(tmp_path, course_changes=[upsert(10, "d", "D")])
    assert values(
        maintenance.apply_course_changes(spark, input_dir, store), "course_id", "url"
    ) == [*retained, (10, url("d"))]

    assert refused(spark, store) == [
        ("course_changes", "5", "title is null"),
        ("course_changes", "8", "url is null"),
    ]
    assert_index_is_fresh(Catalog.open(spark, store))


def test_interrupted_crawl_load_can_be_retried(spark, tmp_path, store, monkeypatch):
    pages = [
        samples.listing(1, 1, 4, "new", "untitled", "failed", "unvisited"),
        samples.listing(1, 2, "late"),
    ]
    captures = [
        make_capture(1, 4, 0, "Ventas"),
        make_capture(2, 4, 1, None),
        make_capture(3, "new", 0, "Nuevo"),
    ]
    captures += [
        make_capture(4, "untitled", 0, ""),
        make_capture(5, "failed", 0, None),
        make_capture(6, "late", 0, "Tarde"),
    ]
    input_dir = write_inputs(tmp_path, listing_pages=pages, detail_pages=captures)
    maintenance.create_catalog(spark, input_dir, store)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "publish_text", raise_interrupted)
        maintenance.ingest_catalog(spark, input_dir, store)
    assert values(Catalog.open(spark, store).courses, "title") == values(
        samples.COURSES, "title"
    )

    courses = maintenance.ingest_catalog(
        spark, input_dir, store, max_pages=1, save_html=True
    )

    assert values(
        courses.filter("raw_html IS NOT NULL"), "course_id", "title", "category"
    ) == [
        (4, "Ventas", None),
        (7, "Nuevo", None),
    ]
    metadata = Store(spark, store).snapshot().marks
    assert [
        metadata[f"last_crawl_{name}"]
        for name in ("links", "saved", "skipped", "errors")
    ] == [5, 2, 1, 2]
    assert [reason for *_, reason in refused(spark, store)] == [
        "visit failed",
        "no title",
        "never visited",
    ]
    assert_index_is_fresh(Catalog.open(spark, store))


def test_reextract_saved_html_updates_index_idempotently(spark, tmp_path, store):
    courses = [
        course(1, "Viejo", "texto", raw_html="<h1>Nuevo</h1>"),
        course(2, "Igual", raw_html="<p>"),
        course(3, "x"),
    ]
    input_dir = write_inputs(tmp_path, courses=courses)
    assert values(
        maintenance.reextract_saved_html(spark, input_dir, store), "outcome"
    ) == ["changed", "skipped"]
    assert values(
        maintenance.reextract_saved_html(spark, input_dir, store), "outcome"
    ) == ["skipped", "unchanged"]
    assert values(Catalog.open(spark, store).index.postings, "term") == [
        "igual",
        "nuevo",
        "x",
    ]
    assert values(similarity.course_text(spark, input_dir, store), "text") == [
        "Igual",
        "Nuevo",
        "x",
    ]


def test_seeding_is_idempotent_and_does_not_reuse_deleted_ids(spark, tmp_path, store):
    edits = [
        (1, "add", "ml", "modelos"),
        (2, "add", "data", "datos"),
        (3, "add", "sin", None),
        (4, "drop", "ml"),
    ]
    input_dir = write_inputs(tmp_path, thesaurus_edits=edits * 2)
    assert values(
        maintenance.seed_thesaurus(spark, input_dir, store), "term_id", "n_added"
    ) == [(1, 0), (2, 0), (3, 1)]
    assert values(
        maintenance.seed_thesaurus(spark, input_dir, store), "term_id", "n_added"
    ) == [(1, 0), (2, 0), (3, 0)]
    assert set(
        values(maintenance.delete_terms(spark, input_dir, store), "term_id")
    ) == {1, 2}
    assert values(maintenance.seed_thesaurus(spark, input_dir, store), "term_id") == [
        1,
        2,
        4,
    ]
    assert values(Catalog.open(spark, store).thesaurus.synonyms, "synonym_id") == [
        1,
        2,
        3,
        4,
        5,
        6,
        8,
    ]
    assert refused(spark, store) == [("thesaurus_edits", "3", "synonym is null")]


@pytest.mark.parametrize(
    "job", [maintenance.apply_course_changes, streams.stream_course_changes]
)
def test_reinserted_course_keeps_new_id_on_update(spark, tmp_path, store, job):
    input_dir = write_inputs(
        tmp_path, course_changes=[delete(1, 1), upsert(2, 1, "Otra vez")]
    )
    assert values(
        job(spark, input_dir, store).filter("course_id > 6"), "course_id", "title"
    ) == [(7, "Otra vez")]
    append_input_files(tmp_path, course_changes=[delete(1, 1), upsert(3, 1, "Editado")])
    assert values(
        job(spark, input_dir, store).filter("course_id > 6"), "course_id", "title"
    ) == [(7, "Editado")]


def test_update_and_delete_jobs_ignore_other_change_kinds(spark, tmp_path, store):
    input_dir = write_inputs(
        tmp_path, course_changes=[delete(1, 1), upsert(2, 1, "Editado")]
    )
    assert values(
        maintenance.index_update(spark, input_dir, store).filter("term = 'editado'"),
        "url",
    ) == [url(1)]
    assert url(1) not in values(
        maintenance.index_delete(spark, input_dir, store), "url"
    )


def test_delete_terms_returns_written_rows(spark, tmp_path, store):
    input_dir = write_inputs(
        tmp_path,
        synonyms=[(1, 1, "a"), (2, 2, "b"), (3, 9, "c")],
        thesaurus_edits=[(1, "drop", "IA")],
    )
    remaining = values(
        maintenance.delete_terms(spark, input_dir), "table_name", "entry"
    )
    assert remaining == [("synonyms", "b"), ("synonyms", "c"), ("terms", "data")]
    assert values(maintenance.delete_terms(spark, input_dir, store), "entry") == [
        "b",
        "data",
    ]
    assert values(Catalog.open(spark, store).thesaurus.synonyms, "synonym") == ["b"]
    assert refused(spark, store) == [("synonyms", "3", "term_id is unknown")]


def test_save_record_inserts_updates_and_rejects(spark, store):
    target = Store(spark, store)
    assert save_record(target, url="it's ${a}", title="Python", price="$5") == (
        "inserted",
        1,
        ["price", "title"],
        None,
    )
    assert save_record(target, url="it's ${a}", title="Python") == (
        "updated",
        1,
        ["price"],
        None,
    )
    assert save_record(target, url="b") == ("refused", None, None, "title is null")
    assert values(Catalog.open(spark, store).search("python"), "url") == ["it's ${a}"]


def test_save_records_matches_sequential_upserts(spark, data_dir, given, store):
    courses = {row["url"]: row for row in given("courses")}
    expected = []
    last_id = max(values(courses.values(), "course_id"))
    upserts = {
        row["change_id"]: row
        for row in given("course_changes")
        if row["change_kind"] == "upsert"
    }
    for change_id, record in sorted(upserts.items()):
        outcome = {"outcome": "refused", "course_id": None, "changed_fields": None}
        if None not in (record["url"], record["title"]):
            existing = courses.get(record["url"], {})
            last_id += not existing
            outcome = {
                "outcome": "updated" if existing else "inserted",
                "course_id": existing.get("course_id", last_id),
                "changed_fields": sorted(
                    name
                    for name in RECORD_COLUMNS[1:]
                    if record[name] != existing.get(name)
                ),
            }
            courses[record["url"]] = record | outcome
        expected.append({"change_id": change_id, "url": record["url"]} | outcome)

    assert_same_rows(maintenance.save_records(spark, data_dir, store), expected)
    assert_same_rows(
        Catalog.open(spark, store).courses,
        select_columns(courses.values(), "course_id", *RECORD_COLUMNS),
    )


def test_crawls_are_loaded_in_order_exactly_once(spark, data_dir, given, store):
    pages = plain.group_by(given("listing_pages"), "crawl_id")
    crawl_order = sorted(
        pages,
        key=lambda crawl_id: (min(values(pages[crawl_id], "fetched_at")), crawl_id),
    )
    latest_records = {
        (record["crawl_id"], record["url"]): record
        for record in plain.records(given("detail_pages"))
    }
    links = plain.group_by(plain.links(given("listing_pages")), "crawl_id")
    courses = {
        row["url"]: row | {"last_crawl_id": None, "n_crawls": 0}
        for row in given("courses")
    }
    last_id = max(values(courses.values(), "course_id"))
    for crawl_id in crawl_order:
        for link in sorted(set(values(links[crawl_id], "url"))):
            if (record := latest_records.get((crawl_id, link))) and record[
                "status"
            ] == "saved":
                last_id += link not in courses
                previous = courses.get(link, {"course_id": last_id, "n_crawls": 0})
                courses[link] = (
                    previous
                    | record
                    | {"last_crawl_id": crawl_id, "n_crawls": previous["n_crawls"] + 1}
                )

    first_load = maintenance.ingest_by_crawl(
        spark, data_dir, store, crawl_id=crawl_order[0]
    )
    assert set(values(first_load, "last_crawl_id")) <= {crawl_order[0], None}
    assert_same_rows(
        maintenance.ingest_by_crawl(spark, data_dir, store, start_url="elsewhere"),
        first_load,
    )
    for _ in range(2):
        assert_same_rows(
            maintenance.ingest_by_crawl(spark, data_dir, store),
            select_columns(courses.values(), *first_load.columns),
        )
    totals = rows(Store(spark, store).snapshot().read(crawl_loads.CRAWLS))
    assert values(totals, "crawl_id") == sorted(crawl_order)
    assert sum(values(totals, "saved")) == sum(values(courses.values(), "n_crawls"))


@pytest.mark.parametrize(
    "job", [maintenance.ingest_catalog, maintenance.ingest_by_crawl]
)
def test_ingest_accepts_custom_layout(spark, tmp_path, as_if_large, job):
    pages = [samples.listing(1, 1, "a")]
    captures = [make_capture(1, "a", 0, "Portal", "Curso")] * 2
    input_dir = write_inputs(
        tmp_path, courses=[], listing_pages=pages, detail_pages=captures
    )
    layout = SiteLayout(course={"title": Text(Selector("span"))})
    assert values(
        job(spark, input_dir, layout=layout), "course_id", "title", "price"
    ) == [(1, "Curso", None)]


def test_reconcile_reports_and_repairs_out_of_sync_index(spark, tmp_path, store):
    before = [
        course(1, "Uno dos"),
        course(2, "a b c"),
        course(3, "x y"),
        course(4, "?"),
    ]
    after = [
        course(1, "ÚNO, dos", price="$1"),
        course(2, "a c c d"),
        course(5, "z"),
        course(6, ""),
    ]
    input_dir = write_inputs(tmp_path, courses=before)
    columns = ("course_id", "url", "problem", "n_missing", "n_surplus")
    maintenance.create_catalog(spark, input_dir, store)
    with Store(spark, store).transaction() as txn:
        txn.replace(catalog.COURSES, make_df(spark, "courses", after))

    for repair in (False, True):
        assert values(
            maintenance.reconcile_index(spark, input_dir, store, repair), *columns
        ) == [
            (2, url(2), "stale", 2, 1),
            (3, None, "orphaned", 0, 2),
            (4, None, "orphaned", 0, 0),
            (5, url(5), "unindexed", 1, 0),
            (6, url(6), "unindexed", 0, 0),
        ]
    assert_index_is_fresh(Catalog.open(spark, store))
    assert Store(spark, store).snapshot().marks["last_course_id"] == 6
