"""Tests for execution cost, measured in Spark jobs, rows read and rows joined."""

import random

import pytest

from aulario import Catalog, Store, catalog
from aulario.operators import passages, search_estimates, substrings
from aulario.operators.index import build_index, scan_index
from aulario.operators.partitioning import pushdown_isin
from aulario.operators.phrases import build_phrase_table
from aulario.operators.ranking import Relevance
from aulario.operators.search import SearchBatch
from aulario.plans import search
from aulario.sources import store as storage
from tests import plain, samples
from tests.support import (
    assert_same_rows,
    append_input_files,
    make_df,
    select_columns,
    rows,
    values,
)
from tests.work import spark_work

N_COURSES = 40_000


@pytest.fixture(scope="module")
def large_store(spark, tmp_path_factory):
    """Create a store whose tables span many files. Course ``n`` contains the words ``a<n>`` to ``e<n>``."""
    courses = spark.range(1, N_COURSES + 1).selectExpr(
        "id AS course_id",
        f"concat('{samples.url('')}', id) AS url",
        "format_string('a%1$d b%1$d c%1$d d%1$d e%1$d', id) AS title",
    )
    store = Store(spark, tmp_path_factory.mktemp("large_store"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "FILE_BYTES", 40_000)
        thesaurus = make_df(spark, "terms", samples.TERMS), make_df(
            spark, "synonyms", samples.SYNONYMS
        )
        catalog.create(
            store,
            make_df(spark, "courses", []).unionByName(
                courses, allowMissingColumns=True
            ),
            *thesaurus,
        )
    return store


def test_single_search_runs_few_jobs_and_reads_fraction_of_index(spark, large_store):
    with spark_work(spark) as metrics:
        results = rows(Catalog.of(large_store.snapshot()).search("c777, ia, d5 e5"))
    assert values(results, "course_id") == [5, 777]
    assert metrics.jobs <= 15
    assert metrics.rows < 5 * N_COURSES / 4


def test_single_term_query_reads_fraction_of_postings(spark, large_store):
    with spark_work(spark) as metrics:
        phrases = build_phrase_table(make_df(spark, "phrase string", [["c777"]]))
        assert values(
            Relevance.of(Catalog.of(large_store.snapshot()).index, phrases).hits,
            "course_id",
        ) == [777]
    assert metrics.rows < 5 * N_COURSES / 10


def test_small_upsert_batch_reads_fraction_of_store(spark, large_store):
    changes = make_df(
        spark,
        "course_changes",
        [samples.upsert(i, 12_340 + i, "Nuevo") for i in range(10)],
    )
    with spark_work(spark) as metrics, large_store.transaction() as txn:
        catalog.apply_changes(txn, changes)
    assert metrics.rows < N_COURSES / 2
    assert Catalog.of(large_store.snapshot()).index.totals.first() == (
        N_COURSES,
        5 * N_COURSES - 40,
    )


def test_very_long_course_is_fully_indexed_without_shuffle(spark):
    words = [f"w{i}" for i in range(100_000)]
    course = {
        "course_id": 1,
        "title": "w7",
        "description": " ".join(words + words),
        "tutoria": "",
    }
    with spark_work(spark) as metrics:
        postings = rows(
            build_index(make_df(spark, "courses", [course, {"course_id": 2}])).postings
        )
    expected = [
        (word, "description", [i, i + len(words)], 2 + (word == "w7"))
        for i, word in enumerate(words)
    ]
    assert values(postings, "term", "field", "positions", "tf") == sorted(
        [*expected, ("w7", "title", [0], 0)]
    )
    assert metrics.shuffled_bytes == 0


def test_lookup_applies_data_skipping_to_later_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "FILE_BYTES", 20_000)
    store = Store(spark, tmp_path)
    table = catalog.APPLIED_CHANGES
    with store.transaction() as txn:
        for upsert_id in (1, 2):
            txn.upsert(
                table,
                spark.range(N_COURSES)
                .selectExpr("id", str(upsert_id), "id")
                .toDF(*table.columns),
            )
    with spark_work(spark) as metrics:
        assert values(
            store.snapshot().read(table).filter(pushdown_isin("url", ["777"])),
            "upsert_id",
        ) == [2]
    assert metrics.rows < N_COURSES / 2


@pytest.mark.parametrize("n_courses", [1000, 10_000])
def test_title_matches_scale_with_fragment_count_not_catalog_size(spark, n_courses):
    rng = random.Random(1)
    titles = ["".join(rng.choices("abcdefgh", k=30)) for _ in range(n_courses)]
    fragments = {"", "zz", *(title[: rng.randrange(1, 7)] for title in titles[::10])}

    courses = make_df(spark, "course_id bigint, title string", enumerate(titles))
    matches = substrings.find_first_substring_matches(
        courses, make_df(spark, "fragment string", zip(fragments)), "title"
    )

    min_ids = {
        text: min(values(group, "course_id"))
        for text, group in plain.group_by(rows(matches), "fragment").items()
    }
    assert min_ids == {
        text: next(i for i, title in enumerate(titles) if text in title)
        for text in fragments - {"zz"}
    }
    assert matches.count() < 16 * len(fragments)


@pytest.mark.parametrize(("n_courses", "share_joined"), [(300, 0.3), (3000, 0.2)])
def test_passage_search_prunes_common_terms_without_losing_results(
    spark, n_courses, share_joined
):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    texts = [
        rng.choices(words, [1 / (i + 1) for i in range(3000)], k=40)
        for _ in range(n_courses + 3)
    ]
    courses = [
        samples.course(i, " ".join(text))
        for i, text in enumerate(texts[3:] + texts[3:9])
    ]
    queries = dict(enumerate([*texts[:4], ["w0", "w1"], ["missing"]]))
    index = scan_index(make_df(spark, "courses", courses).coalesce(4))

    queries_df = make_df(
        spark,
        "item_id int, text string",
        [(i, " ".join(text)) for i, text in queries.items()],
    )
    actual = passages.search_passages(index, queries_df, "item_id", 5)

    expected = [
        row | {"item_id": i}
        for i, text in queries.items()
        for row in plain.rank_courses(courses, set(text))[:5]
    ]
    assert_same_rows(actual, select_columns(expected, *actual.columns))
    terms_df = make_df(
        spark,
        "item_id int, phrase string",
        [(i, word) for i in range(4) for word in set(queries[i])],
    )
    relevance = Relevance.of(index, build_phrase_table(terms_df))
    assert (
        passages.split_by_weight(relevance, "item_id", 5).facts["fan_out"]
        < share_joined * relevance.fan_out
    )


@pytest.mark.parametrize("n_courses", [3000, 12_000])
def test_approximate_search_limits_candidates_for_common_terms(
    spark, monkeypatch, n_courses
):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(100)]
    texts = [
        " ".join(rng.choices(words, k=rng.randrange(10, 60))) for _ in range(n_courses)
    ]
    courses = make_df(
        spark, "courses", [samples.course(i, text) for i, text in enumerate(texts)]
    ).coalesce(4)
    course_catalog = Catalog.unstored(
        courses, make_df(spark, "terms", []), make_df(spark, "synonyms", [])
    )
    searches = SearchBatch.of(
        make_df(spark, "search_requests", enumerate(words[:10])),
        course_catalog.thesaurus,
    )
    relevance = Relevance.of(course_catalog.index, searches.asked)
    n_candidates = []

    def spy_candidate_scores(*args, score_fn=search_estimates._candidate_scores):
        scores = score_fn(*args)
        n_candidates.append(scores.count())
        return scores

    monkeypatch.setattr(search_estimates, "_candidate_scores", spy_candidate_scores)
    actual = search_estimates.search_batch_approx(course_catalog.index, searches)

    assert_same_rows(
        actual, searches.per_request(searches.ranked(relevance)).select(*actual.columns)
    )
    assert n_candidates == [10 * 100] and 10 * 200 < relevance.fan_out / 4


def test_approximate_search_reads_fewer_postings_than_exact_search(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "FILE_BYTES", 20_000)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(12)]
    texts = [
        " ".join(rng.choices(words, k=rng.randrange(2, 12))) for _ in range(20_000)
    ]
    courses = [
        samples.course(i, f"{text} raro{i % 4000}") for i, text in enumerate(texts)
    ]
    requests = enumerate([*words[:10], "w10, raro7"])
    input_dir = append_input_files(
        tmp_path, courses=courses, terms=[], synonyms=[], search_requests=requests
    )
    store = tmp_path / "s"
    search.search_batch_approx(spark, input_dir, str(store))

    with spark_work(spark) as approx_metrics:
        actual = rows(
            search.search_batch_approx(spark, input_dir, str(store)).drop("course_id")
        )
    with spark_work(spark) as exact_metrics:
        expected = rows(
            search.search_batch(spark, input_dir, str(store)).drop("url", "title")
        )

    assert_same_rows(actual, expected)
    n_postings = sum(len(set(text.split()) - {"w11"}) for text in texts)
    assert approx_metrics.rows < 0.6 * n_postings and n_postings <= exact_metrics.rows
