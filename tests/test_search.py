import random

import pytest

from aulario import Catalog
from aulario.operators import search, search_estimates
from aulario.operators.search import SearchBatch
from aulario.plans import search as jobs
from aulario.plans import search_sql
from tests import plain, samples
from tests.plain import group_by
from tests.support import (
    assert_same_rows,
    append_input_files,
    make_df,
    select_columns,
    rows,
    values,
)


def make_catalog(spark, courses):
    tables = {"courses": courses, "terms": samples.TERMS, "synonyms": samples.SYNONYMS}
    return Catalog.unstored(
        *(make_df(spark, name, records) for name, records in tables.items())
    )


def make_searches(spark, catalog, requests):
    return SearchBatch.of(
        make_df(spark, "search_requests", requests), catalog.thesaurus
    )


@pytest.fixture(scope="module")
def all_matches(given, sql, tmp_path_factory):
    """Return all matches from the reference SQL, grouped by query ID and ordered by rank."""
    tables = {name: given(name) for name in ("courses", "terms", "synonyms")}
    requests = [request | {"top_k": -1} for request in given("search_requests")]
    input_dir = append_input_files(
        tmp_path_factory.mktemp("uncut"), search_requests=requests, **tables
    )
    statement = f"SELECT query_id, rank, course_id, score FROM ({search_sql.SEARCH_BATCH}) JOIN courses USING (url)"
    return group_by(sql(f"{statement} ORDER BY rank", input_dir), "query_id")


def test_scores_match_hand_computed_values(spark):
    cases = {
        "python": [(1, -0.543332), (3, -0.471945)],
        "python, PYTHON\t": [(1, -1.086664), (3, -0.943891)],
        "inteligencia artificial": [(3, -1.528568)],
        "ia": [(3, -2.571788)],
        "data": [(1, -4.093410)],
        "inteligencia artificial, python, datos": [(1, -2.234707), (3, -2.000514)],
        " , ,": [],
        "c++": [],
        None: [],
    }
    catalog = make_catalog(spark, samples.COURSES)
    results_df = search.search_batch(
        catalog.index, catalog.courses, make_searches(spark, catalog, enumerate(cases))
    )
    results_by_query = group_by(rows(results_df.orderBy("rank")), "query_id")
    for query_id, expected in enumerate(cases.values()):
        assert [
            (row["course_id"], round(row["score"], 6))
            for row in results_by_query[query_id]
        ] == expected


def test_top_k_is_applied_per_request_with_many_ties(spark, as_if_large):
    catalog = make_catalog(spark, [samples.course(i, "python") for i in range(1, 2501)])
    counts_by_top_k = {
        None: 20,
        0: 0,
        3: 3,
        999: 999,
        1000: 1000,
        1700: 1700,
        9000: 2500,
        -1: 2500,
    }
    searches = make_searches(
        spark,
        catalog,
        [(i, "Python", top_k) for i, top_k in enumerate(counts_by_top_k)] * 2,
    )
    results_df = search.search_batch(catalog.index, catalog.courses, searches)
    expected = [
        (i, rank, rank)
        for i, count in enumerate(counts_by_top_k.values())
        for rank in range(1, count + 1)
    ]
    assert values(results_df, "query_id", "rank", "course_id") == expected


def test_approximate_match_counts_are_within_tolerance(
    spark, data_dir, given, all_matches
):
    estimates = dict(
        values(jobs.approx_match_counts(spark, data_dir), "query_id", "n_matches")
    )
    assert estimates.keys() == {
        request["query_id"] for request in given("search_requests")
    }
    for query_id, estimate in estimates.items():
        exact = len(all_matches[query_id])
        assert (estimate == 0) == (exact == 0) and abs(estimate - exact) <= max(
            2, 0.05 * exact
        )


def assert_near_exact_results(approx_df, exact_by_query):
    actual = group_by(rows(approx_df.orderBy("rank")), "query_id")
    n_hits = 0
    n_expected = 0
    for query_id, matches in exact_by_query.items():
        scores = {match["course_id"]: match["score"] for match in matches}
        assert [row["rank"] for row in actual[query_id]] == list(
            range(1, len(actual[query_id]) + 1)
        )
        assert all(
            row["score"] == pytest.approx(scores[row["course_id"]])
            for row in actual[query_id]
        )
        assert [row["score"] for row in actual[query_id][:1]] == pytest.approx(
            [row["score"] for row in matches[:1]]
        )
        n_hits += sum(
            scores[row["course_id"]] <= matches[:20][-1]["score"]
            for row in actual[query_id]
        )
        n_expected += len(matches[:20])
    return n_hits / n_expected


def test_approximate_search_has_high_recall(spark, data_dir, all_matches):
    assert (
        assert_near_exact_results(
            jobs.search_batch_approx(spark, data_dir), all_matches
        )
        >= 0.95
    )


def test_approximate_search_finds_top_result_with_small_budget(spark):
    catalog = make_catalog(spark, samples.make_skewed_catalog())
    requests = [
        (i, ",".join(f"comun{(i * step) % 12}" for step in range(1, 2 + i % 4)), -1)
        for i in range(24)
    ]
    searches = make_searches(spark, catalog, requests)
    exact_by_query = group_by(
        rows(
            search.search_batch(catalog.index, catalog.courses, searches).orderBy(
                "rank"
            )
        ),
        "query_id",
    )
    assert 0 < assert_near_exact_results(
        search_estimates.search_batch_approx(catalog.index, searches, budget=2),
        exact_by_query,
    )


def test_approximate_search_fully_scores_queries_with_multiple_skipped_terms(
    spark, monkeypatch
):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    skipped_counts = []
    texts = [" ".join(rng.choices(words, k=rng.randrange(3, 30))) for _ in range(4000)]
    catalog = make_catalog(
        spark,
        [samples.course(i, f"{text} raro{i % 90}") for i, text in enumerate(texts)],
    )
    queries = [
        f"w{i}, w{i + 30}" + ["", f", w{i}", f", raro{i}", ", w1 w2"][i % 4]
        for i in range(30)
    ]
    requests = [(i, interests, -1) for i, interests in enumerate(queries)]
    exact_df = search.search_batch(
        catalog.index, catalog.courses, make_searches(spark, catalog, requests)
    )

    def score_spy(
        index, known, skipped, *args, score=search_estimates._candidate_scores
    ):
        skipped_counts.append(skipped.rows.select("phrase").distinct().count())
        return score(index, known, skipped, *args)

    monkeypatch.setattr(search_estimates, "_candidate_scores", score_spy)
    approx_df = search_estimates.search_batch_approx(
        catalog.index, make_searches(spark, catalog, enumerate(queries))
    )

    assert skipped_counts == [len(words)]
    assert (
        assert_near_exact_results(
            approx_df, group_by(rows(exact_df.orderBy("rank")), "query_id")
        )
        >= 0.95
    )


def test_diversified_search_matches_maximal_marginal_relevance(
    spark, data_dir, given, all_matches
):
    term_counts = plain.term_counts(
        given("courses"), {row["word"] for row in given("stop_words")}
    )
    expected = []
    for matches in all_matches.values():
        candidates = [
            match
            | {
                "search_rank": match["rank"],
                "relevance": match["score"] / matches[0]["score"],
                "overlap": 0.0,
            }
            for match in matches[:20]
        ]
        for pick_no in range(1, min(5, len(candidates)) + 1):
            best = max(
                candidates,
                key=lambda candidate: round(
                    0.5 * candidate["relevance"] - 0.5 * candidate["overlap"], 9
                ),
            )
            candidates.remove(best)
            expected.append(best | {"pick_no": pick_no})
            for candidate in candidates:
                similarity = plain.similarity(
                    term_counts.get(candidate["course_id"], {}),
                    term_counts.get(best["course_id"], {}),
                )
                candidate["overlap"] = max(candidate["overlap"], similarity)
    results_df = jobs.search_diversified(spark, data_dir)
    assert_same_rows(results_df, select_columns(expected, *results_df.columns))


def test_snippets_match_brute_force_reference(spark, data_dir, given, sql):
    courses = {course["url"]: course for course in given("courses")}
    thesaurus = values(given("terms"), "term_id", "term"), values(
        given("synonyms"), "synonym_id", "term_id", "synonym"
    )
    phrases = {
        request["query_id"]: [
            phrase
            for _, phrase in plain.expand_interests(request["interests"], *thesaurus)
        ]
        for request in given("search_requests")
    }
    results = sql(search_sql.SEARCH_BATCH)
    expected = [
        row | plain.snippet(courses[row["url"]], phrases[row["query_id"]])
        for row in results
    ]
    assert_same_rows(jobs.search_snippets(spark, data_dir), expected)
