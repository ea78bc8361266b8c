"""Test that lookups and searches keep join output small, at two catalog sizes where every course contains ``de``."""

import random
from collections import Counter
from functools import cache, partial

import pyarrow as pa
import pytest

from aulario import Catalog, Store, catalog
from aulario.operators import block_max, cores, lookups, ranking, search, substrings
from aulario.operators.dictionary import MAX_PUSHDOWN_TERMS, completions
from aulario.operators.index import build_index, scan_index
from aulario.operators.phrases import build_phrase_table
from aulario.operators.ranking import Relevance
from aulario.operators.search import SearchBatch
from tests import plain, samples
from tests.support import assert_same_rows, make_df, explain_plan, rows, values
from tests.work import spark_work


class StoredCatalog:
    """Catalog where course ``n`` contains ``de``, two of five topics, filler and ``co<n>``. One in 300 repeats a topic."""

    def __init__(self, spark, store_path, n_courses):
        rng = random.Random(1)
        self.spark = spark
        self.courses = []
        for i in range(n_courses):
            topics = rng.sample([f"tema{n}" for n in range(5)], 2)
            words = (
                ["de"] * 10
                + ["relleno"] * rng.randrange(40)
                + topics
                + topics[:1] * (i % 300 == 0) * 5
            )
            self.courses.append(samples.course(i, f"co{i} de", " ".join(words)))
        self.store = Store(spark, store_path)
        catalog.create(self.store, make_df(spark, "courses", self.courses).coalesce(4))
        self.catalog = Catalog.of(self.store.snapshot())
        self.contributions = cache(
            lambda phrase: plain.contributions(self.courses, phrase)
        )

    def answer(self, operator, requests):
        lookups_df = make_df(
            self.spark,
            "word_lookups",
            [{"lookup_id": i} | lookup for i, lookup in enumerate(requests)],
        )
        with spark_work(self.spark) as metrics:
            results = rows(operator(self.catalog.index, lookups_df))
        return results, metrics

    def searches(self, requests):
        return SearchBatch.of(
            make_df(self.spark, "search_requests", requests), self.catalog.thesaurus
        )


@pytest.fixture(scope="module", params=[3000, 12_000])
def stored(request, spark, tmp_path_factory):
    return StoredCatalog(spark, tmp_path_factory.mktemp("stored"), request.param)


@pytest.mark.parametrize("operator", [lookups.lookup_word, ranking.lookup_ranked])
def test_join_size_is_bounded_by_rarest_term(stored, operator):
    queries = (
        [f"de co{i}" for i in range(500)]
        + [f"de ausente{i}" for i in range(500)]
        + ["co1 co2 de"]
    )
    actual, metrics = stored.answer(operator, [{"needle": query} for query in queries])
    assert values(actual, "lookup_id", "course_id") == [(i, i) for i in range(500)]
    assert 500 <= metrics.joined < 8 * len(queries)
    assert metrics.scanned("positions") == 0


def test_duplicate_lookups_are_ranked_once(stored):
    queries = ["de tema1", "Tema1  DE", "de tema1 tema1"] * 200
    actual, metrics = stored.answer(
        partial(ranking.lookup_ranked, k=3), [{"needle": query} for query in queries]
    )

    @cache
    def get_top_matches(query):
        term_scores = [stored.contributions(word) for word in query.lower().split()]
        scores = {
            i: sum(by_course[i] for by_course in term_scores)
            for i in set.intersection(*map(set, term_scores))
        }
        top_ids = sorted(scores, key=lambda i: (round(scores[i], 9), i))[:3]
        return [
            {"course_id": i, "score": scores[i], "rank": rank}
            for rank, i in enumerate(top_ids, 1)
        ]

    assert_same_rows(
        actual,
        [
            {"lookup_id": i} | row
            for i, query in enumerate(queries)
            for row in get_top_matches(query)
        ],
    )
    assert metrics.joined < 8 * (len(stored.courses) + len(queries))


@pytest.mark.parametrize("operator", [lookups.lookup_all, lookups.lookup_near])
def test_duplicate_lookups_evaluate_candidates_once(stored, operator):
    requests = [
        {"phrases": ["tema1 de", "relleno"]},
        {"phrases": ["Relleno", "tema1 de"]},
        {"phrases": ["co7"]},
    ] * 200
    actual, metrics = stored.answer(operator, requests)
    assert values(actual, "lookup_id", "course_id") == [
        (i, 7) for i in range(2, len(requests), 3)
    ]
    assert metrics.joined < 8 * (len(stored.courses) + len(requests))


def test_lookup_with_unknown_term_scans_no_postings(stored):
    actual, metrics = stored.answer(
        lookups.lookup_all, [{"phrases": ["de de", "ausente"]}]
    )
    assert (
        actual == []
        and metrics.scanned("n_courses") > 0
        and metrics.scanned("course_id") == 0
    )


def test_similar_prefixes_join_only_matching_terms(stored):
    prefixes = [f"co{i}" for i in range(1000, 4000)]
    matches = [
        (int(str(i)[:4]) - 1000, i)
        for i in range(1000, len(stored.courses))
        if 1000 <= int(str(i)[:4]) < 4000
    ]
    with spark_work(stored.spark) as completion_metrics:
        terms = rows(
            completions(
                stored.catalog.index,
                make_df(stored.spark, "prefix string", zip(prefixes)),
            )
        )
    actual, metrics = stored.answer(
        lookups.lookup_prefix, [{"needle": prefix} for prefix in prefixes]
    )

    assert values(terms, "prefix", "term") == sorted(
        (prefixes[lookup_id], f"co{i}") for lookup_id, i in matches
    )
    assert (
        completion_metrics.joined == len(matches)
        and completion_metrics.scanned("course_id") == 0
    )
    assert values(actual, "lookup_id", "course_id") == sorted(matches)
    assert (
        set(metrics.outputs("Join")) == {len(matches)}
        and metrics.scanned("positions") == 0
    )


def test_proximity_lookup_uses_positions_only_from_fields_with_all_terms(stored):
    requests = [{"phrases": ["de", f"co{i}"]} for i in range(20)] + [
        {"phrases": ["de", "relleno", "co7"]}
    ] * 20
    actual, metrics = stored.answer(lookups.lookup_near, requests)
    assert values(actual, "lookup_id", "course_id") == [(i, i) for i in range(20)]
    assert max(metrics.outputs("Join") + metrics.outputs("Generate")) <= 100
    assert metrics.outputs("Generate", "positions") == []


def test_unranked_search_merges_only_first_k_ids_per_phrase(stored):
    search_batch = stored.searches(
        [(i, f"de, tema{i % 5}, co{i}", 3) for i in range(400)]
    )
    with spark_work(stored.spark) as metrics:
        actual = rows(
            search.search_unranked(
                stored.catalog.index, stored.catalog.courses, search_batch
            )
        )
    assert values(actual, "query_id", "course_id") == [
        (i, course_id) for i in range(400) for course_id in range(3)
    ]
    assert max(metrics.outputs("Join") + metrics.outputs("Generate")) <= 400 * (
        3 + 3 + 1
    )
    assert (
        metrics.scanned("dl")
        == metrics.scanned("positions")
        == metrics.scanned("n_docs")
        == 0
    )


def test_ranked_batch_with_many_terms_prunes_most_blocks(stored, monkeypatch):
    n_requests = MAX_PUSHDOWN_TERMS + 100
    n_blocks = len(stored.courses) // 128 + 1
    scored_block_counts = []
    search_batch = stored.searches(
        [(i, f"tema{i % 5}, relleno, co{i}", 2) for i in range(n_requests)]
    )
    unpruned = rows(
        search.search_batch(stored.catalog.index, stored.catalog.courses, search_batch)
    )

    def scores_in_spy(
        relevance,
        places,
        key,
        place="course_id",
        original_scores_in=Relevance.scores_in,
    ):
        scored_block_counts.append(places.count() if place == "block" else 0)
        return original_scores_in(relevance, places, key, place)

    monkeypatch.setattr(cores, "MIN_FAN_OUT", 0)
    monkeypatch.setattr(Relevance, "scores_in", scores_in_spy)
    with spark_work(stored.spark) as metrics:
        actual = rows(
            search.search_batch(
                stored.catalog.index, stored.catalog.courses, search_batch
            )
        )

    assert_same_rows(actual, unpruned)
    scores = Counter()
    for phrase in ("tema2", "relleno", "co7"):
        scores.update(stored.contributions(phrase))
    assert [
        row["score"]
        for row in sorted(actual, key=lambda row: row["rank"])
        if row["query_id"] == 7
    ] == (pytest.approx(sorted(scores.values())[:2]))
    assert 5 * 2 <= sum(scored_block_counts) < 5 * n_blocks / 4
    assert metrics.scanned("positions") == 0


def test_block_bounds_are_exact_and_remain_valid_after_deleting_top_courses(
    spark, tmp_path
):
    stored = StoredCatalog(spark, tmp_path, 700)
    phrases = ["tema0", "tema1", "tema2", "de relleno"]
    phrase_table = build_phrase_table(
        make_df(spark, "request int, phrase string", enumerate(phrases))
    )
    expected = [
        {
            "request": i,
            "block": block,
            "bound": min(scores[course_id] for course_id in ids),
        }
        for i, scores in enumerate(map(stored.contributions, phrases))
        for block, ids in plain.group_by(
            scores, lambda course_id: course_id // 128
        ).items()
    ]
    assert_same_rows(
        block_max.compute_block_bounds(
            Relevance.of(stored.catalog.index, phrase_table), "request"
        ),
        expected,
    )

    changes = [samples.delete(i, str(i)) for i in [*range(128), 300, 600]] + [
        samples.upsert(999, 450, "tema1 " * 9)
    ]
    with stored.store.transaction() as commit:
        catalog.apply_changes(commit, make_df(spark, "course_changes", changes))
    updated_catalog = Catalog.of(stored.store.snapshot())
    candidates = plain.group_by(
        rows(
            block_max.leading_scores(
                Relevance.of(updated_catalog.index, phrase_table), "request", 2
            )
        ),
        "request",
    )
    for i, phrase in enumerate(phrases):
        scores = {row["course_id"]: row["score"] for row in candidates[i]}
        assert len(scores) == len(candidates[i])
        for top_course in plain.rank_courses(rows(updated_catalog.courses), [phrase])[
            :2
        ]:
            assert scores[top_course["course_id"]] == pytest.approx(top_course["score"])


def test_texts_are_scanned_once_per_fragment_group(stored, monkeypatch):
    monkeypatch.setattr(substrings, "GROUP_BYTES", 20_000)
    fragments_df = make_df(
        stored.spark, "fragment string", [[f"O{i} d"] for i in range(2000)]
    )
    with spark_work(stored.spark) as metrics:
        matches_df = substrings.find_substring_matches(
            stored.catalog.courses, fragments_df, ["title", "description"]
        )
        assert values(matches_df, "course_id") == list(range(2000))
    assert metrics.scanned("title") == 3 * len(stored.courses)
    assert metrics.outputs("Generate") == metrics.outputs(
        "Join"
    ) == [] and "Exchange" not in explain_plan(matches_df)


@pytest.mark.parametrize("make_index", [scan_index, build_index])
def test_random_conjunctive_queries_match_brute_force(spark, make_index):
    rng = random.Random(2)
    words = ["a", "b", "c", "d", "e", "raro"]

    def make_text(n_words):
        return " ".join(rng.choices(words, [9, 5, 3, 2, 1, 0.3], k=n_words))

    def is_proximity_match(course, phrases, max_gap):
        hits_by_phrase = [plain.places(course, phrase) for phrase in phrases]
        return any(
            all(
                any(
                    field == anchor_field and start - max_gap <= anchor_end <= end
                    for field, start, end in hits
                )
                for hits in hits_by_phrase
            )
            for anchor_hits in hits_by_phrase
            for anchor_field, _, anchor_end in anchor_hits
        )

    courses = [
        samples.course(i, make_text(rng.randrange(6)), make_text(rng.randrange(25)))
        for i in range(-5, 60)
    ]
    requests = [
        {
            "lookup_id": i,
            "phrases": [make_text(rng.choice([1, 1, 2, 4])) for _ in range(1 + i % 4)],
            "max_gap": i % 3,
        }
        for i in range(150)
    ]
    index = make_index(make_df(spark, "courses", courses).coalesce(2))
    lookups_df = make_df(spark, "word_lookups", requests)
    pairs = [(lookup, course) for lookup in requests for course in courses]

    assert values(lookups.lookup_all(index, lookups_df), "lookup_id", "course_id") == [
        (lookup["lookup_id"], course["course_id"])
        for lookup, course in pairs
        if all(plain.places(course, phrase) for phrase in lookup["phrases"])
    ]
    assert values(lookups.lookup_near(index, lookups_df), "lookup_id", "course_id") == [
        (lookup["lookup_id"], course["course_id"])
        for lookup, course in pairs
        if is_proximity_match(course, lookup["phrases"], lookup["max_gap"])
    ]


def test_fragments_sharing_longest_literal_are_not_evaluated_on_every_text():
    matcher = substrings._FragmentMatcher(
        pa.array([f"Introducción a%n{i}." for i in range(2000)]), only_first=False
    )
    actual = [list(matcher.found_in(f"introducción al tema n{i}.")) for i in range(500)]
    cache_info = matcher.regex_of.cache_info()
    assert (
        actual == [[i] for i in range(500)]
        and cache_info.hits + cache_info.misses == 500
    )
