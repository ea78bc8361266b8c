"""Test jobs on the six sample courses against hand-computed rows or pure-Python reference implementations."""

import math
from collections import Counter

import pytest

from aulario.plans import lookups, maintenance, search, similarity, summaries
from tests import plain, samples
from tests.samples import COURSES, at, course, url
from tests.support import (
    assert_same_rows,
    append_input_files,
    select_columns,
    rows,
    values,
)

STOP_WORDS = {"de", "la", "para", "con"}
REQUESTS = {
    1: "python, digital",
    2: "IA, data",
    3: "básico",
    4: "pyton, de la",
    5: "Pyton, iaa, cocina",
    6: None,
}
TERM_COUNTS = plain.term_counts(COURSES, STOP_WORDS)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return append_input_files(
        tmp_path_factory.mktemp("samples"),
        courses=COURSES,
        terms=samples.TERMS,
        synonyms=[*samples.SYNONYMS, (7, 9, "suelto")],
        thesaurus_edits=[
            (1, "add", "IA", None),
            (2, "add", None, "x"),
            (2, "add", None, "x"),
        ],
        course_changes=[
            samples.delete(1, 1),
            samples.upsert(2, 2, "Python"),
            samples.upsert(3, None, None),
        ],
        search_requests=[
            (query_id, interests, 2, at(query_id))
            for query_id, interests in REQUESTS.items()
        ]
        * 2,
        stop_words=zip(STOP_WORDS),
        featured_courses=[(2, None), (2, "again"), (6, None), (99, None)],
        compare_requests=[
            (1, "ids", 2, 3),
            (2, "ids", 6, 6),
            (3, "ids", 1, 99),
            (4, "texts", None, None, "datos datos python", "de datos"),
            (5, "texts", None, None, " ", "de la"),
        ],
        word_lookups=[
            (1, "any", None, ["python", "vida artificial", None, "?"]),
            (2, "except", "inteligencia", ["python", "natural"]),
            (3, "fields", "artificial", None, ["TITLE", "price"]),
            (4, "fields", "virtual", None, None),
        ],
    )


def expand_request(query_id):
    return plain.expand_interests(REQUESTS[query_id], samples.TERMS, samples.SYNONYMS)


def matches(query_id, courses=COURSES):
    ranked = plain.rank_courses(
        courses, [phrase for _, phrase in expand_request(query_id)]
    )
    return [row | {"query_id": query_id} for row in ranked]


def results(courses=COURSES):
    return [row for query_id in REQUESTS for row in matches(query_id, courses)[:2]]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (lookups.lookup_any, [(1, 1), (1, 2), (1, 3)]),
        (lookups.lookup_except, [(2, 2)]),
        (lookups.lookup_in_fields, [(3, 3), (4, 3), (4, 4)]),
    ],
)
def test_lookups(spark, folder, job, expected):
    assert values(job(spark, folder), "lookup_id", "url") == [
        (lookup_id, url(course_id)) for lookup_id, course_id in expected
    ]


def test_constraint_violations(spark, folder):
    assert values(
        maintenance.constraint_violations(spark, folder),
        "table_name",
        "rule",
        "key_value",
        "n_rows",
    ) == [
        ("courses", "title_not_null", "3", 1),
        ("courses", "url_not_null", "3", 1),
        ("courses", "url_unique", url(2), 2),
        ("synonyms", "synonym_not_null", "1", 1),
        ("synonyms", "term_exists", "9", 1),
        ("terms", "term_not_null", "2", 1),
        ("terms", "term_unique", "IA", 2),
        ("thesaurus_edits", "primary_key", "2", 2),
    ]


def test_index_vocabulary(spark, folder):
    actual = {
        row.pop("term"): list(row.values())
        for row in rows(maintenance.index_vocabulary(spark, folder))
    }
    assert actual.keys() == {
        token
        for row in COURSES
        for field in plain.INDEXED_FIELDS
        for token in plain.tokens(row.get(field))
    }
    assert actual["datos"] == pytest.approx([1, 2, 1, math.log(5.5 / 1.5)])
    assert actual["inteligencia"] == pytest.approx([3, 4, 2, 1e-6])


def test_search_unranked(spark, folder):
    expected = [(1, 1), (1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (4, 6)]
    assert (
        values(search.search_unranked(spark, folder), "query_id", "score") == expected
    )


def test_search_explain(spark, folder):
    expected = [
        result
        | {
            "group_no": group_no,
            "phrase": phrase,
            "n_hits": len(hits),
            "hit_fields": sorted({hit[0] for hit in hits}),
        }
        | {
            "n_courses": len(scores := plain.contributions(COURSES, phrase)),
            "contribution": scores[result["course_id"]],
        }
        for result in results()
        for group_no, phrase in expand_request(result["query_id"])
        if (hits := plain.places(result, phrase))
    ]
    actual_df = search.search_explain(spark, folder)
    assert_same_rows(actual_df, select_columns(expected, *actual_df.columns))


def test_search_facets(spark, folder):
    assert values(
        search.search_facets(spark, folder),
        "query_id",
        "category",
        "n_courses",
        "n_total",
    ) == [
        *((1, "", 1, 4), (1, "Avanzado", 1, 4), (1, "Básico", 2, 4)),
        *(
            (2, "Avanzado", 1, 2),
            (2, "Básico", 1, 2),
            (3, "Básico", 3, 3),
            (4, "Básico", 1, 1),
        ),
    ]


def test_unmet_interests_and_spelling_suggestions(spark, folder):
    unmet = values(
        search.unmet_interests(spark, folder),
        "interest",
        "n_requests",
        "last_requested_at",
        "has_headword",
    )
    assert unmet == [
        ("cocina", 1, at(5), False),
        ("iaa", 1, at(5), False),
        ("pyton", 2, at(5), False),
    ]
    suggestions = values(
        search.suggest_spellings(spark, folder),
        "word",
        "n_requests",
        "rank",
        "suggestion",
        "n_courses",
    )
    assert suggestions == [("iaa", 1, 1, "ia", 1), ("pyton", 2, 1, "python", 2)]


def test_course_exposure(spark, folder):
    ranks_by_course = {
        i: [row["rank"] for row in results() if row["course_id"] == i]
        for i in range(1, 7)
    }
    expected = [
        (
            course_id,
            len(ranks),
            ranks.count(1),
            min(ranks, default=None),
            sum(ranks) / len(ranks) if ranks else None,
        )
        for course_id, ranks in ranks_by_course.items()
    ]
    actual_df = search.course_exposure(spark, folder)
    assert (
        values(actual_df, "course_id", "n_shown", "n_first", "best_rank", "mean_rank")
        == expected
    )


def test_search_rank_shift(spark, folder):
    before, after = (
        {(row["query_id"], row["url"]): row["rank"] for row in results(courses)}
        for courses in (COURSES, [course(2, "Python"), *COURSES[2:]])
    )
    rank_pairs = [
        (*key, before.get(key), after.get(key)) for key in sorted(before | after)
    ]
    actual = values(
        search.search_rank_shift(spark, folder),
        "query_id",
        "url",
        "rank_before",
        "rank_after",
    )
    assert actual == [row for row in rank_pairs if row[2] != row[3]]


def test_search_then_related(spark, folder):
    actual_df = search.search_then_related(spark, folder, interests="ia")
    expected = values(
        plain.find_related(TERM_COUNTS, 3, seeds=[3]),
        "rank",
        "related_id",
        "similarity",
    )
    assert values(actual_df, "related_rank", "related_id", "similarity") == [
        pytest.approx(row) for row in expected
    ]


def test_search_documents(spark, tmp_path):
    texts = [*(row["description"] for row in COURSES), "Campañas y redes"]
    passages = ["Redes y más redes, con Python", "?", None]
    input_dir = append_input_files(
        tmp_path, documents=enumerate(texts), benchmark=enumerate(passages)
    )
    ranked = plain.rank_courses(
        [course(i, text) for i, text in enumerate(texts)],
        ["redes", "y", "mas", "con", "python"],
    )
    expected = [
        {
            "item_id": 0,
            "rank": row["rank"],
            "doc_id": row["course_id"],
            "score": row["score"],
        }
        for row in ranked
    ]
    assert_same_rows(search.search_documents(spark, input_dir, top=3), expected[:3])


def test_synonym_gain(spark, folder):
    gains = values(
        search.synonym_gain(spark, folder), "term", "n_direct", "n_expanded", "n_gained"
    )
    assert gains == [("IA", 1, 1, 0), ("data", 0, 1, 1)]


def test_search_snippets(spark, tmp_path):
    filler = " ".join(f"x{i}" for i in range(30))
    courses = [
        course(
            1,
            "Datos",
            "¡Ciencia de DATOS, datos masivos y e\N{COMBINING ACUTE ACCENT}tica!",
        ),
        course(2, "Otro", f"datos datos datos {filler} datos y ética {filler}"),
        course(3, "Datos", "datos"),
        course(4, "¿?", "Sin más.", value_proposal=filler),
    ]
    requests = [(1, "datos, ciencia de datos, de datos, ética, etica"), (2, filler)]
    input_dir = append_input_files(
        tmp_path, courses=courses, terms=[], synonyms=[], search_requests=requests
    )
    assert values(
        search.search_snippets(spark, input_dir),
        "query_id",
        "url",
        "field",
        "start_pos",
        "snippet",
    ) == [
        (
            1,
            url(1),
            "description",
            0,
            "[Ciencia de DATOS], [datos] masivos y [e\N{COMBINING ACUTE ACCENT}tica]",
        ),
        (
            1,
            url(2),
            "description",
            16,
            f"{filler[filler.index('x13') :]} [datos] y [ética]",
        ),
        (1, url(3), "title", 0, "[Datos]"),
        (2, url(2), "title", 0, "Otro"),
        (2, url(4), "description", 0, "Sin más"),
    ]


def test_pair_tfidf(spark, folder):
    actual = values(
        similarity.pair_tfidf(spark, folder), "pair_id", "term", "weight_a", "weight_b"
    )
    assert actual == [
        (4, "datos", pytest.approx(0.818180), 1),
        (4, "python", pytest.approx(0.574962), 0),
    ]


def test_keywords_and_similarity_with_corpus_idf(spark, folder):
    doc_freq = Counter(term for terms in TERM_COUNTS.values() for term in terms)
    vectors = {}
    for course_id, terms in TERM_COUNTS.items():
        tfidf = {
            term: tf * (math.log(7 / (1 + doc_freq[term])) + 1)
            for term, tf in terms.items()
        }
        vectors[course_id] = Counter(
            {
                term: weight / math.hypot(*tfidf.values())
                for term, weight in sorted(tfidf.items())
            }
        )
    keywords = [
        {"course_id": course_id, "rank": rank, "term": term, "weight": weight}
        for course_id, vector in vectors.items()
        for rank, (term, weight) in enumerate(vector.most_common(2), 1)
    ]
    assert_same_rows(similarity.course_keywords(spark, folder, top=2), keywords)
    scores = values(
        similarity.similarity_corpus_idf(spark, folder),
        "pair_id",
        "pair_similarity",
        "corpus_similarity",
    )
    cosine = sum(weight * vectors[3][term] for term, weight in vectors[2].items())
    assert scores == [
        pytest.approx((1, plain.similarity(TERM_COUNTS[2], TERM_COUNTS[3]), cosine)),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_related_courses(spark, folder):
    assert_same_rows(
        similarity.related_courses(spark, folder),
        plain.find_related(TERM_COUNTS, 10, seeds=[2]),
    )


def test_url_variants(spark, tmp_path):
    urls = ["h/a?x=1", "h/a", "h/a#top", "h/A", "h/ab"]
    courses = [
        course(i, "Otro" if i == 2 else "Igual", url=course_url)
        for i, course_url in enumerate(urls)
    ]
    actual_df = summaries.url_variants(
        spark, append_input_files(tmp_path, courses=courses)
    )
    assert values(actual_df, "course_id", "first_id", "same_content") == [
        (1, 0, True),
        (2, 0, False),
    ]
