"""Tests for lookup operators on hand-written rows, cross-checked against SQLite full-text search."""

import random
import sqlite3

import pytest

from aulario.functions.conditions import parse_condition
from aulario.functions.text import token_count, tokens
from aulario.operators import expressions, lookups, ranking, substrings
from aulario.operators.index import build_index, scan_index
from aulario.plans import lookups as jobs
from aulario.sources.schemas import INDEXED_FIELDS
from tests import samples
from tests.plain import group_by
from tests.support import assert_same_rows, make_df, rows, values

WORDS = ["a", "ab", "abc", "abcd", "b", "ba", "c", "de"]


def make_fts_matcher(courses):
    connection = sqlite3.connect(":memory:")
    connection.execute(
        f"CREATE VIRTUAL TABLE texts USING fts5({', '.join(INDEXED_FIELDS)})"
    )
    connection.executemany(
        f"INSERT INTO texts(rowid, {', '.join(INDEXED_FIELDS)}) VALUES (?, ?, ?, ?, ?, ?)",
        [[course["course_id"], *map(course.get, INDEXED_FIELDS)] for course in courses],
    )

    def match(condition):
        try:
            return dict(
                connection.execute(
                    "SELECT rowid, bm25(texts) FROM texts(?)", [condition or ""]
                )
            )
        except sqlite3.OperationalError:
            return {}

    return match


def ids_per_lookup(
    spark, operator, queries, courses=samples.COURSES, make_index=scan_index
):
    index = make_index(make_df(spark, "courses", courses))
    lookups_df = make_df(
        spark,
        "word_lookups",
        [{"lookup_id": i} | lookup for i, lookup in enumerate(queries)],
    )
    matches_by_lookup = group_by(rows(operator(index, lookups_df)), "lookup_id")
    return [values(matches_by_lookup[i], "course_id") for i in range(len(queries))]


@pytest.fixture(scope="module")
def jumbled():
    rng = random.Random(3)
    texts = iter(lambda: " ".join(rng.choices(WORDS, k=rng.randrange(14))), None)
    return [
        samples.course(i, next(texts), next(texts), tutoria=next(texts))
        for i in range(1, 121)
    ]


def test_tokens(spark):
    cases = {
        "Año DISEÑO e\N{COMBINING ACUTE ACCENT}tica": ["ano", "diseno", "etica"],
        "big_data c++ 4.0 1º": ["big", "data", "c", "4", "0", "1º"],
        "Maßstab SØR ﬁn Ｄa Μάθηση й 数据": [
            "maßstab",
            "sør",
            "ﬁn",
            "ｄa",
            "μάθηση",
            "й",
            "数据",
        ],
        "İz\N{NO-BREAK SPACE}\ue000x🎓y \N{COMBINING ACUTE ACCENT}z": [
            "iz",
            "\ue000x",
            "y",
            "z",
        ],
        " ¿? ": [],
    }
    tokens_df = make_df(spark, "text string", [[text] for text in cases]).select(
        "text", tokens("text"), token_count("text")
    )
    assert {text: (words, n) for text, words, n in tokens_df.collect()} == {
        t: (w, len(w)) for t, w in cases.items()
    }


@pytest.mark.parametrize(
    ("operator", "cases"),
    [
        (
            lookups.lookup_word,
            {
                "marketing": [4],
                "ETICA": [2],
                "artificial\xa0python": [3],
                "?": [],
                None: [],
            },
        ),
        (
            lookups.lookup_phrase,
            {
                "inteligencia, artificial": [3],
                "modelos de inteligencia artificial con": [3],
                "": [],
            },
        ),
        (
            lookups.lookup_prefix,
            {
                "mark": [4],
                "inteligencia e": [2],
                "intel artificial": [],
                "l": [6],
                "*": [],
            },
        ),
        (lookups.lookup_initial, {"artificial": [5], "de la": [6], "la": []}),
    ],
)
def test_lookups_return_matching_course_ids(spark, operator, cases):
    assert ids_per_lookup(
        spark, operator, [{"needle": needle} for needle in cases]
    ) == list(cases.values())


def test_proximity_lookup_counts_tokens_between_phrases(spark):
    phrases = ["artificial", None, "inteligencia", "?"]
    queries = [
        {"phrases": phrases, "max_gap": gap} for gap in (-1, 2, 3, None, 2**31 - 1)
    ]
    assert ids_per_lookup(spark, lookups.lookup_near, queries) == [
        [],
        [3],
        [2, 3],
        [2, 3],
        [2, 3],
    ]


@pytest.mark.parametrize("make_index", [scan_index, build_index])
def test_random_conditions_match_sqlite(spark, jumbled, make_index):
    rng = random.Random(4)

    def make_phrase():
        words = " ".join(rng.choices(WORDS, k=rng.choice([1, 1, 1, 2, 2, 3, 4, 5])))
        return f'"{words}"' + rng.choice(["", "", "*"])

    def make_operand():
        near = f"NEAR({' '.join(make_phrase() for _ in range(rng.randint(1, 3)))}{rng.choice(['', ', 0', ', 2'])})"
        return rng.choice(["", "", "title: ", "TUTORIA:"]) + rng.choice(
            [make_phrase(), f"^{make_phrase()}", near, "ab"]
        )

    def make_condition(depth):
        if depth == 0:
            return " ".join(make_operand() for _ in range(rng.choice([1, 1, 2])))
        left, right = (
            rng.choice(["({})", "{}"]).format(make_condition(depth - 1)) for _ in "lr"
        )
        return f"{left} {rng.choice(['AND', 'OR', 'NOT'])} {right}"

    conditions = [make_condition(rng.randrange(3)) for _ in range(400)]
    actual = ids_per_lookup(
        spark,
        lambda index, df: expressions.lookup_expression(
            index, expressions.parse_conditions(df)
        ),
        [{"needle": text} for text in conditions],
        jumbled,
        make_index,
    )
    match = make_fts_matcher(jumbled)
    assert dict(zip(conditions, actual)) == {
        text: sorted(match(text)) for text in conditions
    }


@pytest.mark.parametrize(
    "text",
    [None, " ", "c++", "NOT a", "a AND", "a OR OR b", '"open', "price:a"]
    + ["(a", "a)", "()", "(a) b", "a (b)", "NEAR(a b"],
)
def test_malformed_conditions_return_parse_error(text):
    assert parse_condition(text, INDEXED_FIELDS).keys() == {"problem"}


def test_expression_job_matches_sqlite_and_reports_malformed_conditions(
    spark, data_dir, given, tmp_path
):
    match = make_fts_matcher(given("courses"))
    courses = {course["course_id"]: course for course in given("courses")}
    expected = [
        {
            "lookup_id": lookup["lookup_id"],
            "url": courses[course_id]["url"],
            "title": courses[course_id]["title"],
        }
        for lookup in given("word_lookups")
        if lookup["kind"] == "expression"
        for course_id in match(lookup["needle"])
    ]
    assert_same_rows(
        jobs.lookup_expression(spark, data_dir, output=f"{tmp_path}/report"), expected
    )
    assert {"c++", "NOT datos"} <= set(
        values(spark.read.parquet(f"{tmp_path}/report"), "needle")
    )


def test_column_filters_and_concatenated_phrases_match_sqlite(spark, jumbled):
    conditions = [
        *(
            '{title "TUTORIA" title}: abcd',
            "-title:abcd",
            "- { title description } : ^ab",
            "title:(a AND ba) NOT c",
        ),
        *(
            "{title tutoria}:(-title:(abc OR de) AND b)",
            "title:(description:a) OR abcd + c",
            "a* + b* + c",
        ),
        *(
            '^ab* + "a b" + c* + de',
            "tutoria:NEAR(a + b* c, 2)",
            'abc + "?" + d*',
            '"a b c de"* + a*',
        ),
        *(
            "{}:a",
            "{title price}:a",
            "title:title:a",
            "a + ^b",
            "a +",
            "-a",
            "NEAR(title:a b)",
            "title:(a) b",
        ),
    ]
    actual = ids_per_lookup(
        spark,
        lambda index, df: expressions.lookup_expression(
            index, expressions.parse_conditions(df, extended=True)
        ),
        [{"needle": text} for text in conditions],
        jumbled,
        build_index,
    )
    match = make_fts_matcher(jumbled)
    assert dict(zip(conditions, actual)) == {
        text: sorted(match(text)) for text in conditions
    }


def test_column_expression_job_matches_sqlite(spark, data_dir, given):
    match = make_fts_matcher(given("courses"))
    courses = {course["course_id"]: course for course in given("courses")}
    expected = [
        {
            "lookup_id": lookup["lookup_id"],
            "url": courses[course_id]["url"],
            "title": courses[course_id]["title"],
        }
        for lookup in given("column_lookups")
        for course_id in match(lookup["needle"])
    ]
    assert_same_rows(jobs.lookup_expression_columns(spark, data_dir), expected)


def test_bm25_scores_match_sqlite(spark, jumbled):
    phrase_lists = [["a"], ["de de", "c"], ["ab", "ab", "b c a"], ["abcd b", "missing"]]
    lookups_df = make_df(
        spark, "lookup_id bigint, phrases array<string>", enumerate(phrase_lists)
    )
    match = make_fts_matcher(jumbled)
    expected = [
        {"lookup_id": i, "course_id": course_id, "score": score}
        for i, phrases in enumerate(phrase_lists)
        for course_id, score in match(
            " OR ".join(f'"{phrase}"' for phrase in phrases)
        ).items()
    ]
    assert_same_rows(
        ranking.bm25_scores(scan_index(make_df(spark, "courses", jumbled)), lookups_df),
        expected,
    )


@pytest.mark.parametrize(
    "n_fragments",
    [0, 4, 40, 400],
    ids=["none", "only wildcards", "one group", "several groups"],
)
def test_substring_lookup_matches_sqlite_like(spark, monkeypatch, n_fragments):
    monkeypatch.setattr(substrings, "GROUP_BYTES", 3000)
    rng = random.Random(5)
    alphabet = "aaabbAB ÉéE%_\\.(*\n🎓"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(80)]
    fragments = [
        "",
        "%",
        None,
        "_" * 30,
        *(text[3 : 3 + rng.randrange(14)].upper() for text in texts[:10]),
    ]
    fragments += [
        rng.choice(texts)[rng.randrange(9) :][: rng.randrange(14)]
        for _ in range(n_fragments)
    ]
    fragments = fragments[:n_fragments]
    courses_df = make_df(
        spark,
        "courses",
        [samples.course(i, text, tutoria=text) for i, text in enumerate(texts)],
    )

    matches_df = substrings.lookup_substring(
        courses_df,
        make_df(spark, "lookup_id bigint, needle string", enumerate(fragments)),
    )

    connection = sqlite3.connect(":memory:")
    assert values(matches_df, "lookup_id", "course_id") == [
        (lookup_id, course_id)
        for lookup_id, fragment in enumerate(fragments)
        for course_id, text in enumerate(texts)
        if connection.execute(
            "SELECT ? LIKE '%' || ? || '%'", [text, fragment]
        ).fetchone()[0]
    ]
