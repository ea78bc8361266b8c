"""Tests that searching for each course by its title gives exact ranks and scales linearly with catalog size."""

import random

import pytest

from aulario.operators import own_ranks
from aulario.operators.search_quality import find_by_own_title
from aulario.operators.thesaurus import Thesaurus
from aulario.plans import search, search_sql
from tests import samples
from tests.support import assert_same_rows, append_input_files, make_df, values
from tests.work import spark_work


def test_ranks_are_exact_across_shards_tiles_and_chunks(
    spark, sql, tmp_path, monkeypatch
):
    for name, size in {
        "SHARD_HITS": 150,
        "TILE_SEARCHES": 100,
        "CHUNK_CANDIDATES": 40,
        "MAX_LISTED_SHARDS": 4,
    }.items():
        monkeypatch.setattr(own_ranks, name, size)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(150)]

    def make_text(n_words):
        return " ".join(
            rng.choices(words, [1 / (i + 1) for i in range(150)], k=n_words)
        )

    texts = [
        (title := make_text(i % 4), f"{title * (i % 3 > 0)} {make_text(i % 9)}")
        for i in range(300)
    ]
    input_dir = append_input_files(
        tmp_path,
        courses=[
            samples.course(i, *pair)
            for i, pair in enumerate(texts + texts[7:8] * 25, -3)
        ],
        terms=[(1, "w1"), (2, "w9")],
        synonyms=[(1, 1, "w2"), (2, 1, "w0 w0"), (3, 2, "w140")],
        stop_words=[["w3"]],
    )
    assert_same_rows(
        search.evaluate_search(spark, input_dir),
        sql(search_sql.EVALUATE_SEARCH, input_dir),
    )


@pytest.mark.parametrize(("n_courses", "k"), [(300, -1), (1500, 20)])
def test_common_title_term_does_not_cause_join_explosion(spark, n_courses, k):
    courses_df = make_df(
        spark,
        "courses",
        [samples.course(i, f"datos n{i}", "datos") for i in range(n_courses)],
    )
    empty_thesaurus = Thesaurus(
        make_df(spark, "terms", []), make_df(spark, "synonyms", [])
    )
    with spark_work(spark) as metrics:
        ranks_df, _ = find_by_own_title(courses_df.coalesce(2), empty_thesaurus, (), k)
    expected = [(i, i + 1 if k < 0 or i < k else None) for i in range(n_courses)]
    assert values(ranks_df, "course_id", "rank") == expected
    assert metrics.joined < 30 * n_courses
