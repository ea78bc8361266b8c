"""Test that many distinct queries for common terms get exact rankings without materializing every match."""

import random

import pytest

from aulario.operators import cores, leaders
from aulario.operators.index import scan_index
from aulario.operators.ranking import Relevance
from aulario.operators.search import SearchBatch
from aulario.operators.thesaurus import Thesaurus
from tests.support import assert_same_rows, make_df, rows
from tests.work import spark_work

WORDS = [f"w{i}" for i in range(30)]


@pytest.mark.parametrize(
    "shard_hits", [leaders.SHARD_HITS, 900], ids=["one shard", "rounds of shards"]
)
def test_common_term_queries_match_unpruned_ranking_with_few_joined_rows(
    spark, monkeypatch, shard_hits
):
    rng = random.Random(5)
    # Duplicate titles have equal scores, so ties are broken by course ID.
    titles = [
        " ".join(rng.choices(WORDS, k=rng.randrange(1, 9))) for _ in range(400)
    ] * 4
    courses = [{"course_id": i, "title": title} for i, title in enumerate(titles)]
    courses += [
        {"course_id": None, "title": titles[0]},
        {"course_id": 7, "title": f"{titles[7]} raro"},
    ]
    requests = [
        {
            "query_id": i,
            "interests": ",".join(rng.choices(WORDS, k=3) + ["raro"] * (i < 9)),
            "top_k": 1 + i % 6,
        }
        for i in range(300)
    ]
    thesaurus = Thesaurus(make_df(spark, "terms", []), make_df(spark, "synonyms", []))
    search_batch = SearchBatch.of(
        make_df(spark, "search_requests", requests), thesaurus
    )
    relevance = Relevance.of(
        scan_index(make_df(spark, "courses", courses)), search_batch.asked
    )
    expected = rows(search_batch.ranked(relevance))

    monkeypatch.setattr(cores, "MIN_FAN_OUT", 0)
    monkeypatch.setattr(cores, "COMMON_PHRASE_COURSES", 20)
    monkeypatch.setattr(leaders, "SHARD_HITS", shard_hits)
    with spark_work(spark) as metrics:
        actual = rows(search_batch.ranked(relevance))

    assert_same_rows(actual, expected)
    assert metrics.joined < relevance.fan_out / 8
