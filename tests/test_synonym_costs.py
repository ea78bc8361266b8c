"""Test that synonym suggestion avoids shuffling (interest, word) pairs."""

from aulario.learning import synonyms
from aulario.operators import partitioning
from aulario.operators.thesaurus import Thesaurus
from tests.support import assert_same_rows, make_df, rows
from tests.work import spark_work


def test_profiles_over_broadcast_threshold_give_same_suggestions_with_bounded_shuffle(
    spark, monkeypatch
):
    n_words, n_interests = 1500, 200
    contexts_expr = (
        "array('de', 'la', 'a' || id div 3, 'b' || id % 700, 'c' || id % 501)"
    )
    profiles_df = spark.range(0, n_words, 1, 2).selectExpr(
        "'w' || id AS word", f"explode({contexts_expr}) AS context"
    )
    profiles_df = profiles_df.selectExpr(
        "*", "1 + pmod(hash(word, context), 997) / 997D AS weight"
    )
    interests_df = spark.range(n_interests).selectExpr("'w' || id AS interest")
    empty_thesaurus = Thesaurus(
        make_df(spark, "terms", []), make_df(spark, "synonyms", [])
    )
    expected = rows(
        synonyms.suggest_synonyms(profiles_df, interests_df, empty_thesaurus, ())
    )

    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", 30_000)
    monkeypatch.setattr(synonyms, "SHARED_BYTES", 30_000, raising=False)
    with spark_work(spark) as metrics:
        actual = rows(
            synonyms.suggest_synonyms(profiles_df, interests_df, empty_thesaurus, ())
        )

    assert len(actual) == 5 * n_interests
    assert_same_rows(actual, expected)
    assert metrics.shuffled_bytes < 4 * n_words * n_interests
