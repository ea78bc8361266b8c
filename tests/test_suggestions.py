"""Test search suggestions: prefix autocomplete and spelling correction for out-of-vocabulary words."""

import random

from aulario.operators.spelling import suggest_spellings
from aulario.operators.type_ahead import complete
from aulario.plans import search
from tests import samples
from tests.support import append_input_files, make_df, values
from tests.work import spark_work


def test_autocomplete_handles_prefixes_of_any_length(spark, tmp_path):
    requests = [
        "Inteligencia artificial, inexistente",
        "inteligencia  artificial",
        "inteligencia artificial",
        "ÉTICA",
    ]
    requests += ["inteligencia, inteligencia emocional", "¿?", None]
    tables = {
        "courses": samples.COURSES,
        "terms": samples.TERMS,
        "synonyms": samples.SYNONYMS,
    }
    completions_df = search.complete_interests(
        spark,
        append_input_files(
            tmp_path, search_requests=list(enumerate(requests)) * 2, **tables
        ),
    )
    cases = {
        "In": ["inteligencia artificial", "inteligencia", "inteligencia emocional"],
        " inteligencia ": ["inteligencia artificial", "inteligencia emocional"],
        "inteligencia emoc": ["inteligencia emocional"],
        "etic": ["ética"],
        "eticas": [],
        "": [],
    }
    assert {
        prefix: [row.suggestion for row in complete(completions_df, prefix).collect()]
        for prefix in cases
    } == cases
    assert max(map(len, values(completions_df, "prefix"))) == len("inteligencia a")


def test_spelling_correction_of_very_long_word_uses_linear_space(spark):
    word = "".join(random.Random(1).choices("abcdefgh", k=100_000))
    vocabulary_df = make_df(
        spark,
        "term string, n_courses bigint",
        [(word, 1), (word[::-1], 2), ("datos", 3)],
    )
    requests_df = make_df(
        spark, "search_requests", [(1, f"{word[:500]}{word[501:]}x, datso")]
    )
    with spark_work(spark) as metrics:
        assert set(
            values(suggest_spellings(vocabulary_df, requests_df), "suggestion")
        ) == {word, "datos"}
    assert metrics.shuffled_bytes < 100 * len(word) and sum(
        metrics.outputs("Generate")
    ) < 4 * len(word)
