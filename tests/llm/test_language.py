import base64
import random
import re
import zlib
from collections import Counter
from string import ascii_lowercase

import pytest

from aulario.llm import jobs
from aulario.llm.language import (
    identify_language,
    filter_known_languages,
    fit_language_profiles,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    ideographs,
    edge_case_documents,
)
from tests.support import make_df, rows, values

TEXT_BY_LANGUAGE = {
    "de": "Der schnelle Fuchs springt über den faulen Hund, und die Katze schläft auf der Mauer.",
    "en": "The quick fox jumps over the lazy dog, and the cat is sleeping on the wall.",
    "es": "El zorro rápido salta sobre el perro perezoso, y el gato duerme en la pared.",
}


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [(0, text, lang) for lang, text in TEXT_BY_LANGUAGE.items()],
        ),
        100,
    )


def top_ngrams(text, size):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        counts.update(
            f" {word} "[i : i + n] for n in (1, 2, 3) for i in range(len(word) + 3 - n)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_distances_match_brute_force(spark, profiles):
    texts = [
        "the dog and the cat",
        "DIE KATZE... und der Hund!",
        "el gato y el perro",
        "q",
    ]
    ngrams_by_lang = {
        lang: top_ngrams(text, 100) for lang, text in TEXT_BY_LANGUAGE.items()
    }
    result = values(
        identify_language(documents(spark, texts), profiles, 20),
        "doc_id",
        "lang_pred",
        "score",
    )
    for (_, lang_pred, score), text in zip(result, texts, strict=True):
        doc_ngrams = top_ngrams(text, 20)
        distance, lang = min(
            (
                sum(
                    abs(ngrams.index(ngram) - rank) if ngram in ngrams else 100
                    for rank, ngram in enumerate(doc_ngrams)
                ),
                lang,
            )
            for lang, ngrams in ngrams_by_lang.items()
        )
        assert (lang_pred, score) == (
            lang,
            pytest.approx(1 - distance / 100 / len(doc_ngrams)),
        )
    assert [lang for _, lang, _ in result[:3]] == ["en", "de", "es"]


def test_scores_full_text_and_breaks_ties_by_first_language(spark, profiles):
    texts = [TEXT_BY_LANGUAGE["en"] * 1000 + TEXT_BY_LANGUAGE["es"] * 20_000, "漢字"]
    assert values(
        identify_language(documents(spark, texts), profiles), "doc_id", "lang_pred"
    ) == [(0, "es"), (1, "de")]


def test_drops_only_texts_in_unknown_languages(spark, profiles):
    docs = documents(spark, ["the cat", "Это не так", "12 34", None, "der Hund"])
    filtered_df = filter_known_languages(docs, profiles)
    assert (values(filtered_df, "doc_id"), filtered_df.columns) == (
        [0, 4],
        docs.columns,
    )


def test_drops_noise_and_unknown_languages_in_latin_script(spark, large_data_dir):
    # The noise and the Polish, Finnish and Indonesian sentences are synthetic test data.
    rng = random.Random(1)
    unknown = [
        base64.b64encode(rng.randbytes(600)).decode(),
        " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(200)),
        "Wczoraj wieczorem poszliśmy z przyjaciółmi do małej restauracji nad rzeką, gdzie długo rozmawialiśmy.",
        "Eilen illalla menimme ystävien kanssa pieneen ravintolaan joen rannalle, jossa keskustelimme pitkään.",
        "Kemarin malam kami pergi ke sebuah rumah makan kecil di tepi sungai dan berbicara lama tentang buku.",
    ]
    known = ["the", "der und die", "de la que", "les des", "All rights reserved."]
    corpus_profiles = fit_language_profiles(jobs.read_corpus(spark, large_data_dir))
    assert values(
        filter_known_languages(documents(spark, unknown + known), corpus_profiles),
        "text",
    ) == sorted(known)


def test_keeps_short_texts_in_scripts_with_large_character_sets(spark):
    chinese = [(i, ideographs(i, 30 + i % 30 * 10), "zh") for i in range(300)]
    others = [
        (300, TEXT_BY_LANGUAGE["en"], "en"),
        (301, ideographs(301, 50), None),
        (302, "Это совсем не так", "zh"),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, chinese + others)
    assert values(
        filter_known_languages(
            docs, fit_language_profiles(docs.filter("doc_id < 302"))
        ),
        "doc_id",
    ) == list(range(302))


def test_drops_all_texts_when_profiles_are_empty(spark):
    assert (
        rows(
            filter_known_languages(
                documents(spark, ["the cat"]),
                fit_language_profiles(documents(spark, [])),
            )
        )
        == []
    )


def test_held_out_accuracy(spark, data_dir, given):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in given("documents")
        if doc["lang"] and doc["text"]
    }
    result = rows(jobs.language_predictions(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in result
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in result
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    result = values(
        identify_language(docs, fit_language_profiles(docs)),
        "doc_id",
        "lang_pred",
        "guess",
    )
    assert [lang for _, lang, _ in result] == [
        "en",
        "und",
        "und",
        "und",
        "und",
        "en",
        "en",
        "en",
        "en",
        "en",
    ]
    assert {passthrough for _, _, passthrough in result} == {"mine"}


def test_empty_input_and_empty_profiles(spark, profiles):
    empty_df = documents(spark, [])
    assert rows(identify_language(empty_df, profiles)) == []
    result = identify_language(documents(spark, ["a"]), fit_language_profiles(empty_df))
    assert values(result, "lang_pred", "score") == [("und", 0)]
