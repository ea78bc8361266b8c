import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from aulario.llm import divergence, jobs, jobs_sql
from aulario.llm.divergence import Smoothing, compute_source_divergences
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, edge_case_documents
from tests.support import assert_same_rows, make_df, rows


def reference_divergence(docs, min_docs, top_terms):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    result = []
    for _, text, lang, source in docs:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, sources in counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_docs]
        p = {}
        for source, term_counts in {
            **sources,
            None: sum(sources.values(), Counter()),
        }.items():
            total = sum(term_counts[term] + 5 for term in vocab)
            p[source] = {
                term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocab
            }
        for source, term_counts in sources.items():
            pairs = {
                other: sum(abs(p[source][t] - p[other][t]) for t in vocab)
                for other in sources
                if other != source
            }
            terms = {
                t: p[source][t] - p[None][t]
                for t in vocab
                if term_counts[t] and p[source][t] > p[None][t]
            }
            for part, items, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(items, key=lambda item: (-items[item], item.encode()))[
                    :limit
                ]
                result += [
                    {
                        "lang": lang,
                        "source": source,
                        "part": part,
                        "item": item,
                        "value": items[item],
                        "rank": rank,
                    }
                    for rank, item in enumerate(ranked, 1)
                ]
    return result


def make_skewed_corpus(n_docs, n_sources):
    rng = random.Random(1)
    words = [
        "The",
        "the",
        "É",
        "é",
        "漢",
        "🙂",
        "\uffff",
        *("".join(rng.choices("abcD", k=4)) for _ in range(150)),
    ]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [rng.choices(words, weights, k=rng.randrange(30)) for _ in range(n_docs)]
    return [
        (
            doc_id,
            "".join(word + rng.choice(" \n1_-@[`{") for word in text),
            rng.choice(["en", "en", "es", None]),
            rng.choice(
                ["hot", f"s{rng.randrange(n_sources)}", f"é{rng.randrange(n_sources)}"]
            ),
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("n_sources", [2, 20])
def test_divergences_match_brute_force(spark, n_sources):
    docs = make_skewed_corpus(600, n_sources) + [
        (-1, "", "en", "silent"),
        (-2, "a", "rare", "a"),
        (-3, None, "rare", "b"),
    ]
    assert_same_rows(
        compute_source_divergences(make_df(spark, DOCUMENTS_SCHEMA, docs), 4, 7),
        reference_divergence(docs, 4, 7),
    )


def test_spilling_and_tiling_do_not_change_results(spark, as_if_large, monkeypatch):
    limits = {
        "SPILL_ENTRIES": 50,
        "TILE_ENTRIES": 40,
        "TILE_ENTRIES_PER_SOURCE": 1,
        "_MATRIX_CELLS": 20,
    }
    for name, value in limits.items():
        monkeypatch.setattr(divergence, name, value)
    docs = make_skewed_corpus(5000, 3)
    assert_same_rows(
        compute_source_divergences(
            make_df(spark, DOCUMENTS_SCHEMA, docs).coalesce(2), 30, 5
        ),
        reference_divergence(docs, 30, 5),
    )


@pytest.mark.parametrize(("spill_entries", "n_stripes"), [(1000, 1), (1, 5)])
def test_frequent_term_is_emitted_once_per_spill(spill_entries, n_stripes):
    batch = pa.record_batch(
        {
            "lang": ["en"] * 900,
            "source": ["a", "b", "b"] * 300,
            "text": ["the The cat"] * 900,
        }
    )
    spilled = pa.Table.from_batches(
        divergence._aggregate_partition(iter([batch] * 5), spill_entries)
    ).to_pylist()
    stripes = [stripe for stripe in spilled if stripe["term"] == "the"]
    assert (
        len(stripes) == n_stripes
        and sum(stripe["n_docs"] for stripe in stripes) == 4500
    )
    assert dict(zip(stripes[0]["sources"], stripes[0]["counts"])) == {
        "a": 3000 / n_stripes,
        "b": 6000 / n_stripes,
    }


def test_smoothed_probabilities_are_exact_for_large_counts():
    counts = [0, 7, 3 * 10**12 + 1]
    total = 9 * 10**13 + 7
    expected = [1 + 10**9 * (count + 5) // (total + 5 * 1000) for count in counts]
    assert Smoothing()(np.array(counts), np.int64(total), 1000).tolist() == expected
    assert Smoothing()(np.array(counts), np.full(3, total), 1000).tolist() == expected


def test_job_matches_reference_sql(spark, data_dir, corpus_sql):
    assert_same_rows(
        jobs.divergence_report(spark, data_dir),
        corpus_sql(jobs_sql.SOURCE_DIVERGENCES_SQL, data_dir),
    )


def test_edge_case_rows(spark):
    docs = edge_case_documents(spark).selectExpr(
        "*", "1 AS term", "2 AS rank", "3 AS value"
    )
    assert_same_rows(
        compute_source_divergences(docs, min_docs=1),
        reference_divergence(EDGE_CASE_ROWS, 1, 50),
    )


def test_empty_input(spark):
    assert rows(compute_source_divergences(make_df(spark, DOCUMENTS_SCHEMA, []))) == []
