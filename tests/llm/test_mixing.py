import math
import re
from collections import Counter

import pytest
import xxhash

from aulario.llm.mixing import choose_exponent, mix_sources
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
)
from tests.plain import group_by
from tests.support import make_df, explain_plan, rows, values

SOURCES = ["hot"] * 1500 + ["middle"] * 300 + [None] * 150 + ["rare"] * 50
CORPUS = [
    (i, random_text(i, 4 + i % 11), "en", source) for i, source in enumerate(SOURCES)
]


def weights(sizes, exponent):
    return [size**exponent / sum(other**exponent for other in sizes) for size in sizes]


def entropy(probabilities):
    return -sum(p * math.log(p) for p in probabilities)


def test_exponent_meets_target_entropy():
    sizes = [9000, 500, 500, 100]
    exponent = choose_exponent(
        Counter(sizes), evenness=0.5, max_epochs=1000, budget=sum(sizes)
    )
    assert entropy(weights(sizes, exponent)) == pytest.approx(
        (entropy(weights(sizes, 1)) + math.log(4)) / 2
    )


def test_max_epochs_takes_precedence_over_evenness():
    exponent = choose_exponent(
        {9900: 1, 100: 1}, evenness=1, max_epochs=4, budget=10_000
    )
    assert weights([9900, 100], exponent)[1] * 10_000 == pytest.approx(400)
    with pytest.raises(ValueError, match="within 4 epochs"):
        choose_exponent({100: 1}, evenness=1, max_epochs=4, budget=401)


def test_each_source_reaches_its_weight_with_full_and_partial_epochs(
    spark, as_if_large
):
    docs = make_df(spark, DOCUMENTS_SCHEMA, CORPUS)
    input_tokens = Counter()
    sampled_tokens = Counter()
    mixed_df = mix_sources(docs, max_epochs=8, budget=15_000, block_tokens=200)
    assert not re.search("Python|Arrow", explain_plan(mixed_df))
    samples = rows(mixed_df)
    for _, text, _, source in CORPUS:
        input_tokens[source] += len(text.split()) + 1
    for sample in samples:
        sampled_tokens[sample["source"]] += sample["n_tokens"]
    n_samples = Counter(sample["doc_id"] for sample in samples)

    for source, weight in zip(
        input_tokens, weights(input_tokens.values(), samples[0]["exponent"])
    ):
        epochs = weight * 15_000 / input_tokens[source]
        assert sampled_tokens[source] == pytest.approx(weight * 15_000, abs=8)
        assert {
            n_samples[i] for i, doc_source in enumerate(SOURCES) if doc_source == source
        } == {int(epochs), int(epochs) + 1}
    assert len(set(values(samples, "doc_id", "epoch"))) == len(samples)
    first_half = sorted(samples, key=lambda sample: sample["position"])[
        : len(samples) // 2
    ]
    first_half_hot_tokens = sum(
        sample["n_tokens"] for sample in first_half if sample["source"] == "hot"
    )
    assert first_half_hot_tokens == pytest.approx(sampled_tokens["hot"] / 2, rel=0.3)


def reference_xxhash64(*parts):
    """Compute Spark's ``xxhash64`` of strings and integers. Pass integers as ``(value, n_bytes)``."""
    state = 42
    for part in parts:
        if part is not None:
            data = (
                part.encode()
                if isinstance(part, str)
                else part[0].to_bytes(part[1], "little", signed=True)
            )
            state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def test_sampling_matches_reference_implementation(spark):
    samples = rows(
        mix_sources(
            make_df(spark, DOCUMENTS_SCHEMA, CORPUS),
            max_epochs=8,
            budget=15_000,
            block_tokens=200,
            seed=5,
        )
    )
    docs_by_source, expected = group_by(CORPUS, 3), []
    totals = [
        sum(len(text.split()) + 1 for _, text, *_ in docs)
        for docs in docs_by_source.values()
    ]
    for (source, docs), total, weight in zip(
        docs_by_source.items(), totals, weights(totals, samples[0]["exponent"])
    ):
        hashed_docs = [
            (
                reference_xxhash64((5, 4), (doc_id, 8), text),
                doc_id,
                len(text.split()) + 1,
            )
            for doc_id, text, *_ in docs
        ]
        remaining_tokens, n_blocks = round(weight * 15_000), math.ceil(total / 200)
        for epoch in range(9):
            block_sort_keys = [
                reference_xxhash64(
                    (5, 4), (reference_xxhash64(source), 8), (epoch, 4), (i, 8)
                )
                for i in range(n_blocks)
            ]
            for _, doc_id, n_tokens in sorted(
                hashed_docs,
                key=lambda doc: (block_sort_keys[doc[0] % n_blocks], doc[0]),
            ):
                expected += [(doc_id, epoch)] * (n_tokens / 2 <= remaining_tokens)
                remaining_tokens -= n_tokens
    assert values(samples, "doc_id", "epoch") == sorted(expected)


def test_sampling_depends_on_seed_but_not_row_order(spark):
    def sample_docs(data, seed):
        return values(
            mix_sources(make_df(spark, DOCUMENTS_SCHEMA, data), seed=seed),
            "doc_id",
            "epoch",
        )

    assert (
        sample_docs(CORPUS[::-1], 1) == sample_docs(CORPUS, 1) != sample_docs(CORPUS, 2)
    )


def test_zero_evenness_samples_all_edge_case_rows(spark):
    samples = rows(mix_sources(edge_case_documents(spark), evenness=0))
    assert Counter(sample["doc_id"] for sample in samples) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert values(samples, "n_tokens")[:4] == [1, 1, 1, 3]
    assert {(sample["epoch"], sample["lot"]) for sample in samples} == {(0, "mine")}


def test_empty_input(spark):
    assert rows(mix_sources(documents(spark, []))) == []
