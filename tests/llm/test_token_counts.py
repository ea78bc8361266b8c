import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from aulario.llm import jobs
from aulario.llm.token_counts import (
    PrefixTokenCounter,
    count_tokens,
    max_prefix_length,
    truncate,
)
from aulario.llm.tokenizing import WordCache, read_tokenizer_definition
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_FRAGMENTS,
    documents,
    load_reference_encoder,
    edge_case_documents,
    tokenizer_path,
)
from tests.support import explain_plan, rows, values

TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encode():
    return load_reference_encoder(TOKENIZER)


def prefix_token_counts(encode, text):
    return [len(encode(text[:end])) for end in range(len(text) + 1)]


def test_prefix_counts_match_reencoding_each_prefix(encode):
    delta_cache = WordCache(
        PrefixTokenCounter(read_tokenizer_definition(tokenizer_path(TOKENIZER))).steps
    )

    @settings(max_examples=1000, database=None, deadline=None)
    @for_all(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        )
    )
    def check(text):
        ((deltas, _),) = delta_cache(pa.array([text]))
        assert [0, *deltas.cumsum()] == prefix_token_counts(encode, text)

    check()


def test_truncates_to_token_budget_using_stored_prefix_counts(spark, encode):
    texts = [
        "unbelievable internationalization",
        "".join(EDGE_CASE_FRAGMENTS),
        " ".join(EDGE_CASE_FRAGMENTS),
        "",
        "a",
    ]
    counts_df = count_tokens(documents(spark, texts), tokenizer_path(TOKENIZER))
    assert "Exchange" not in explain_plan(counts_df)
    for row in rows(
        counts_df.withColumns(
            {"cut": truncate("text", 5), "none": max_prefix_length(-1)}
        )
    ):
        counts = prefix_token_counts(encode, row["text"])
        assert (row["prefix_tokens"], row["n_tokens"], row["none"]) == (
            counts,
            counts[-1],
            None,
        )
        assert (
            row["cut"]
            == row["text"][: max(end for end, count in enumerate(counts) if count <= 5)]
        )


def test_report_matches_reference_tokenizer(spark, data_dir, given, encode):
    expected = sorted(
        (
            doc["doc_id"],
            len((doc["text"] or "").encode()),
            n_tokens := len(encode(doc["text"])),
            n_tokens > 512,
        )
        for doc in given("documents")
    )
    assert (
        values(
            jobs.token_report(spark, data_dir),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )


def test_edge_case_rows(spark, encode):
    actual = rows(
        count_tokens(edge_case_documents(spark), tokenizer_path(TOKENIZER)).drop(
            "prefix_tokens"
        )
    )
    assert values(actual, "n_tokens", "carried") == sorted(
        (len(encode(row[1])), "mine") for row in EDGE_CASE_ROWS
    )


def test_empty_input(spark):
    assert rows(count_tokens(documents(spark, []), tokenizer_path(TOKENIZER))) == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), tokenizer_path("word_bpe_49k.json"))
