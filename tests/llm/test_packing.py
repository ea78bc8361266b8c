import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from aulario.llm import jobs, tokenizing
from aulario.llm.packing import (
    assemble_sequences,
    partition_by_differencing,
    assign_windows,
    pack_documents,
)
from aulario.llm.pieces import Encoder
from aulario.llm.tokenizing import read_tokenizer_definition
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    EDGE_CASE_FRAGMENTS,
    documents,
    load_reference_encoder,
    edge_case_documents,
    random_text,
    tokenizer_path,
)
from tests.plain import group_by
from tests.support import assert_same_rows, make_df, rows, values

TOKENIZER = "word_bpe_49k.json"


def decode_token_ids(row):
    return np.frombuffer(row["ids"], "<u4").tolist()


def sequence_lengths(chunks):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    lengths = []
    for sequence in group_by(chunks, "sequence_id").values():
        offsets, sizes = zip(*values(sequence, "offset", "length"))
        assert list(offsets) == np.cumsum([0, *sizes[:-1]]).tolist()
        lengths.append(sum(sizes))
    return lengths


def test_differencing_on_worked_examples():
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(partition_by_differencing(lengths, 2), lengths)) == [
        14,
        16,
    ]
    assert sorted(np.bincount(partition_by_differencing(lengths, 3), lengths)) == [
        8,
        11,
        11,
    ]
    assert [
        assign_windows(lengths, capacity).max() + 1 for capacity in (30, 16, 15, 8)
    ] == [1, 2, 3, 5]


@pytest.mark.parametrize("n_windows", [1, 2, 3, 7, 20])
def test_differencing_matches_reference_implementation(n_windows):
    for lengths in np.random.default_rng(n_windows).integers(1, 10**12, (30, 40)):
        partitions = [[0] * (n_windows - 1) + [length] for length in lengths.tolist()]
        while len(partitions) > 1:
            *partitions, second, first = sorted(
                partitions, key=lambda loads: loads[-1] - loads[0]
            )
            partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
        assert (
            sorted(np.bincount(partition_by_differencing(lengths, n_windows), lengths))
            == partitions[0]
        )


@settings(database=None, deadline=None)
@for_all(st.lists(st.integers(1, 50), min_size=1, max_size=60))
def test_no_window_overflows(lengths):
    loads = np.bincount(assign_windows(np.array(lengths), 50), lengths)
    assert 0 < loads.min() <= loads.max() <= 50


def test_realistic_document_lengths_pack_near_optimally():
    batches = (
        np.random.default_rng(3)
        .lognormal(6.4, 0.95, (10, 1024))
        .astype(np.int64)
        .clip(1, 4096)
    )
    n_windows = sum(assign_windows(lengths, 4096).max() + 1 for lengths in batches)
    assert batches.sum() > 0.988 * 4096 * n_windows


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    encoder = Encoder(read_tokenizer_definition(tokenizer_path(name)))
    encode = load_reference_encoder(name)
    assert encoder.cache

    @settings(max_examples=500, database=None, deadline=None)
    @for_all(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
                "".join
            ),
            min_size=1,
        )
    )
    def check(texts):
        batches = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            tokens.tolist()
            for ids, bounds in batches
            for tokens in np.split(ids, bounds[1:-1])
        ] == [*map(encode, texts)]

    check()


def test_manifest_covers_every_token_once_with_little_padding(spark, data_dir, given):
    encode = load_reference_encoder(TOKENIZER)
    expected = []
    for doc in given("documents"):
        ids = np.array([*encode(doc["text"]), 2], "<u4")
        expected += [
            (doc["doc_id"], start, zlib.crc32(ids[start : start + 4096]), len(ids))
            for start in range(0, len(ids), 4096)
        ]
    chunks = rows(jobs.packing_manifest(spark, data_dir))
    lengths = sequence_lengths(chunks)
    assert values(chunks, "doc_id", "start", "ids_crc32", "doc_tokens") == sorted(
        expected
    )
    assert max(lengths) <= 4096 < np.mean(lengths) / 0.97


def test_poorly_fitting_documents_are_split_to_reduce_padding(spark):
    docs = documents(spark, ["a b c d e f g " * 10] * 200)
    encode = load_reference_encoder(TOKENIZER)
    chunks = rows(
        pack_documents(docs, tokenizer_path(TOKENIZER), end_id=2, capacity=128).orderBy(
            "start"
        )
    )
    assert np.mean(sequence_lengths(chunks)) > 0.93 * 128
    for doc_chunks in group_by(chunks, "doc_id").values():
        assert [token for chunk in doc_chunks for token in decode_token_ids(chunk)] == [
            *encode("a b c d e f g " * 10),
            2,
        ]


def test_packing_is_independent_of_row_order(spark):
    docs = documents(spark, [random_text(i, i % 30) for i in range(300)])
    baseline_df, repartitioned_df = (
        pack_documents(df, tokenizer_path(TOKENIZER), 2, 64, 50)
        for df in (docs, docs.repartition(5))
    )
    assert_same_rows(baseline_df, repartitioned_df)


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    packed_df = pack_documents(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, "a b c")] * 1000),
        tokenizer_path(TOKENIZER),
        2,
        64,
        100,
    )
    assert (
        max(
            values(
                packed_df.groupBy(packed_df.sequence_id.bitwiseAND(-1 << 32)).count(),
                "count",
            )
        )
        < 200
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    packed_df = pack_documents(
        edge_case_documents(spark), tokenizer_path(TOKENIZER), end_id=2, capacity=128
    )
    chunks = rows(packed_df)
    encode = load_reference_encoder(TOKENIZER)
    sequences = {
        row["sequence_id"]: row
        for row in rows(assemble_sequences(packed_df, pad_id=70_000, capacity=128))
    }
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        doc_chunks = {
            chunk["start"]: chunk for chunk in chunks if chunk["doc_id"] == doc_id
        }
        assert [
            token
            for start in sorted(doc_chunks)
            for token in decode_token_ids(doc_chunks[start])
        ] == [*encode(text), 2]
    for chunk in chunks:
        assert decode_token_ids(sequences[chunk["sequence_id"]])[chunk["offset"] :][
            : chunk["length"]
        ] == decode_token_ids(chunk)
    assert all(
        decode_token_ids(row)[row["n_tokens"] :] == [70_000] * (128 - row["n_tokens"])
        for row in sequences.values()
    )
    assert sum(sequence_lengths(chunks)) == sum(
        len(encode(row[1])) + 1 for row in EDGE_CASE_ROWS
    )


def test_empty_input(spark):
    assert (
        rows(pack_documents(documents(spark, []), tokenizer_path(TOKENIZER), 2)) == []
    )
