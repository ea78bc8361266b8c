import re
import zlib
from itertools import accumulate

import pytest

from aulario.llm import jobs, sharding
from aulario.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, edge_case_documents, random_text
from tests.plain import group_by
from tests.support import assert_same_rows, explain_plan, rows, values
from tests.work import spark_work


def shard_sizes(assignments):
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    shards = group_by(assignments, "shard").values()
    assert all(values(shard, "slot") == list(range(len(shard))) for shard in shards)
    return [sum(values(shard, "size")) for shard in shards]


def test_shards_are_balanced_and_colocate_small_groups(spark):
    docs = documents(
        spark, [random_text(i % 3000, 3 + i % 3000 % 50) for i in range(6000)]
    )
    sharded_df = assign_shards(docs, 5)
    assert not re.search("Python|Arrow|SinglePartition", explain_plan(sharded_df))
    assignments = rows(sharded_df)
    assert shard_sizes(assignments) == pytest.approx(
        [sum(values(assignments, "size")) / 5] * 5, rel=0.02
    )
    assert len(set(values(assignments, "text", "shard"))) == 3000
    assert_same_rows(assign_shards(docs.repartition(7), 5), assignments)


def test_shard_boundaries_approximate_reference_implementation(spark):
    docs = documents(spark, [random_text(i, 1 + i % 70) for i in range(8000)])
    hashed_docs = rows(docs.selectExpr("*", "xxhash64(0, text) AS text_hash"))
    sorted_docs = sorted(hashed_docs, key=lambda doc: doc["text_hash"])
    byte_offsets = [0, *accumulate(len(doc["text"]) + 1 for doc in sorted_docs)]

    assignments = values(assign_shards(docs, 7), "shard", "slot", "doc_id")

    assert [doc_id for *_, doc_id in assignments] == [
        doc["doc_id"] for doc in sorted_docs
    ]
    for (shard, *_), offset in zip(assignments, byte_offsets):
        assert -2 / 128 < 7 * offset / byte_offsets[-1] - shard < 1 + 2 / 128


def test_manifest_does_not_shuffle_text(spark, tmp_path):
    texts = [random_text(i, 3000) for i in range(400)]
    documents(spark, texts).repartition(8).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with spark_work(spark) as metrics:
        assert len(rows(jobs.shard_manifest(spark, str(tmp_path)))) == len(texts)
    assert metrics.shuffled_bytes < 0.02 * sum(map(len, texts))


@pytest.mark.parametrize(
    "doc_id", ["doc_id", "doc_id % 2 * doc_id"], ids=["copies", "repeated rows"]
)
def test_oversized_group_is_split_across_shards(spark, doc_id):
    docs = documents(
        spark, [random_text(i % 2 * i, 20) for i in range(6000)]
    ).selectExpr(f"{doc_id} AS doc_id", "text")
    assignments = rows(assign_shards(docs, 8))
    assert len(assignments) == 6000
    assert shard_sizes(assignments) == pytest.approx(
        [sum(values(assignments, "size")) / 8] * 8, rel=0.1
    )


def test_oversized_ranges_from_undersampling_are_subdivided(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", 1)
    keys_df = spark.range(20_000).selectExpr("xxhash64(id) AS key", "10L AS size")
    subdivided = sharding._build_balanced_ranges(keys_df, 200)
    monkeypatch.setattr(sharding, "MAX_SUBDIVISIONS", 0)
    sampled_once = sharding._build_balanced_ranges(keys_df, 200)
    assert (
        max(part.n_rows for part in subdivided)
        <= 250
        < max(part.n_rows for part in sampled_once)
    )
    assert sum(part.n_rows for part in subdivided) == 20_000


def test_manifest_lists_every_document(spark, data_dir, given):
    manifest = rows(jobs.shard_manifest(spark, data_dir))
    texts = {doc["doc_id"]: (doc["text"] or "").encode() for doc in given("documents")}
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert values(manifest, "doc_id", "size", "text_crc32") == expected
    assert max(shard_sizes(manifest)) < 1.15 * sum(values(manifest, "size")) / 8


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    write_shards(assign_shards(edge_case_documents(spark), 3), str(tmp_path / "shards"))
    written_rows = rows(spark.read.parquet(str(tmp_path / "shards")))
    assert sum(shard_sizes(written_rows)) == sum(
        len((row[1] or "").encode()) + 1 for row in EDGE_CASE_ROWS
    )
    assert values(written_rows, "key") == ["mine"] * len(EDGE_CASE_ROWS)


def test_empty_input(spark):
    assert rows(assign_shards(documents(spark, []), 8)) == []
