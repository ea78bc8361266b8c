import numpy as np
import pytest
from pyspark.sql.functions import col

from aulario.llm import jobs
from aulario.llm.fingerprints import (
    compare_with_next,
    compare_with_revision,
    fingerprint,
    fingerprint_documents,
    likeness,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    edge_case_documents,
    random_text,
    weighted_jaccard,
)
from tests.support import make_df, explain_plan, rows, values
from tests.work import spark_work


def test_collision_rate_approximates_weighted_jaccard(spark):
    base = random_text(1, 200)
    variants = [
        *(mutate_text(base, n, n) for n in (0, 10, 60, 150, 200)),
        f"{base} " * 2,
        f"{base} " * 40,
    ]
    pairs = [
        *((base, variant) for variant in variants),
        ("a " * 30 + "b", "a " + "b " * 30),
        ("a", "a a a"),
    ]
    pairs_df = make_df(
        spark,
        "no int, a string, b string",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    fingerprints_df = pairs_df.select(
        "no", fingerprint("a", 4096).alias("a"), fingerprint("b", 4096).alias("b")
    )
    result = values(
        fingerprints_df.withColumn("likeness", likeness("a", "b")), "no", "likeness"
    )
    assert np.array(result)[:, 1] == pytest.approx(
        [weighted_jaccard(a, b, 1) for a, b in pairs], abs=0.03
    )


def test_fingerprint_depends_only_on_document_words(spark):
    docs = documents(
        spark, ["One, two: THREE!", random_text(1, 300), "one two three", "one two"]
    )
    fingerprints_df = fingerprint_documents(docs)
    assert "Exchange" not in explain_plan(fingerprints_df)
    fingerprints = dict(values(fingerprints_df, "doc_id", "fingerprint"))
    assert fingerprints[0] == fingerprints[2] != fingerprints[3]
    assert values(
        fingerprint_documents(docs.filter(col("doc_id") == 1)), "fingerprint"
    ) == [fingerprints[1]]


def test_report_compares_adjacent_documents_without_shuffling_text(spark, tmp_path):
    texts = [mutate_text(random_text(i // 3, 2000), i % 3 * 400, i) for i in range(150)]
    documents(spark, texts).repartition(8).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with spark_work(spark) as metrics:
        result = values(
            jobs.fingerprint_report(spark, str(tmp_path)),
            "doc_id",
            "next_id",
            "near_next",
        )
    for i, (doc_id, next_id, near_next) in enumerate(result):
        assert (doc_id, next_id) == (i, (i + 1) % len(texts))
        assert near_next == pytest.approx(
            weighted_jaccard(texts[i], texts[next_id], 1), abs=0.16
        )
    assert len(result) == len(texts) and metrics.shuffled_bytes < 0.05 * sum(
        map(len, texts)
    )


def test_compare_with_next_pairs_edge_case_rows_cyclically(spark):
    result = rows(
        compare_with_revision(
            compare_with_next(edge_case_documents(spark)), "next_text"
        )
    )
    ids = [None, -7, 1, 2, 3, 4, 5, 5, 6, 1 << 62]
    assert set(values(result, "doc_id", "next_id")) == set(
        zip(ids, ids[1:] + ids[:1])
    ) and len(result) == len(ids)
    assert {
        (row["doc_id"], row["next_id"]) for row in result if row["near_next"] == 1
    } == {(1, 2), (5, 5), (5, 6)}
    assert all(row["near_next"] == row["near_revision"] for row in result)


def test_edge_case_rows(spark):
    result = values(
        fingerprint_documents(edge_case_documents(spark)), "doc_id", "fingerprint"
    )
    fingerprints = dict(result)
    assert len(result) == len(EDGE_CASE_ROWS)
    assert (fingerprints[1], fingerprints[5]) == (fingerprints[2], fingerprints[6])
    assert [len(value) for value in set(fingerprints.values())] == [256] * 7


def test_empty_input(spark):
    assert rows(fingerprint_documents(documents(spark, []))) == []
    assert rows(compare_with_next(documents(spark, []))) == []
