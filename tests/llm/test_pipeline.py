from collections import Counter

import corpus_pipeline
from aulario.sources.tables import write_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, rows, values


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (100 + i, random_text(i + 1, 600), "en", "a" if i < 40 else "b")
        for i in range(50)
    ]
    dirty_rows = [
        (200, clean_rows[0][1], "en", "b"),
        (201, mutate_text(clean_rows[1][1], 3, 0), None, "a"),
        (202, "Это так", None, "a"),
    ]
    docs = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*EDGE_CASE_ROWS, *clean_rows, *dirty_rows])
    )
    columns, stage_id_counts = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, ""), None, name)
        assert docs.columns == columns or name == "packing"
        stage_id_counts.append(
            Counter(
                values(
                    docs.filter("start = 0") if name == "packing" else docs, "doc_id"
                )
            )
        )
    language_filtered, deduplicated, mixed, packed = stage_id_counts

    assert language_filtered.keys() >= {5, 6, 1 << 62, None, 200, 201, *range(100, 150)}
    assert not language_filtered.keys() & {1, 2, 3, 4, 202}
    assert language_filtered - deduplicated == Counter([5, 6, 200, 201])
    assert mixed.keys() <= deduplicated.keys()
    assert all(mixed[doc_id] > 1 for doc_id in range(140, 150))
    assert packed == mixed


def test_language_filter_without_labels_keeps_all_texts_with_a_letter(spark):
    assert values(
        corpus_pipeline.filter_languages(spark, documents(spark, ["a", "1", None]), ""),
        "doc_id",
    ) == [0]


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
