"""Tests that repairing a large index sorts new postings only within their range partitions."""

from aulario import Catalog, Store, catalog
from aulario.operators.index import build_index
from aulario.sources import store as storage
from tests import samples
from tests.support import assert_same_rows, make_df


def test_repaired_postings_are_sorted_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "FILE_BYTES", 40_000)
    original_df, updated_df = (
        make_df(
            spark,
            "courses",
            [samples.course(i, f"curso {word} w{i}") for i in range(1200)],
        )
        for word in ("viejo", "nuevo")
    )
    store, sort_calls = Store(spark, tmp_path), []
    catalog.create(store, original_df)

    def sort_spy(df, *sort_cols, sort=type(updated_df).sortWithinPartitions):
        sort_calls.append(sort_cols)
        return sort(df, *sort_cols)

    monkeypatch.setattr(type(updated_df), "sortWithinPartitions", sort_spy)
    with store.transaction() as commit:
        commit.replace(catalog.COURSES, updated_df)
        catalog.reindex_courses(commit, updated_df)

    assert_same_rows(
        Catalog.of(store.snapshot()).index.postings, build_index(updated_df).postings
    )
    assert sort_calls.count(catalog.POSTINGS.sort_by) == 1
