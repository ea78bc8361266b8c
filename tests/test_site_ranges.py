"""Batches with too many URLs for key pushdown scan only their sites' ranges instead of the whole store."""

import pytest

from aulario import Catalog, Store, catalog
from aulario.operators import partitioning
from aulario.operators.changes import ChangeBatch
from aulario.operators.partitioning import SizedFrame
from aulario.sources import store as storage
from tests.support import make_df, values
from tests.work import spark_work

COURSES_PER_SITE = 1000
# Target file size and the approximate maximum number of courses per file at that size.
FILE_BYTES, FILE_COURSES = 30_000, 1800


def address(course_id):
    return f"https://sitio{(course_id - 1) // COURSES_PER_SITE}.example/{course_id}"


@pytest.mark.parametrize(
    ("n_sites", "broadcast_bytes"), [(20, partitioning.BROADCAST_BYTES), (60, -1)]
)
def test_large_batch_scans_only_matching_site_ranges(
    spark, tmp_path, monkeypatch, n_sites, broadcast_bytes
):
    monkeypatch.setattr(storage, "FILE_BYTES", FILE_BYTES)
    ids = range(1, n_sites * COURSES_PER_SITE + 1)
    store = Store(spark, tmp_path)
    catalog.create(
        store,
        make_df(spark, "courses", [(i, address(i), "Viejo") for i in ids]).coalesce(4),
    )
    updated_ids = ids[7000:7600]
    deleted_ids = ids[7600:7700]
    new_urls = [f"https://nuevo.example/{i:04}" for i in range(900)]
    changes = [
        *(("upsert", url, "Nuevo") for url in [*map(address, updated_ids), *new_urls]),
        *(("delete", address(i), None) for i in deleted_ids),
    ]
    changes_df = make_df(
        spark, "course_changes", [(i, *change) for i, change in enumerate(changes)]
    )

    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", broadcast_bytes)
    with spark_work(spark) as lookup_metrics:
        matched_ids = values(
            ChangeBatch.of(changes_df).matching(store.snapshot().read(catalog.COURSES)),
            "course_id",
        )
    assert matched_ids == [*updated_ids, *deleted_ids]
    assert 0 < lookup_metrics.scanned("url") < 3 * FILE_COURSES

    with spark_work(spark) as merge_metrics, store.transaction() as txn:
        catalog.apply_changes(txn, changes_df)

    expected = [
        (i, address(i), "Nuevo" if i in updated_ids else "Viejo")
        for i in ids
        if i not in deleted_ids
    ]
    expected += [(i, url, "Nuevo") for i, url in enumerate(new_urls, ids.stop)]
    assert (
        values(Catalog.of(store.snapshot()).courses, "course_id", "url", "title")
        == expected
    )
    # The rewrite scans the affected ranges several times, but the cost is independent of store size.
    assert merge_metrics.scanned("url") < 10 * len(changes)


@pytest.mark.parametrize("n_sites", [0, 3, partitioning.MAX_PUSHDOWN_SITES + 1])
def test_range_pushdown_returns_exactly_the_requested_urls(
    spark, tmp_path, monkeypatch, n_sites
):
    monkeypatch.setattr(partitioning, "MAX_PUSHED_KEYS", 0)
    edge_case_urls = [
        "",
        "sin barra",
        "http://s1.example/1",
        "https://ñ.example/🙂",
        "https://ñ.example/￿",
        "//a/'\\${x}",
    ]
    urls = [
        f"https://s{site}.example/{page}" for site in range(80) for page in range(10)
    ]
    make_df(
        spark, "url string", zip([*urls, *edge_case_urls, None])
    ).repartitionByRange(8, "url").write.parquet(f"{tmp_path}/urls")
    requested_urls = urls[: 10 * n_sites : 3] + edge_case_urls * bool(n_sites)

    lookup_keys = SizedFrame.of(
        make_df(spark, "url string", zip([*requested_urls, *requested_urls, None]))
    )

    assert values(
        lookup_keys.matching(spark.read.parquet(f"{tmp_path}/urls"), "url"), "url"
    ) == sorted(requested_urls)
