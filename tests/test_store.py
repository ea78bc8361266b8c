import random

import pytest

from aulario import Store
from aulario.sources import store as storage
from aulario.sources.ranges import Table
from tests.support import make_df, explain_plan, values

ITEMS = Table("items", "key bigint, value string", ("key",))
NOTES = Table("notes", "key bigint, value string", ("key",))


def items(spark, records):
    return make_df(spark, ITEMS.schema, records).coalesce(1)


def stored(snapshot, table=ITEMS):
    return values(snapshot.read(table), "key", "value")


@pytest.mark.parametrize(
    "ranged_by", [None, "concat('é', key)"], ids=["by number", "by text"]
)
def test_upserts_and_deletes_match_dict_model_and_rewrite_only_affected_ranges(
    spark, tmp_path, monkeypatch, ranged_by
):
    monkeypatch.setattr(storage, "FILE_BYTES", 12_000)
    counts_table = Table("counts", "count bigint")
    summaries = ((counts_table, lambda df, group_key: df.groupBy(group_key).count()),)
    table = Table(
        "items", ITEMS.schema, ITEMS.key, ranged_by=ranged_by, summaries=summaries
    )
    store = Store(spark, tmp_path)
    rng = random.Random(9)
    expected = {key: f"first {rng.random()}" for key in range(5000)}
    with store.transaction() as txn:
        txn.append(table, items(spark, expected.items()))
    initial_files = set(store.snapshot().read(table).inputFiles())
    keys = [None, -5, 0, 1, 2500, 4999, 1 << 62]
    for step in range(4):
        deleted_keys, upserts = rng.sample(keys, 3), dict.fromkeys(
            rng.sample(keys, 3), f"step {step}"
        )
        with store.transaction() as txn:
            txn.delete(items(spark, [[key] for key in deleted_keys]), table)
            txn.upsert(table, items(spark, upserts.items()))
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts

    snapshot = store.snapshot()
    assert (
        stored(snapshot, table) == values(expected.items(), 0, 1)
        and store.version() == 5
    )
    assert sum(values(snapshot.read(counts_table), "count")) == len(expected)
    final_files = set(snapshot.read(table).inputFiles())
    assert (
        len(initial_files - final_files) <= 4
        and len(final_files) == len(initial_files) > 12
    )
    assert {f"file://{path}" for path in store.unused_files()} & (
        initial_files | final_files
    ) == initial_files - final_files
    assert "Join" not in explain_plan(snapshot.read(table))


def test_range_splits_when_over_file_size_limit_and_can_be_emptied(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(storage, "FILE_BYTES", 12_000)
    store, rng, expected = Store(spark, tmp_path), random.Random(3), {}
    for keys in (range(0, 10_000, 100), range(1, 100_000, 100), range(5000, 7000)):
        upserts = {key: str(rng.random()) for key in keys}
        with store.transaction() as txn:
            txn.upsert(ITEMS, items(spark, upserts.items()))
        expected |= upserts
        assert (
            max(key_range.n_bytes for key_range in store.snapshot().ranges["items"])
            <= 12_000
        )
    with store.transaction() as txn:
        txn.delete(spark.range(6000).toDF("key"), ITEMS)
        txn.append(ITEMS, items(spark, [(5500, "back")]))
    assert stored(store.snapshot()) == [
        (5500, "back"),
        *sorted(item for item in expected.items() if item[0] >= 6000),
    ]


def test_failed_transaction_leaves_no_visible_changes(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.transaction() as txn:
        txn.append(ITEMS, items(spark, [(1, "old")]))
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.upsert(ITEMS, items(spark, [(1, "new")]))
        txn.append(NOTES, items(spark, [(1, "note")]))
        raise InterruptedError
    assert (stored(store.snapshot()), stored(store.snapshot(), NOTES)) == (
        [(1, "old")],
        [],
    )
    assert len(store.unused_files()) == 2


def test_snapshot_is_isolated_from_later_commits(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.transaction() as txn:
        txn.append(ITEMS, items(spark, [(1, "old")]))
    old_snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.replace(ITEMS, items(spark, [(2, "new")]))
    assert (stored(old_snapshot), stored(store.snapshot())) == (
        [(1, "old")],
        [(2, "new")],
    )
    assert (
        len(store.unused_files(keep_versions=1)),
        len(store.unused_files(keep_versions=2)),
    ) == (1, 0)


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(FileExistsError), store.transaction() as outer_txn:
        outer_txn.marks["winner"] = 2
        with store.transaction() as inner_txn:
            inner_txn.marks["winner"] = 1
    assert store.snapshot().marks == {"winner": 1}


def test_schema_change_is_rejected(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.transaction() as txn:
        txn.declare(ITEMS)
    with pytest.raises(ValueError, match="stored as"), store.transaction() as txn:
        txn.declare(Table("items", "key string"))
