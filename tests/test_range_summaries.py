"""Tests for the summary tables of a range-partitioned table."""

from aulario import Store
from aulario.sources import ranges
from aulario.sources import store as storage
from tests.support import explain_plan, values

COUNTS = ranges.Table("counts", "kind bigint, count bigint")
SUMMARIES = ((COUNTS, lambda df, group_col: df.groupBy(group_col, "kind").count()),)
ITEMS = ranges.Table("items", "key bigint, kind bigint", ("key",), summaries=SUMMARIES)


def test_delete_updates_summary_with_single_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "FILE_BYTES", 12_000)
    store, shuffle_counts = Store(spark, tmp_path), {}
    with store.transaction() as commit:
        commit.append(
            ITEMS, spark.range(9000).selectExpr("id AS key", "id % 3 AS kind")
        )

    def write_spy(data, table, df, write=ranges.write_whole, **options):
        shuffle_counts[table.name] = explain_plan(df).count("Exchange")
        return write(data, table, df, **options)

    monkeypatch.setattr(ranges, "write_whole", write_spy)
    with store.transaction() as commit:
        commit.delete(spark.range(3000, 7500, 3).toDF("key"), ITEMS)

    totals_df = store.snapshot().read(COUNTS).groupBy("kind").sum("count")
    assert values(totals_df, "kind", "sum(count)") == [(0, 1500), (1, 3000), (2, 3000)]
    assert shuffle_counts["counts"] == 1
