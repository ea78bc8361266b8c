"""Tests that passage search bounds the rows per task instead of giving each a fixed fraction of the corpus."""

import random

from aulario.operators import partitioning, ranking
from aulario.operators.index import scan_index
from aulario.operators.passages import search_passages
from tests.support import assert_same_rows, make_df, rows
from tests.work import spark_work


def test_counts_and_scores_are_aggregated_in_bounded_tasks(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    texts = [(i % 1990, " ".join(rng.choices(words, k=30))) for i in range(2000)]
    make_df(spark, "course_id bigint, text string", texts).coalesce(1).write.parquet(
        f"{tmp_path}/texts"
    )
    index = scan_index(spark.read.parquet(f"{tmp_path}/texts"), ["text"])
    passages_df = make_df(spark, "item_id bigint, text string", texts[:3])
    expected = rows(search_passages(index, passages_df, "item_id", 5))

    n_bytes = sum(path.stat().st_size for path in tmp_path.glob("texts/*.parquet"))
    monkeypatch.setattr(partitioning, "PORTION_BYTES", n_bytes // 20, raising=False)
    monkeypatch.setattr(partitioning, "TASK_ROWS", 3000, raising=False)
    monkeypatch.setattr(ranking, "MANY_PHRASES", 10, raising=False)
    with spark_work(spark) as metrics:
        actual = rows(search_passages(index, passages_df, "item_id", 5))

    assert_same_rows(actual, expected)
    assert len(actual) == 15 and metrics.most_in_a_task("HashAggregate") < 7000
