import pytest
from pyspark.sql.functions import expr, spark_partition_id

from aulario.operators import partitioning
from aulario.operators.partitioning import SizedFrame, tiled_join
from tests.support import make_df, explain_plan, values


def test_tiled_join_distributes_key_skewed_on_both_sides_without_losing_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "TILE_RESULTS", 100)
    left = [("hot", i) for i in range(90)] + [("cold", 1), ("only left", 2), (None, 3)]
    right = [("hot", i % 35) for i in range(40)] + [("cold", 1), (None, 3)]

    joined_df = tiled_join(
        make_df(spark, "key string, a int", left),
        make_df(spark, "key string, b int", right),
        ["key"],
        "a",
    )

    assert values(joined_df, "key", "a", "b") == sorted(
        (x, a, b) for x, a in left for y, b in right if x and x == y
    )
    assert (
        max(values(joined_df.groupBy(spark_partition_id()).count(), "count"))
        < 90 * 40 / 2
    )


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_tiled_join_distributes_hot_keys_in_outer_semi_and_anti_joins(
    spark, monkeypatch, how
):
    monkeypatch.setattr(partitioning, "TILE_RESULTS", 10)
    keys = ["hot"] * 90 + ["hot, only left"] * 90 + ["cold", "only left", None]
    left_df = make_df(spark, "a int, key string", list(enumerate(keys)))
    right_df = make_df(spark, "key string", [("hot",), ("hot",), ("cold",), (None,)])

    joined_df = tiled_join(left_df, right_df, ["key"], "a", how)

    assert values(joined_df, "key", "a") == values(
        left_df.join(right_df, "key", how), "key", "a"
    )
    assert (
        joined_df.groupBy("key", spark_partition_id())
        .agg(expr("count(DISTINCT a) AS n"))
        .filter("n > 70")
        .isEmpty()
    )


def test_broadcasts_only_when_measured_size_is_below_threshold(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", 1000)
    courses_df = spark.range(10).toDF("course_id")
    for length, is_broadcast in [(100, True), (2000, False)]:
        sized_frame = SizedFrame.of(
            make_df(spark, "course_id bigint, text string", [(1, "x" * length)])
        )
        assert (
            "Broadcast" in explain_plan(sized_frame.attach_to(courses_df, "course_id"))
        ) == is_broadcast


def test_aqe_splits_skewed_partition_when_joining_large_table(
    spark, as_if_large, settings
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 10 = 0, id, 0) AS key", "id"
    )
    joined_df = skewed_df.join(
        SizedFrame.of(spark.range(60_000).selectExpr("id AS key").distinct()).hinted(),
        "key",
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in explain_plan(joined_df)
