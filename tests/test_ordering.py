import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from aulario.operators.ordering import SlicedWindow, with_row_number
from tests.plain import group_by
from tests.support import make_df, values


@pytest.fixture
def skewed():
    rng = random.Random(8)
    return [
        (rng.choice(["hot", "hot", f"key{i % 40}"]), i, rng.randrange(9))
        for i in range(900)
    ]


def test_hot_key_is_split_and_window_results_span_slices(spark, as_if_large, skewed):
    window = SlicedWindow.of(
        make_df(spark, "key string, no bigint, value bigint", skewed[::-1]),
        ["key"],
        ["no"],
    )
    assert window.sliced.filter("key = 'hot'").select("slice_no").distinct().count() > 1

    result_df = (
        window.previous("value", "before").running_total(col("value"), "total").rows
    )

    expected = []
    for group in group_by(skewed, 0).values():
        _, row_numbers, amounts = zip(*group)
        expected += zip(row_numbers, [None, *amounts], accumulate(amounts))
    assert values(result_df, "no", "before", "total") == sorted(expected)


def test_row_numbers_are_consecutive_in_code_point_order(spark, as_if_large):
    names = ["Z", "a", "ñ", "\uffee", "🎓", *map(str, range(500))]
    result_df = with_row_number(
        make_df(spark, "name string", [[name] for name in names]),
        ["name"],
        "no",
        after=2**40,
    )
    assert values(result_df, "no", "name") == list(enumerate(sorted(names), 2**40 + 1))
