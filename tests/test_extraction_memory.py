"""Test Python worker memory usage during page parsing."""

import pyarrow as pa

from aulario.functions.markup import Reader
from aulario.functions.selectors import Selector, Text
from aulario.operators import extraction
from tests.support import rows


def test_parsed_nodes_do_not_accumulate_within_batch(spark, monkeypatch):
    class MemoryTrackingReader(Reader):
        def __call__(self, html):
            return super().__call__(f"<h1>{pa.total_allocated_bytes()}</h1>{html}")

    monkeypatch.setattr(extraction, "Reader", MemoryTrackingReader)
    pages_df = spark.range(0, 3000, 1, 1).selectExpr(
        "id", "concat('<h2>', id, '</h2>', repeat('<p>a', 50)) AS html"
    )
    actual = rows(
        extraction.extract_fields(
            pages_df, {"held": Text(Selector("h1")), "own": Text(Selector("h2"))}
        )
    )

    assert (
        [int(row["own"]) for row in actual]
        == [row["id"] for row in actual]
        == list(range(3000))
    )
    allocated_bytes = [int(row["held"]) for row in actual]
    assert max(allocated_bytes) - allocated_bytes[0] < 2 << 20
