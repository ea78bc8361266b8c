"""Approximate aggregations that use mergeable sketches to avoid shuffling every distinct value."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from aulario.functions.calendar import utc_day
from aulario.sources.scratch import checkpoint_and_aggregate

# 2^14 registers: a standard error below 1% in 8 KB.
HLL_PRECISION = 14


def find_frequent_terms(
    counts: DataFrame, support: float = 0.001, error: float = 0.00025
) -> DataFrame:
    """Find the terms that account for at least ``support`` of all occurrences in ``term, tf`` rows.

    Each task keeps a Misra-Gries summary of ``1 / error`` counters, so the long tail of rare words
    is never shuffled. Counts are underestimated by at most ``error`` times the total occurrences.
    """
    capacity = int(1 / error)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters, total = Counter(), 0
        for batch in batches:
            sums = (
                pa.table(batch).group_by("term").aggregate([("tf", "sum")]).to_pydict()
            )
            counters.update(dict(zip(sums["term"], sums["tf_sum"])))
            total += sum(sums["tf_sum"])
            if len(counters) > capacity:
                *top_terms, (_, threshold) = counters.most_common(capacity + 1)
                counters = Counter(
                    {term: n - threshold for term, n in top_terms if n > threshold}
                )
        # Assign the discarded counts to a null term so the total stays exact.
        counters[None] = total - counters.total()
        columns = [
            pa.array(counters.keys(), pa.string()),
            pa.array(counters.values(), pa.int64()),
        ]
        yield pa.record_batch(columns, names=["term", "tf"])

    summaries = counts.select("term", "tf").mapInArrow(
        summarise_partition, "term string, tf bigint"
    )
    merged = summaries.groupBy("term").agg(F.sum("tf").alias("n_occurrences"))
    merged, stats = checkpoint_and_aggregate(
        merged, total="coalesce(sum(n_occurrences), 0)"
    )
    return merged.dropna().filter(
        col("n_occurrences") >= (support - error) * stats["total"]
    )


def crawl_reach(captures: DataFrame) -> DataFrame:
    """Estimate the daily, rolling seven-day and cumulative count of distinct URLs fetched, by UTC day.

    The captures are scanned once. The windows run over one sketch per day, regardless of table size.
    """
    daily_sketches = (
        captures.filter("html IS NOT NULL")
        .groupBy(utc_day("fetched_at").alias("day"))
        .agg(expr(f"hll_sketch_agg(xxhash64(url), {HLL_PRECISION}) AS sketch"))
    )

    def rolling_distinct_sql(lookback_days: str) -> str:
        window_spec = f"ORDER BY unix_date(day) RANGE BETWEEN {lookback_days} PRECEDING AND CURRENT ROW"
        return f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window_spec}))"

    return daily_sketches.selectExpr(
        "day",
        "hll_sketch_estimate(sketch) AS urls_day",
        f"{rolling_distinct_sql('6')} AS urls_week",
        f"{rolling_distinct_sql('UNBOUNDED')} AS urls_so_far",
    )
