"""A global ``lead`` in one shuffle, without an unpartitioned window.

Ids are range-partitioned into evenly sized blocks. Each block also gets a copy of the next block's first row,
so that its own last row has a successor.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    percentile_approx,
    when,
)

from aulario.functions.constants import collection_literal, range_index
from aulario.operators.partitioning import deal
from aulario.session import get_parallelism

BLOCKS_PER_TASK = 8
_MIN_ID = -(1 << 63)


def with_next_row(
    df: DataFrame, id_column: str, tiebreaker: Column, lead_columns: Mapping[str, str]
) -> DataFrame:
    """Add the next row's columns under new names, ordering by id (nulls first) then ``tiebreaker``, with wraparound."""
    keyed = df.withColumns(
        {"key": coalesce(id_column, lit(_MIN_ID)), "tie": tiebreaker}
    )
    boundaries = _compute_block_boundaries(keyed)
    bucketed = keyed.withColumn("home", range_index(col("key"), boundaries))
    is_first = (
        col("key") == collection_literal(boundaries, "array<bigint>")[col("home")]
    )
    replica_flags = when(is_first, array(lit(False), lit(True))).otherwise(
        array(lit(False))
    )
    replicated = bucketed.withColumn("is_borrowed", explode(replica_flags))
    blocks = deal(
        replicated.withColumn(
            "block", expr(f"pmod(home - int(is_borrowed), {len(boundaries)})")
        ),
        "block",
    )
    window = Window.partitionBy("block").orderBy("is_borrowed", "key", "tie")
    paired = blocks.withColumns(
        {name: lead(column).over(window) for name, column in lead_columns.items()}
    )
    return paired.filter("NOT is_borrowed").select(*df.columns, *lead_columns)


def _compute_block_boundaries(keyed: DataFrame) -> list[int]:
    n_blocks = BLOCKS_PER_TASK * get_parallelism(keyed.sparkSession)
    fractions = [i / n_blocks for i in range(n_blocks)]
    min_key, quantiles = keyed.agg(
        F.min("key"), percentile_approx("key", fractions, 10 * n_blocks)
    ).first()
    return sorted({min_key, *quantiles}) if quantiles else [_MIN_ID]
