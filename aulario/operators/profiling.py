"""Column-level data profiling for validating a load."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, non-null and distinct counts for every column of every table, including empty tables."""
    cells = reduce(
        DataFrame.union, [_unpivot_cells(name, df) for name, df in tables.items()]
    )
    value_counts = cells.groupBy("table_name", "column_name", "digest").agg(
        expr("sum(n) AS n")
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        expr("sum(n) AS n_rows"),
        expr("sum(IF(digest IS NULL, 0, n)) AS n_filled"),
        expr("count(digest) AS n_distinct"),
    )


def _unpivot_cells(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, plus a zero-count placeholder per column. Values are hashed before the shuffle."""
    digest_exprs = ", ".join(
        f"'{name}', unhex(sha2(string({f'unix_micros({name})' if dtype == 'timestamp' else name}), 256))"
        for name, dtype in df.dtypes
    )
    cells = df.selectExpr(
        f"stack({len(df.columns)}, {digest_exprs}) AS (column_name, digest)", "1 AS n"
    )
    placeholders = df.sparkSession.range(1).select(
        explode(lit(df.columns)), lit(None), lit(0)
    )
    return cells.union(placeholders).withColumn("table_name", lit(table_name))
