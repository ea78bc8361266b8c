"""Wrap Python functions as Arrow UDFs, applied per row or per batch."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def rowwise_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create a row-wise Arrow UDF from ``func``, a pure function that maps strings to plain Python values."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        # Memoize per batch, since a batch often contains duplicate pages or texts.
        return pa.array(
            list(map(cache(func), *(column.to_pylist() for column in columns))),
            arrow_type,
        )

    return nondeterministic_udf(process_batch, spark_type)


def nondeterministic_udf(
    batch_func: Callable, return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF marked nondeterministic, so the optimizer won't re-evaluate it in downstream filters."""
    return arrow_udf(batch_func, return_type).asNondeterministic()
