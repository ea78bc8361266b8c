"""Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct


def pack_passthrough_columns(
    df: DataFrame, *drop_cols: str, **working_cols: Column
) -> DataFrame:
    """Pack all columns except ``drop_cols`` into the ``carried`` struct to avoid collisions with ``working_cols``."""
    passthrough_cols = (
        [f"`{name.replace('`', '``')}`" for name in df.drop(*drop_cols).columns]
        if drop_cols
        else ["*"]
    )
    return df.select(
        struct(*passthrough_cols).alias("carried"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_passthrough_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the ``carried`` struct and append ``result_cols``, which replace any columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("carried")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))
