"""Batch and streaming readers for input tables, and I/O for result tables.

A data directory holds one Parquet file or directory per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aulario.sources.files import Location
from aulario.sources.schemas import SCHEMAS, column_types
from aulario.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob. Using a glob also supports single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def next_output_path(spark: SparkSession, output: str | None, label: str) -> str:
    """Return the first unused path of ``output``, ``output.v2``, etc., so earlier runs are never overwritten."""
    if output is None:
        return new_scratch_path(spark, label)
    path = next(
        path
        for path in _iter_output_versions(spark, output)
        if not (path.exists() and path.children())
    ).uri
    logger.info("Writing %s", path)
    return path


def read_output(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest successfully written version of ``output``."""
    completed = [
        path
        for path in takewhile(Location.exists, _iter_output_versions(spark, output))
        if (path / "_SUCCESS").exists()
    ]
    if not completed:
        raise FileNotFoundError(f"No run has finished writing {output}.")
    return spark.read.parquet(completed[-1].uri)


def _iter_output_versions(spark: SparkSession, output: str) -> Iterator[Location]:
    yield (base_path := Location(spark, output))
    yield from (Location(spark, f"{base_path.uri}.v{version}") for version in count(2))


def write_table(
    df: DataFrame,
    output: str | None,
    label: str = "table",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` to the path given by ``next_output_path`` and return the written table."""
    spark = df.sparkSession
    path = next_output_path(spark, output, label)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def single_row_df(spark: SparkSession, schema: str, **values) -> DataFrame:
    """Return a single-row DataFrame with nulls for columns missing from ``values``."""
    columns = [
        lit(values.get(name)).cast(data_type).alias(name)
        for name, data_type in column_types(schema).items()
    ]
    return spark.range(0, 1, 1, 1).select(*columns)


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in column_types(schema).items()
    ]
    return spark.range(0).selectExpr(*columns).filter("false")
