"""Helpers for building small tables and comparing results."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from aulario.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(schema, data):
    """Build an Arrow table from tuples or dicts (missing keys are null). ``schema`` is DDL or an input table name."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in data
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, data):
    return spark.createDataFrame(make_arrow_table(schema, data))


def append_input_files(input_dir, **tables):
    """Append one Parquet file to each named input table in ``input_dir``."""
    for name, data in tables.items():
        table_dir = Path(input_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, data),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(input_dir)


def rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def values(result, *columns):
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    selected = [tuple(row[name] for name in columns) for row in rows(result)]
    return [
        row[0] if len(columns) == 1 else row for row in sorted(selected, key=_sort_key)
    ]


def explain_plan(df):
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def select_columns(records, *columns):
    return [{name: record[name] for name in columns} for record in records]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(expected)
    columns = (
        sorted(expected[0], key=lambda name: isinstance(expected[0][name], float))
        if expected
        else []
    )

    def sort_records(records):
        return sorted(
            records, key=lambda record: _sort_key([record[name] for name in columns])
        )

    for actual_row, expected_row in zip(sort_records(actual), sort_records(expected)):
        assert actual_row.keys() == expected_row.keys()
        assert all(_equal(actual_row[name], expected_row[name]) for name in columns), (
            actual_row,
            expected_row,
        )


def _equal(a, b):
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15)
    return a == b


def _sort_key(row):
    return [(value is None, 0 if value is None else value) for value in row]
