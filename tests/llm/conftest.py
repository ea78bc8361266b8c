from pathlib import Path

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_sql():
    """Return a function that runs a DuckDB query on the corpus tables in a directory."""

    def run_query(query, folder):
        with duckdb.connect() as connection:
            for name in ("documents", "embeddings", "pages"):
                if (path := Path(folder, f"{name}.parquet")).exists():
                    connection.read_parquet(str(path)).create_view(name)
            return connection.sql(query).to_arrow_table().to_pylist()

    return run_query
