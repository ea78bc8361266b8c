import os
from functools import cache

import duckdb
import pyarrow.parquet as pq
import pytest

from aulario import build_session
from aulario.operators import cores, ordering, partitioning
from aulario.sources.schemas import SCHEMAS

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR on which whole jobs are checked",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large, fractional UTC offset to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--data-set", "sf0.01")
    )


@pytest.fixture(scope="session")
def large_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def given(data_dir):
    """Return a cached loader that reads an input table as a list of dicts."""
    return cache(lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist())


@pytest.fixture(scope="session")
def sql(data_dir):
    """Return a function that runs a DuckDB query on the input tables in a directory (``data_dir`` by default)."""

    def run_query(query, folder=data_dir):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                if os.path.exists(path := f"{folder}/{name}.parquet"):
                    connection.register(name, pq.read_table(path))
            return connection.sql(query).to_arrow_table().to_pylist()

    return run_query


@pytest.fixture
def settings(spark):
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Force the large-data code paths: no broadcast joins, sliced windows, shared cores, no partition coalescing."""
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", -1)
    monkeypatch.setattr(cores, "MIN_FAN_OUT", -1)
    monkeypatch.setattr(cores, "COMMON_PHRASE_COURSES", 20)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
