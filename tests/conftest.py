"""Shared fixtures.

Tests that use `data_dir` run on the edge-case tables generated by `awkward.py`. Pass, for example,
`--data awkward-12,empty,sf0.01` to run them with another seed, on empty tables, or on a dataset in TEST_DATA_DIR.
"""

import os

import pytest

from grantloom import scratch
from grantloom.schemas import TABLES
from grantloom.session import build_session
from tests import building
from tests.awkward import EdgeCaseTables
from tests.comparing import create_database


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="awkward",
        help="data sets for the query tests, separated by commas",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("data").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        # Small inputs do not benefit from high parallelism or large memory pages.
        "spark.default.parallelism": "2",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset so tests catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request, spark, tmp_path_factory):
    dataset, _, seed = request.param.partition("-")
    if dataset not in ("awkward", "empty"):
        return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    tables = EdgeCaseTables(int(seed or 7)).draw() if dataset == "awkward" else {}
    return building.write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="session")
def db(data_dir):
    return create_database(data_dir)


@pytest.fixture(scope="session")
def supplied_dir():
    """Return the path to a dataset large and realistic enough to evaluate models and sketches."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def table(spark):
    """Return a factory that builds the named input table from dicts that may omit columns."""
    return lambda name, rows: spark.createDataFrame(
        building.make_arrow_table(name, rows), TABLES[name]
    )


@pytest.fixture
def strained(spark):
    """Return a session with automatic broadcast joins disabled and a 4 KiB skew-join threshold."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.maxMetadataStringLength": "2000",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to scratch tables, collecting each one to populate its plan metrics."""
    written_dfs = []
    original_fill = scratch._ScratchFolder.fill

    def record_write(folder, df):
        df.collect()
        written_dfs.append(df)
        return original_fill(folder, df)

    monkeypatch.setattr(scratch._ScratchFolder, "fill", record_write)
    return written_dfs
