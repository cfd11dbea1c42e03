"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tallyforge.operators.joins import BROADCAST_BYTES_SETTING
from tallyforge.operators.series import BLOCK_ROWS_SETTING
from tallyforge.session import build_session, configured
from tests.support.learnable_tables import write_learnable_tables
from tests.support.odd_tables import write_edge_case_tables

# The tests run thousands of tiny jobs, so limit the overhead of plan descriptions and UI history.
TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("learnable")
    write_learnable_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample", "learnable"])
def model_dir(request):
    """Parametrize over the sample tables and synthetic tables with a learnable signal."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths by disabling broadcasts and using a small block size."""
    with configured(spark, {BROADCAST_BYTES_SETTING: 0, BLOCK_ROWS_SETTING: 7}):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Parametrize over the sample and edge-case tables; the latter use large-data code paths."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
