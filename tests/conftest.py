"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from metriclode import build_session
from tests.awkward_data import write_edge_case_tables
from tests.support import NO_BROADCAST_CONF, Dataset, configured


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.01,awkward",
        help="folders in TEST_DATA_DIR to run whole jobs on; 'awkward' is built by the tests",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("datasets").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        # The tests run thousands of tiny stages, so favour fast JIT compilation over optimized code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[4]", config)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> Dataset:
    return Dataset(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tiny, tmp_path_factory) -> Dataset:
    dataset_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tiny, dataset_dir)
    return Dataset(
        dataset_dir,
        {**NO_BROADCAST_CONF, "spark.sql.session.timeZone": "Pacific/Chatham"},
    )


@pytest.fixture(scope="session")
def tables(request, data_root, awkward) -> Dataset:
    return awkward if request.param == "awkward" else Dataset(data_root / request.param)


@pytest.fixture
def data(spark, tables):
    """Yield each dataset with its config. ``awkward`` disables broadcasts and uses a non-UTC time zone."""
    with configured(spark, tables.config):
        yield tables
