from __future__ import annotations

import os
from pathlib import Path

import pytest

from cartflow.session import build_session
from cartflow.sources.shop import Shop
from tests.awkward_shop import generate_edge_case_tables
from tests.support import write_shop


def pytest_addoption(parser):
    parser.addoption(
        "--shops",
        default="awkward",
        help="shops on which queries are compared with their SQL: any of awkward,empty,small,medium,large",
    )


def pytest_generate_tests(metafunc):
    if "any_shop" in metafunc.fixturenames:
        metafunc.parametrize(
            "any_shop", metafunc.config.getoption("shops").split(","), indirect=True
        )


@pytest.fixture
def any_shop(request) -> str:
    return request.getfixturevalue(f"{request.param}_shop")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Far from UTC, with a half-hour offset and daylight saving, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(tmp_path) -> Shop:
    """A shop without any tables yet."""
    return Shop(str(tmp_path))
