from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from postlens.session import build_session
from postlens.sources.tables import InputTables
from tests.tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a time zone far from UTC; results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path of a dataset with enough posts and labels to train the models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture
def make_tables(spark: SparkSession, tmp_path_factory) -> Callable[..., InputTables]:
    """Build input tables from rows. Omitted feeds are empty; omitted word tables use small defaults."""
    return lambda **rows: InputTables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows)
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def run_ahead(request: pytest.FixtureRequest) -> Callable[..., dict[str, Future]]:
    """Concurrently precompute results for all selected cases of a test parametrized by `name`."""

    def run_cases(
        test_name: str, run_case: Callable[[str], object]
    ) -> dict[str, Future]:
        cases = [
            item for item in request.session.items if item.originalname == test_name
        ]
        names = [item.callspec.params["name"] for item in cases]
        with ThreadPoolExecutor(max_workers=6) as pool:
            return {name: pool.submit(run_case, name) for name in names}

    return run_cases
