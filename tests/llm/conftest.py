from __future__ import annotations

import pytest

from postlens.sources.storage import ship_package


@pytest.fixture(scope="session", autouse=True)
def package_on_executors(spark):
    ship_package(spark)
