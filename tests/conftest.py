from __future__ import annotations

import os

import pytest

from postlens.session import build_session
from tests import awkward, tools


def pytest_configure() -> None:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session", autouse=True)
def spark():
    resource_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    # The tests run the same plans many times, so cache generated code and share it between streams.
    codegen_conf = {
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("postlens tests", resource_conf | codegen_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return tools.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return tools.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def like_a_cluster(spark):
    """Disable shuffle partition coalescing and automatic broadcast joins, so small tables are planned like large ones."""
    with tools.settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield
