"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clicksieve.session import build_session
from clicksieve.storage.scratch import scratch_scope
from tests.losses import losing_shuffles


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", default="sf0.01", help="folder of tables within TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def data_dir(pytestconfig: pytest.Config) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], pytestconfig.getoption("--tables"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them on teardown."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def machine_lost_in(
    spark: SparkSession, configure: Callable, tmp_path: Path
) -> Callable:
    """Bind :func:`losing_shuffles` to a session with more shuffle partitions than task slots."""
    configure("spark.sql.shuffle.partitions", 2 * spark.sparkContext.defaultParallelism)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return partial(losing_shuffles, spark, tmp_path)
