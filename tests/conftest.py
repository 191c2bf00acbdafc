"""Shared fixtures: a local SparkSession, the test datasets, and small hand-built data folders."""

import logging
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from almoner.session import start_session
from tests.odd_tables import add_edge_case_rows
from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a dataset with enough held-out rows to evaluate a model."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = DataFolder(tmp_path_factory.mktemp("odd"))
    add_edge_case_rows(folder)
    return folder.path


@pytest.fixture
def data(tmp_path: Path) -> DataFolder:
    return DataFolder(tmp_path / "data")


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def reported(caplog: pytest.LogCaptureFixture) -> Callable[[], dict[str, list[dict]]]:
    """Provide a function that returns the metrics logged so far, grouped by subject."""
    caplog.set_level(logging.INFO, logger="almoner")

    def get_metrics_by_subject() -> dict[str, list[dict]]:
        metrics = defaultdict(list)
        for record in caplog.records:
            if hasattr(record, "figures"):
                metrics[record.subject].append(record.figures)
        return metrics

    return get_metrics_by_subject


@pytest.fixture(scope="module")
def run_ahead(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[Callable]:
    """Provide a helper that runs a function concurrently for each selected test case in a module.

    The helper returns futures keyed by parameter values. Small Spark jobs spend most of their
    time waiting, so running them concurrently makes a long list of cases several times faster.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield lambda func: {
            frozenset(case.values()): pool.submit(
                inheritable_thread_target(spark)(func), **case
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)
