"""Fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from kerbflow.session import build_session
from kerbflow.sources.storage import Folder
from kerbflow.sources.tables import Tables
from kerbflow.streaming.job import StreamJob
from tests import awkward
from tests.rows import DataFolder

_SLOW_FIXTURES = {"data_root", "data_dir", "any_dir", "rerun", "job", "live_job"}


def pytest_collection_modifyitems(items):
    """Mark tests as slow if they read the full-size datasets or start streaming queries."""
    for item in items:
        if _SLOW_FIXTURES.intersection(item.fixturenames):
            item.add_marker(pytest.mark.slow)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "kerbflow-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.kerbflow.statePartitions": "2",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = DataFolder(tmp_path_factory.mktemp("awkward"))
    awkward.populate_edge_cases(folder)
    return folder.path


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return DataFolder(tmp_path_factory.mktemp("empty")).path


@pytest.fixture(params=["typical", "awkward"])
def data_dir(request) -> str:
    """Run a test once on the typical dataset and once on the edge-case dataset."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def arriving(tmp_path) -> DataFolder:
    """Return an input data folder that the test can append rows to."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def tables(spark, arriving) -> Tables:
    return Tables(spark, arriving.path)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def rerun(spark, arriving, folder):
    """Return a function that appends rows and reruns a pipeline with the same output folder."""

    def run(pipeline, **rows):
        arriving.add(**rows)
        return pipeline(spark, arriving.path, out=folder.path)

    return run


@pytest.fixture
def job(folder):
    with StreamJob("test", folder, state_partitions=2) as stream_job:
        yield stream_job


@pytest.fixture
def live_job(folder):
    with StreamJob(
        "test", folder, live=True, interval="0 seconds", state_partitions=2
    ) as stream_job:
        yield stream_job
