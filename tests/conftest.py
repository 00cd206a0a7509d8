import os
from pathlib import Path

import pytest

from reviewtone.session import build_session
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "reviewtone-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:MetaspaceSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample dataset with 2,000 reviews."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the path to the sample dataset with 20,000 reviews."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a dataset with a few dozen edge-case rows per table and return its path."""
    return tables.write_data_dir(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def make_data(tmp_path):
    """Return a factory that writes the edge-case dataset with the given tables overridden."""
    return lambda **overrides: tables.write_data_dir(tmp_path / "data", **overrides)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)
