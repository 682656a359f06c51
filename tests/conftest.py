import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """Folder of one stored dataset (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no dataset {name}")
    return path


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="civicpulse-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("civicpulse-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", root)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", root)
    yield session


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="civicpulse-case-")
