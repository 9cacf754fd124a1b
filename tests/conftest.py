import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from salesops.session import OUTPUT_DIR_KEY


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="salesops-test-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", work + "/checkpoint")
               .config(OUTPUT_DIR_KEY, work + "/out")
               .config("spark.sql.warehouse.dir", work + "/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root() + "/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_root() + "/odd"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return data_root() + "/sf0.001"
