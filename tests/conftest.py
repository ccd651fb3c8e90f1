import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pairgate.session import SPARK_CONF
from tests.awkward import write_edge_case_tables, write_tables
from tests.helpers import fine_slices
from tests.model.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local SparkSession in a non-UTC time zone to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def sliced():
    with fine_slices():
        yield


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def given(data_dir):
    return Tables(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return Tables(write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Tables(write_tables(tmp_path_factory.mktemp("empty")))
