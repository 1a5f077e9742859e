import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("edgeflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="edgeflow-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test tables")
    return folder


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="edgeflow-test-")


def edges_of(spark, text):
    """Edges from 'src,dst src,dst ...'."""
    rows = [tuple(int(x) for x in pair.split(",")) for pair in text.split()]
    return spark.createDataFrame(rows, "src long, dst long")
