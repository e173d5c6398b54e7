import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from textflow.session import builder


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = builder(
        "local[4]",
        app_name="textflow-tests",
        **{
            "spark.ui.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
        },
    ).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="textflow-test-ck-"))
    yield session
    session.stop()


@pytest.fixture
def workdir(tmp_path) -> str:
    return str(tmp_path)
