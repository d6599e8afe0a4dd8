import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from estatetrack.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="estatetrack-test-")
    builder = (
        SparkSession.builder.master("local[4]").appName("estatetrack-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", work + "/checkpoints")
        .config("spark.sql.warehouse.dir", work + "/warehouse")
    )
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="estatetrack-run-")
