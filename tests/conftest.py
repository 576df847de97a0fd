import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1; no default on purpose.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    b = (SparkSession.builder.master("local[8]").appName("deskbook-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.adaptive.enabled", "true"))
    s = b.getOrCreate()
    if not s.conf.get("spark.checkpoint.dir", None):
        # the setting is fixed per session: start again with a folder of our own
        s.stop()
        s = b.config("spark.checkpoint.dir",
                     tempfile.mkdtemp(prefix="deskbook-tests-")).getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
