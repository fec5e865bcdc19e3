import os
import tempfile

import pytest

from tabular_spark.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tabular-spark-tests-")
    session = build_session("local[*]", "tabular_spark_tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="tabular-spark-out-")
