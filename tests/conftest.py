import pytest

from sluiceway.session import build_session
from sluiceway.workspace import Workspace
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        # Retry a failed task once to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.log.level": "FATAL",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one far from UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture(scope="session")
def small_data():
    return data_folder("sf0.01")
