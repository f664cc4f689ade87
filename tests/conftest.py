import os

import pytest

from webtally.session import build_session
from webtally.sinks.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a shared SparkSession. The time zone is deliberately not UTC, as results must not depend on it."""
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "3g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_export():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def log_store(spark, tmp_path):
    return Store(spark, str(tmp_path / "log store"))


@pytest.fixture
def broadcast_threshold(spark):
    """Override the broadcast join threshold for one test, so small tables use the same join strategy as large ones."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    yield lambda size: spark.conf.set(config_key, size)
    spark.conf.unset(config_key)
