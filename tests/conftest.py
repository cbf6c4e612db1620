import os
from pathlib import Path

import pytest

from flightloom.session import build_session, session_settings
from flightloom.sources.store import Store
from tests.messy import generate_messy_tables
from tests.support import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a shared SparkSession that retries a failed task once.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "6g",
            # The JVM's optimising JIT compiler costs more than it saves on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def messy():
    """Generate dirty and edge-case rows for every input table."""
    return generate_messy_tables(seed=2)


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory, messy) -> str:
    return write_data_dir(tmp_path_factory.mktemp("messy"), messy)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
