import os
from pathlib import Path

import pytest

from halfstar.runtime.session import local_session
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark():
    session = local_session(
        os.cpu_count(),
        {
            # The tests run thousands of tiny tasks, so favour fast JVM warm-up over peak throughput.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "4",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that every join uses its large-table strategy."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
