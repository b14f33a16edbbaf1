import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tenderlens.session import (
    MAX_BROADCAST_BYTES,
    MAX_EDGES_PER_TASK,
    MAX_VALUES_PER_GROUP,
    build_session,
    default_settings,
)
from tenderlens.sources.warehouse import Warehouse
from tests import odd_data
from tests.plans import stored_plans_must_scale

# Tests run many plans over few rows, where the optimising JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "tenderlens tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data path: about 14,000 award rows, deliveries, CSV records and load log."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a few hundred rows of mostly edge-case values and return their directory."""
    return odd_data.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    """Force large-data code paths on small inputs: many tasks, no broadcasts and low size limits.

    Also check the scalability of every plan that is materialised during the test.
    """
    settings = {
        MAX_BROADCAST_BYTES: "-1",
        MAX_VALUES_PER_GROUP: "3",
        MAX_EDGES_PER_TASK: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, settings), stored_plans_must_scale():
        yield


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)
