import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from fleetwake.session import build_session
from tests.support import awkward
from tests.support.rows import write_tables

# Every Hypothesis example runs Spark jobs, so limit the example count and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry failed tasks, as on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory holding one week of sample data for a small fleet."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with edge cases, skewed keys and malformed rows."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
