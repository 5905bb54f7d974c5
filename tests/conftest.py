import os
from functools import partial

import pytest
from hypothesis import HealthCheck, settings

from tests.awkward import generate_edge_case_tables, write_tables
from trailkeep.session import build_session, overridden

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "trailkeep-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def with_settings(spark):
    """Provide a context manager that temporarily overrides the Spark session config."""
    return partial(overridden, spark)


@pytest.fixture
def shared_dir(tmp_path, with_settings):
    """A ``spark.checkpoint.dir`` of the test's own."""
    with with_settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with with_settings({"spark.checkpoint.dir": str(tmp_path / "shared")}):
            yield tmp_path / "shared"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
