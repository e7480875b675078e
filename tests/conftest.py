import os
from pathlib import Path

import pytest

from roadtally.session import build_session
from tests.brute_force import Truth


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use an unusual one to expose any dependency.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> Truth:
    """Provide two weeks of data recorded from a small fleet, and the expected output of each job."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample sets, such as sf0.01",
            pytrace=False,
        )
    return Truth(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_DATA_SET", "sf0.01")
    )


@pytest.fixture(params=["sample", "awkward"])
def truth(request) -> Truth:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_slices(settings):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
