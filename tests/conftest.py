import os
from pathlib import Path

import pytest

from tests import forums
from threadtide.scaling import limits
from threadtide.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC to expose any dependence on the session time zone.

    The core count is fixed because seeded models depend on how their input is partitioned.
    """
    builder = session_builder("threadtide-tests").master("local[4]")
    session = builder.config(
        map={
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    ).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_forum() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_forum(tmp_path_factory) -> str:
    return forums.write(
        tmp_path_factory.mktemp("awkward"), **forums.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_forum(tmp_path_factory) -> str:
    return forums.write(
        tmp_path_factory.mktemp("empty"), field_defaults=forums.FIELD_DEFAULTS
    )


@pytest.fixture(params=["sample_forum", "awkward_forum"])
def forum(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_input_plans(spark):
    """Lower all size thresholds so that small tables use the query plans intended for large inputs."""
    limit_overrides = {
        limits.BROADCAST_BYTES: 0,
        limits.ROWS_PER_TASK: 40,
        limits.INLINE_WORDS: 1,
        limits.TILE_ROWS: 4,
    }
    settings = {limit.key: value for limit, value in limit_overrides.items()} | {
        "spark.sql.autoBroadcastJoinThreshold": -1
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
