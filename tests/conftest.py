"""Shared fixtures for the Spark session and temporary directories."""

import pytest

from reelrank.session import CHECKPOINT_DIR_KEY, build_session
from reelrank.sources.tables import Store
from reelrank.streaming.runner import StreamRunConfig
from tests import odd_data

# The tests run thousands of tiny stages, so these settings reduce per-stage overhead.
_TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.default.parallelism": "3",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("work")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        # A large UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        CHECKPOINT_DIR_KEY: str(work_dir),
    }
    # Start Spark outside the repository so that tasks cannot import the package, as on a cluster.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(work_dir)
        session = build_session("reelrank tests", {**settings, **_TEST_SPARK_CONF})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_data.write(tmp_path_factory.mktemp("odd"), odd_data.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return odd_data.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def output(tmp_path):
    return Store(str(tmp_path / "output"))


@pytest.fixture
def run(tmp_path):
    return StreamRunConfig(str(tmp_path / "checkpoints"))
