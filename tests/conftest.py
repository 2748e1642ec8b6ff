import os

import pytest

from homereach.session import build_session
from homereach.store.catalog import Store
from homereach.workspace import temporary_scratch
from tests.building import write_dirty_copy

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    with temporary_scratch(session):
        yield session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_data(small_data, tmp_path_factory):
    return write_dirty_copy(small_data, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark options, and unset them after the test."""
    changed_keys = []

    def set_options(options):
        for key, value in options.items():
            spark.conf.set(key, value)
            changed_keys.append(key)

    yield set_options
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so small inputs span multiple partitions, as at scale."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
