import os
from pathlib import Path

import pytest

from tests.stores import make_edge_case_tables, make_small_tables, write_store
from tests.support import with_failure_injection
from tillworks import Store, build_session
from tillworks.sources.files import Location


@pytest.fixture(scope="session", autouse=True)
def stoppable_jobs():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "rename_to", with_failure_injection(Location.rename_to))
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": False,
        # The C1 JIT compiler and parallel GC speed up a workload of many short queries.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.driver.memory": "4g",
        # Fail any test whose join degenerates into a Cartesian product.
        "spark.sql.crossJoin.enabled": False,
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sf0.001, sf0.01, sf0.1 and odd sample stores."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the sample stores", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return write_store(tmp_path_factory.mktemp("small"), make_small_tables())


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_store(tmp_path_factory.mktemp("messy"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("empty")
    (store_dir / "photos").mkdir()
    return write_store(store_dir, {})


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    """Return the path of the sample store with extra nulls and duplicates, or None if missing."""
    return str(data_dir / "odd") if (data_dir / "odd").exists() else None


@pytest.fixture(scope="session")
def small(spark, small_dir):
    return Store.open(spark, small_dir)


@pytest.fixture(scope="session")
def messy(spark, messy_dir):
    return Store.open(spark, messy_dir)


@pytest.fixture
def store_of(spark, tmp_path_factory):
    """Return a factory that builds a store from rows by table name. Omitted tables are empty."""

    def build_store(**tables):
        return Store.open(spark, write_store(tmp_path_factory.mktemp("store"), tables))

    return build_store
