"""Fixtures for the Spark session, test data directories and exercising large-scale code paths on small inputs."""

import os

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from stallbook.operators import components, keyed, skew
from stallbook.session import build_session
from stallbook.sources import delimited
from stallbook.sources.store import Store
from tests.awkward_data import generate_edge_case_tables
from tests.support import INPUT_TABLES, find_bottlenecks, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with one far from UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in INPUT_TABLES}
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower the hot-key, block and chunk thresholds to three rows; disable broadcast joins and partition coalescing."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(delimited, "BLOCK_RECORDS", 3)
    monkeypatch.setattr(delimited, "SMALL_FILE_BYTES", 20)
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 3)
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def scalable_plans(monkeypatch):
    """Fail the test if any executed query plan, intermediate or final, contains a scalability bottleneck."""
    bottlenecks = set()

    def with_plan_check(action):
        def wrapper(df, *args, **kwargs):
            bottlenecks.update(find_bottlenecks(df))
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))
    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
    )
    yield
    assert not bottlenecks


@pytest.fixture(params=["small", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the datasets. The edge-case dataset also enables large-scale code paths and plan checks."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
        request.getfixturevalue("scalable_plans")
    return request.getfixturevalue(f"{request.param}_data")
