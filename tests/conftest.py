import os

import pytest

from paperloom.operators import groups
from paperloom.session import build_session
from paperloom.sources.warehouse import Warehouse
from tests.awkward_tables import write_tables
from tests.support import CLUSTER_LIKE_CONF


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), seed=None)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_on_a_cluster(spark):
    for key, value in CLUSTER_LIKE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in CLUSTER_LIKE_CONF:
        spark.conf.unset(key)


@pytest.fixture
def small_hubs(monkeypatch):
    """Lower the hot-key threshold so that small test datasets trigger skew join handling."""
    monkeypatch.setattr(groups, "HOT_KEY_ROWS", 20)
