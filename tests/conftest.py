import os

import pytest

from cartwise.operators import baskets, joins, pairs
from cartwise.session import build_session
from cartwise.sources import sizing


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_data(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE shuffle partition coalescing to simulate a large input."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    """Disable broadcast joins and sample every row so hot keys are detected in small inputs."""
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(sizing, "ALWAYS_BROADCAST_BYTES", -1)
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.set(conf_key, original_value)


@pytest.fixture
def long_baskets(monkeypatch):
    """Treat baskets with more than four items as long and split them into multiple tiles."""
    monkeypatch.setattr(baskets, "SHORT_BASKET", 4)
    monkeypatch.setattr(pairs, "TILE_ITEMS", 3)


@pytest.fixture(params=["as_measured", "long_baskets", "no_broadcast"])
def any_scale(request):
    """Run the test once for each execution strategy that operators select by input size."""
    if request.param != "as_measured":
        request.getfixturevalue(request.param)
