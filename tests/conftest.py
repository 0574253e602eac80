import os
from pathlib import Path

import pytest

from tests import awkward
from tests.support import FORCE_SHUFFLE_CONF, settings_changed
from tillwise.session import build_session
from tillwise.sources import batches

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={tmp_dir}",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def scattered(spark):
    with settings_changed(spark, FORCE_SHUFFLE_CONF):
        yield spark


@pytest.fixture(params=["spark", "scattered"])
def any_session(request):
    """Cover both code paths of operators that handle small and large groups differently."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def short_generations(monkeypatch):
    """Trigger log compaction within the few batches a test runs."""
    monkeypatch.setattr(batches, "BATCHES_PER_GENERATION", 2)


@pytest.fixture(scope="session")
def small_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["medium_shop", "awkward_shop"])
def any_shop(request):
    return request.getfixturevalue(request.param)
