import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flagfall.session import build_session
from flagfall.sources.deliveries import Landing
from flagfall.sources.layers import Bronze, Gold


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        # Allow one retry per task so that tests can inject task failures.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run many tiny jobs, for which the JVM's optimising compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def snapshots() -> Path:
    """The folder that holds the snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> Landing:
    (tmp_path / "landing").mkdir()
    return Landing(spark, tmp_path / "landing")


@pytest.fixture
def bronze(spark: SparkSession, tmp_path: Path) -> Bronze:
    return Bronze(spark, tmp_path / "bronze")


@pytest.fixture
def gold(spark: SparkSession, tmp_path: Path) -> Gold:
    return Gold(spark, tmp_path / "gold")
