from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coldshelf import ParquetDatabase, get_spark
from tests import odd_application, shop

JAVA_OPTIONS = [
    # On tables this small, full JIT optimisation costs more time than it saves.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    # Without its native library, Hadoop spawns a process for every file and directory it creates.
    "-Djdk.lang.Process.launchMechanism=VFORK",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        # Use a zone with daylight saving time to verify that nothing depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
        # Spark renders the query plan for its listeners at every adaptive execution step.
        "spark.sql.ui.explainMode": "simple",
    }
    session = get_spark("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd")
    odd_application.write_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the application's table directory, parametrized over sample and edge-case data."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def shop_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("shop")
    shop.write_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def live(spark: SparkSession, shop_dir: str, tmp_path: Path) -> ParquetDatabase:
    """Return a writable copy of the shop test database."""
    return ParquetDatabase(
        spark,
        str(tmp_path / "live"),
        origin=shop_dir,
        keys=shop.PRIMARY_KEYS,
        schemas=shop.SCHEMAS,
    )


@pytest.fixture
def empty(spark: SparkSession, tmp_path: Path) -> ParquetDatabase:
    return ParquetDatabase(spark, str(tmp_path / "empty"), keys=shop.PRIMARY_KEYS)


@pytest.fixture
def shelf(tmp_path: Path) -> str:
    return str(tmp_path / "shelf")
