"""Shared SparkSession and test data fixtures."""

import os
from collections.abc import Iterator
from contextlib import nullcontext
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.awkward import EdgeCaseTableGenerator, table_schemas, write_rows
from tests.support import as_if_huge, setting
from twinledger.runtime import CHECKPOINT_SETTING, build_session

# The tests run thousands of tiny query plans, so favour compilation speed over execution speed.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def typical_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def schemas(small_dir: str) -> dict[str, pa.Schema]:
    return table_schemas(Path(small_dir))


@pytest.fixture(scope="session")
def awkward_dir(
    schemas: dict[str, pa.Schema], tmp_path_factory: pytest.TempPathFactory
) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    EdgeCaseTableGenerator(schemas, seed=1).write(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(
    schemas: dict[str, pa.Schema], tmp_path_factory: pytest.TempPathFactory
) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in schemas.items():
        write_rows(folder, name, [], schema)
    return str(folder)


@pytest.fixture(params=["typical", "awkward", "empty"])
def any_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["small", "huge"])
def either_route(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test against both the small-table and large-table code paths."""
    with as_if_huge(spark) if request.param == "huge" else nullcontext():
        yield


@pytest.fixture
def many_ranges(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small tables keep multiple range partitions."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
