from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from crowdgauge import Inputs, Warehouse, build_session
from crowdgauge.sources import files
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import LARGE_SCALE_CONF, spark_settings


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2)
    )


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small(spark: SparkSession, small_dir: str) -> Inputs:
    return Inputs(spark, small_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture
def working_folders(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[], set[str]]:
    """Return a function listing only this test's scratch dirs, as other applications share the root."""
    test_scratch_dir = files.ScratchDir(spark).discard_at_exit().path
    monkeypatch.setattr(files, "shared_folder", lambda _: test_scratch_dir)
    return lambda: set(files.glob(spark, f"{test_scratch_dir}/*"))


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small inputs by disabling broadcasts and salting keys."""
    with spark_settings(spark, LARGE_SCALE_CONF):
        yield
