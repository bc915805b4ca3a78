import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cabstand.session import STARTUP_SETTINGS, configure
from tests.awkward import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        **STARTUP_SETTINGS,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
    }
    session = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("FATAL")
    return configure(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows added."""
    target = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_root / "sf0.001", target)
    return str(target)


@pytest.fixture
def at(tmp_path: Path):
    """Return a function that builds paths under the test's temporary directory."""
    return lambda name: str(tmp_path / name)
