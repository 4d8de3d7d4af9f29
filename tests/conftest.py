import os
from collections.abc import Callable
from itertools import count
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from merchlake import build_session
from merchlake.operators.skew import SLICE_ROWS_SETTING
from tests.lakes import write_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        cores=8,
        settings={
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.maxMetadataStringLength": "500",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table code paths on small inputs and uses a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, 10)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def tiny_lake() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_lake() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a factory that builds a lake folder from rows keyed by table name."""
    counter = count()
    return lambda **tables: write_lake(tmp_path / f"lake{next(counter)}", **tables)


@pytest.fixture
def out(tmp_path: Path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def database() -> str:
    """Return a unique name for a database that does not exist yet."""
    return f"test_{uuid4().hex}"
