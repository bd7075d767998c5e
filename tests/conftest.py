import os
from pathlib import Path

import pytest
from pyspark.logger import PySparkLogger

from insightmill.session import build_session
from insightmill.sources.workspace import Workspace
from tests.odd_data import write_empty_tables, write_edge_case_tables
from tests.support import NO_BROADCASTS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Prevent tasks from importing the library from the working directory, as on a real cluster.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # The sample data spans a DST transition in this zone, which exposes any time zone dependence.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    PySparkLogger.getLogger("SQLQueryContextLogger").disabled = True
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, data_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, data_dir, tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"), data_dir)


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def workspace(spark) -> Workspace:
    return Workspace.scratch(spark)


@pytest.fixture
def no_broadcasts(spark):
    with settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("no_broadcasts")
