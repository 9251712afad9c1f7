import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fleetlake.operators.skew import HOT_KEY_ROWS_SETTING
from fleetlake.session import create_local_session
from fleetlake.sources.tables import TABLE_SCHEMAS
from tests.builders import append_to_tables
from tests.odd_tables import EdgeCaseTableGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        # An unusual UTC offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        # Low enough that the small test tables have both hot and ordinary keys.
        HOT_KEY_ROWS_SETTING: "100",
    }
    session = create_local_session(4, "fleetlake-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark: SparkSession) -> Iterator:
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return append_to_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return append_to_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )
