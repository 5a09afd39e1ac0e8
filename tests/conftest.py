import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfstream.session import build_session
from tests.builders import SCHEMAS, add_file
from tests.odd_tables import generate_edge_case_tables

pytest.register_assert_rewrite("tests.results")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session with AQE partition coalescing disabled, so even small inputs span partitions and tasks."""
    session = build_session(
        "shelfstream-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for table, rows in generate_edge_case_tables().items():
        add_file(data_dir, table, rows[::2])
        add_file(data_dir, table, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        add_file(data_dir, table, [])
    return str(data_dir)
