import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from casemill.session import get_or_create_session
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MaxNewSize=1g",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_or_create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic tables with about 4,000 cases."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return made_up.make_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables) -> str:
    """Directory of small edge-case tables with nulls, duplicates, ties and dirty values."""
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def data_with(tmp_path_factory) -> Callable[..., str]:
    """Factory that writes a new data directory with the given rows per table. Other tables are empty."""
    return lambda **tables: made_up.write_tables(
        tmp_path_factory.mktemp("data"), tables
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
