from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lapledger.runtime import build_session
from lapledger.sources.store import TableStore
from tests.hostile import generate_adversarial_tables
from tests.support import sample_dir, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests plan thousands of tiny jobs, so the JVM's optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("hostile"), generate_adversarial_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample", "hostile", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the archive directory, parametrized over the realistic, adversarial and empty datasets."""
    return (
        sample_dir("sf0.001")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )


@pytest.fixture(scope="module")
def answers(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[Callable, Future]]:
    """Yield a result future for each ``query`` parameter of the module's selected tests.

    Small queries spend most of their time waiting, so they run concurrently.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    queries = dict.fromkeys(item.callspec.params["query"] for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }
