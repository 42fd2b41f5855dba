"""Shared fixtures for Spark sessions, datasets and query results."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.queries.catalog import all_queries
from starloom.session import build_session
from starloom.storage.warehouse import Warehouse
from tests.support.answers import QueryResult
from tests.support.datasets import write_tables

MAX_CONCURRENT_QUERIES = 5

# Force small datasets through the code paths of large ones: shuffle joins and multiple partitions
# and files per table. The time zone is set to verify that no result depends on it.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "Europe/Berlin",
}


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run tests that monkeypatch the library first, before any background query starts."""
    items.sort(key=lambda item: "monkeypatch" not in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, too short to benefit from the optimizing JIT.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for name, value in CLUSTER_LIKE_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, Path]:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    provided = {
        name: Path(os.environ["TEST_DATA_DIR"], name) for name in ("sf0.001", "sf0.01")
    }
    generated = {
        name: write_tables(
            tmp_path_factory.mktemp(name), provided["sf0.001"], empty=name == "empty"
        )
        for name in ("awkward", "empty")
    }
    return {**provided, **generated}


@pytest.fixture(scope="session")
def running_queries(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    spread_spark: SparkSession,
    folders: dict[str, Path],
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the queries needed by the selected tests concurrently, once per query and dataset."""

    def run_query(query: str, dataset: str) -> QueryResult:
        session = spread_spark if dataset == "awkward" else spark
        result_df = all_queries()[query](session, str(folders[dataset]))
        return QueryResult(query, folders[dataset], result_df.toArrow())

    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    requested = dict.fromkeys(case["answer"] for case in cases if "answer" in case)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in requested}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def answer(request: pytest.FixtureRequest, running_queries: dict) -> QueryResult:
    return running_queries[request.param].result()
