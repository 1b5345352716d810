"""Shared Spark session and dataset fixtures."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.gold import temporary_table
from tallylake.sources.lake import Lake
from tests.odd_tables import write_edge_case_tables
from tests.support import sample_data_dir

_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local Spark session tuned for many short jobs, with task retries enabled as on a cluster."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "8g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*,2]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map dataset names to raw table directories: ``sample`` for sample data, ``odd`` for small edge-case tables."""
    return {
        "sample": sample_data_dir("sf0.01"),
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
    }


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest, datasets: dict[str, str]) -> str:
    """Parametrize a test over each dataset directory."""
    return datasets[request.param]


@pytest.fixture
def lake(tmp_path) -> Lake:
    """Return an empty data lake in a temporary directory."""
    return Lake.under(str(tmp_path))


@pytest.fixture
def table_name(spark: SparkSession) -> Iterator[str]:
    """Yield an unused catalog table name for a wide table."""
    with temporary_table(spark) as name:
        yield name


@pytest.fixture(scope="module")
def result_of(
    request: pytest.FixtureRequest, spark: SparkSession, datasets: dict[str, str]
) -> Iterator[Callable[[Callable, str], DataFrame]]:
    """Yield a function that returns the result for a test's ``query`` and ``data_dir``.

    The module's selected queries run concurrently because small tables leave most cores idle.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params
        for item in module_items
        if "result_of" in item.fixturenames
    ]
    with ThreadPoolExecutor(_CONCURRENT_QUERIES) as pool:
        unique_cases = dict.fromkeys(
            (case["query"], datasets[case["data_dir"]]) for case in cases
        )
        futures = {
            (query, dataset_dir): pool.submit(query, spark, dataset_dir)
            for query, dataset_dir in unique_cases
        }
        yield lambda query, dataset_dir: futures[query, dataset_dir].result()
        pool.shutdown(cancel_futures=True)
