import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.job_runs import JobRun
from tests.rough_data import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Deliberately not UTC, because results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small tables are partitioned like large ones."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the smallest campaign dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a multi-file dataset copy with extra nulls, duplicates, ties, hot keys and edge cases."""
    dirty_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(data_dir), dirty_dir)
    return str(dirty_dir)


@pytest.fixture(scope="module")
def started_jobs(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    rough_dir: str,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[dict[str, Future]]:
    """Run the jobs for a module's selected tests concurrently, as one job leaves most cores idle."""
    pool, futures = ThreadPoolExecutor(4), {}
    for test in request.session.items:
        if test.module is request.module and (
            marker := test.get_closest_marker("runs")
        ):
            options = dict(marker.kwargs)
            output_dir = str(tmp_path_factory.mktemp("output"))
            job = options.pop("job")
            futures[test.nodeid] = pool.submit(
                JobRun.of, job, spark, rough_dir, output_dir, options
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request: pytest.FixtureRequest, started_jobs: dict[str, Future]) -> JobRun:
    """Return the result of running the job in the test's ``runs`` marker on the dirty dataset."""
    return started_jobs[request.node.nodeid].result()
