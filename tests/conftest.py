"""Shared fixtures for the Spark session and the test data exports."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.compare import run_sql
from tests.samples import generate_dirty_tables, write_export
from tillhouse.jobs import all_jobs
from tillhouse.session import build_session
from tillhouse.sql_definitions import sql_definition
from tillhouse.storage.locations import Location


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        # Tests run a lot of code on few rows, so the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        # Fail on any join without a join condition.
        "spark.sql.crossJoin.enabled": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture(scope="session")
def small_export() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def medium_export() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory) -> Path:
    return write_export(tmp_path_factory.mktemp("odd"), *generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> Path:
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", autouse=True)
def precomputed(request, spark):
    """Yield futures of (job result, SQL definition result) for the selected tests marked `precomputed`.

    A job uses only one core on data this small, so these run in a separate session, concurrently with other tests.
    """
    session = spark.newSession()

    def compute_actual_and_expected(job_name, export_dir):
        return all_jobs()[job_name](session, str(export_dir)).toArrow(), run_sql(
            sql_definition(job_name), export_dir
        )

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.get_closest_marker("precomputed")
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["export"]): pool.submit(
            compute_actual_and_expected,
            case["name"],
            request.getfixturevalue(case["export"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    """Run tests marked `precomputed` last so that they don't block on their futures."""
    items.sort(key=lambda test: test.get_closest_marker("precomputed") is not None)
