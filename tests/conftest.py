from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from bibliolake.sinks.warehouse import Warehouse
from tests.support.builders import write_archive
from tests.support.catalogue import write_edge_case_archive
from tests.support.scale import lower_scale_thresholds

# Use few examples, since each one is a full batch of values and runs a Spark job.
settings.register_profile(
    "spark", max_examples=12, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    # Disable the optimizing JIT compiler: its overhead outweighs the gain on many tiny jobs.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", java_options)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_archive_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"set TEST_DATA_DIR to the folder that holds {name}")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_archive() -> str:
    return get_test_archive_path("sf0.001")


@pytest.fixture(scope="session")
def small_archive() -> str:
    return get_test_archive_path("sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def new_namespace(spark, tmp_path) -> Callable[[], str]:
    def create_namespace() -> str:
        name = f"test_{uuid.uuid4().hex}"
        Warehouse(spark, name).create_namespace(str(tmp_path / name))
        return name

    return create_namespace


@pytest.fixture
def namespace(new_namespace) -> str:
    return new_namespace()


@pytest.fixture
def as_if_large(monkeypatch) -> None:
    lower_scale_thresholds(monkeypatch)


@pytest.fixture
def shuffled_joins(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)
