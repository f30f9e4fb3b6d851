"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from cadresync.plans.run import Run
from cadresync.session import build_session
from cadresync.sources.dataset import Dataset
from tests.odd_tables import generate_edge_case_tables
from tests.support import AS_OF, get_physical_plan, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session that retries failed tasks once and uses a DST time zone, which must not affect results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request, tmp_path_factory) -> str:
    """Return the input directory, parametrized over the sample tables and small edge-case tables."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=2)
    )


@pytest.fixture
def run(spark, tmp_path) -> Run:
    return Run(spark, str(tmp_path / "run"), AS_OF)


@pytest.fixture
def dataset(spark, tmp_path_factory):
    """Return a factory that builds a dataset from row lists keyed by table name. Omitted tables are empty."""
    return lambda **tables: Dataset(
        spark, write_tables(tmp_path_factory.mktemp("data"), tables)
    )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during a test, including intermediate tables."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
