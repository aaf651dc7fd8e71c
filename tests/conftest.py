"""Shared fixtures: a local Spark session and the test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from labelmill.sources.tables import Tables
from tests import made_up_project

# The suite runs thousands of tiny jobs, which are faster without the optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Local session with a time zone far from UTC, small Arrow batches and one retry per task."""
    session = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
        .config("spark.sql.session.timeZone", "Asia/Vladivostok")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied_folder(data_folder) -> str:
    """The sf0.01 dataset: a few thousand texts, enough to train a model."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def larger_folder(data_folder) -> str:
    """The sf0.1 dataset: ten times as many texts as sf0.01."""
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Small synthetic tables covering edge-case rows."""
    return made_up_project.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Synthetic tables with models but no texts, files or logs."""
    return made_up_project.write(tmp_path_factory.mktemp("empty"), with_data=False)


@pytest.fixture(scope="session")
def odd_tables(spark, odd_folder) -> Tables:
    return Tables(spark, odd_folder)


@pytest.fixture(params=["supplied", "odd"])
def folder(request) -> str:
    """Parametrize a test over the sf0.01 and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_folder")
