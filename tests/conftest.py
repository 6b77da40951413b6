"""Shared fixtures: a Spark session that retries failed tasks once, and test data directories."""

from __future__ import annotations

import os
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*, 2]")
        .appName("bucketframe-tests")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Thousands of tiny jobs gain nothing from the optimizing JIT compiler but benefit from larger code caches.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
    )
    # Start workers outside the repository so that, as on a cluster, they cannot import the package.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the test tables for all scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of edge-case tables. Its name requires URI escaping."""
    return write_tables(
        tmp_path_factory.mktemp("tables") / "odd rows é",
        **generate_edge_case_tables(seed=1),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("no-rows"))


@pytest.fixture(scope="session", params=["data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
