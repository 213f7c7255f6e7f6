"""Shared fixtures for the Spark session and sample tables."""

import os

import pytest

from kerbline.schema import TABLES
from kerbline.session import build_session
from tests.awkward import generate_edge_case_rows
from tests.support import large_table_paths, write_input

# The tests run thousands of tiny jobs, which finish too quickly to benefit from the JVM's optimising JIT compiler.
SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return _write_input_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, ())
    )


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return _write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows()
    )


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield


def _write_input_tables(input_dir, tables):
    for table, rows in tables.items():
        write_input(input_dir, table, rows)
    return str(input_dir)
