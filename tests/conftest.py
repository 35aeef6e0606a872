"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from salesweave.operators.joins import HOT_KEY_ROWS_SETTING
from salesweave.session import build_session
from salesweave.sources.lake import Lake
from tests import odd_rows, support, worked_example

# Disable the optimizing JIT compiler, whose overhead does not pay off on hundreds of short queries.
_JVM_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.memory": "3g",
            # Tiny tables do not benefit from large memory pages or from recompiling code.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m "
            + _JVM_JIT_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables plus edge-case rows."""
    return support.write_tables(
        tmp_path_factory.mktemp("odd"), data_root / "sf0.001", **odd_rows.tables()
    )


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    """Return the directory of an eleven-row dataset with hand-calculated expected results."""
    return support.write_tables(
        tmp_path_factory.mktemp("example"), **worked_example.TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return support.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths: no auto-broadcast, no coalescing, a low hot-key threshold."""
    with support.settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            HOT_KEY_ROWS_SETTING: "5",
        },
    ):
        yield
