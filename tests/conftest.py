from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_rows import EDGE_CASE_ROWS
from tillhouse.session import build_session
from tillhouse.sources.scratch import disposable_scratch


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with daylight saving to verify that results do not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Use four cores and retry each failed task once.
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    with disposable_scratch(session):
        yield session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples, tmp_path_factory) -> str:
    """Create a directory with the smallest sample tables plus handwritten edge-case rows."""
    output_dir = tmp_path_factory.mktemp("data")
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "stored")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def without_broadcast(setting):
    """Disable automatic broadcast joins so that joins shuffle as they do for large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
