"""Shared fixtures for Spark sessions and source data directories."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallylake.session import build_session
from tallylake.sources.warehouse import Warehouse
from tests import samples

INJECTED_FAILURES = 20
SECONDS_BETWEEN_FAILURES = 0.3


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-Xms3g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def without_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def tiny_broadcasts(spark):
    """Return a session whose broadcast threshold fits a few rows but no Parquet file."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "500")
    return session


@pytest.fixture
def lossy_session(spark, tiny_broadcasts):
    """Yield a session that uses salted joins while simulating executor loss.

    A background thread repeatedly drops the executor's shuffle output and cached RDD blocks.
    """
    sc = spark.sparkContext
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()

    def inject_failures() -> None:
        for _ in range(INJECTED_FAILURES):
            time.sleep(SECONDS_BETWEEN_FAILURES)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in sc._jsc.getPersistentRDDs().keys():
                spark_env.blockManager().removeRdd(rdd_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        yield tiny_broadcasts
        future.result()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[tuple]]:
    return samples.edge_case_tables()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory, odd_rows) -> str:
    return samples.write_source(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return samples.write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)
