"""Shared Spark session and archive fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stakewatch.session import build_session
from stakewatch.settings import (
    MAX_BROADCAST_BYTES,
    MIN_DELIVERIES,
    MIN_SLICE_ROWS,
    session_settings,
)
from stakewatch.sinks.folders import Folder
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import get_sample_archive, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # The tests run many small plans once each, so JIT-optimizing the generated code costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Ensure every replayed job is stopped and resumed at least once.
            MIN_DELIVERIES.key: "2",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return get_sample_archive("sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_folder(awkward, tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture
def warehouse(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def hostile_session(spark) -> Iterator[None]:
    """Configure a DST time zone, slices that split a member's rows, no broadcast joins, and an extra restart."""
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MAX_BROADCAST_BYTES.key: "0",
        MIN_SLICE_ROWS.key: "4",
        MIN_DELIVERIES.key: "3",
    }
    with session_settings(spark, settings):
        yield
