from __future__ import annotations

import os
from pathlib import Path

import pytest

from forecourt.operators import joins
from forecourt.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> Tables:
    return _load_sample_tables("sf0.01")


@pytest.fixture(scope="session")
def small_sample() -> Tables:
    return _load_sample_tables("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Tables:
    return Tables.create(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def tables(request) -> Tables:
    """Parametrize a test over the sample tables and the handwritten edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def like_a_large_table(spark, monkeypatch):
    """Disable size-based broadcast joins and AQE partition coalescing to simulate large inputs."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def _load_sample_tables(scale_factor: str) -> Tables:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
