"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logweir.operators import skew
from logweir.streaming.runs import RunFolder
from tests import awkward
from tests.support import TopicFeeder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a time zone with DST, to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.buffer.pageSize", "4m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """A data directory with eight weeks of realistic traffic."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A data directory with synthetic edge cases."""
    lines = awkward.lines()
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        log_lines=awkward.make_line_rows(lines),
        log_messages=awkward.messages(lines),
        log_records=awkward.records(),
        host_labels=awkward.host_labels(),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A data directory with empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def run(tmp_path):
    return RunFolder(str(tmp_path / "runs"))


@pytest.fixture
def feed(spark, tmp_path):
    return TopicFeeder(spark, tmp_path / "topic")


@pytest.fixture
def narrow_lanes(monkeypatch):
    """Lower the skew threshold so that any key with more than three rows is a hot key."""
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 3)
