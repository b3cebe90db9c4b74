"""Fixtures shared by all tests."""

from __future__ import annotations

import json
import os
from contextlib import ExitStack
from pathlib import Path
from typing import NamedTuple

import pytest

from curbline.session import build_session, setting
from curbline.sources.datasets import SCHEMAS
from tests.awkward_tables import write_edge_case_tables, write_rows

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
            "spark.driver.memory": "4g",
            # Compilation and setup dominate the runtime of queries this small.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=1g -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.buffer.pageSize": "1m",
            "spark.log.level": "FATAL",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(setting(spark, name, value))


class ExecutionMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int
    peak_memory: int


@pytest.fixture
def work_of(spark, tmp_path_factory):
    """Return a function that runs an action and aggregates its task metrics from the Spark event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def measure(action) -> ExecutionMetrics:
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "work").read_bytes().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        return ExecutionMetrics(
            sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
            sum(
                task["Shuffle Write Metrics"]["Shuffle Records Written"]
                for task in task_metrics
            ),
            max(task["Peak Execution Memory"] for task in task_metrics),
        )

    return measure


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def _sample_data_dir(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(_sample_data_dir("sf0.001"))


@pytest.fixture(scope="session")
def data() -> str:
    return str(_sample_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd_data() -> str:
    """Return the directory of sample tables with nulls, duplicate rows and duplicate keys."""
    if not _sample_data_dir("odd").is_dir():
        pytest.skip("TEST_DATA_DIR has no folder 'odd'")
    return str(_sample_data_dir("odd"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_rows(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(params=["small_data", "awkward_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)
