"""Spark session setup for command-line runs. The library itself works with any caller-provided session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROWS_PER_PARTITION = 100_000

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression doubles the time spent building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("curbline").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session config value for the duration of the context."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``overrides``. Queries on ``spark`` are unaffected."""
    session = spark.newSession()
    inherited = spark.conf.getAll.items() - session.conf.getAll.items()
    for name, value in (*inherited, *overrides.items()):
        session.conf.set(name, value)
    return session


def read_in_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Read the full Parquet table backing ``df`` in another session."""
    return session.read.schema(df.schema).parquet(*map(unquote, df.inputFiles()))


def tune_for_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Read a stored table in an isolated session tuned for iterative processing of ``row_count`` rows.

    Adaptive query execution would pause at every shuffle of every iteration to measure a known size,
    which takes longer than the iteration itself. Similar stages also reuse their generated code.
    """
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.codegen.useIdInClassName": "false",
        SHUFFLE_PARTITIONS: row_count // _ROWS_PER_PARTITION + 1,
    }
    return read_in_session(create_isolated_session(df.sparkSession, overrides), df)
